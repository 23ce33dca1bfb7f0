"""Partition, bucket and sort tables for common filters and joins, serving the role of database indexes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tillroll.functions.dates import month_label
from tillroll.functions.money import total
from tillroll.functions.terms import line_revenue
from tillroll.operators.joins import lookup_join, union_all
from tillroll.plans import sales
from tillroll.session import run_concurrently
from tillroll.sources.parquet import replacing, write_bucketed
from tillroll.sources.scratch import materialize, scratch_path, short_lived_scratch
from tillroll.sources.shop import Shop, Source, open_shop

LINES_PER_BUCKET = 1_000_000

# One task reads a whole bucket, so orders with more lines than this go to a separate partition to avoid skew.
OVERSIZED_ORDER_LINES = 10_000

# Sort keys for the unbucketed tables. Each file covers a key range, so Parquet statistics enable data skipping.
SORT_ORDERS = {
    "customers": ("customer_id",),
    "products": ("category", "product_id"),
    "reviews": ("product_id", "customer_id", "review_id"),
}


def table_layout(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the core tables with ``optimise_table_layout``, and return monthly order counts, line counts and revenue.

    Orders and lines use a bucketed join, which needs no shuffle. Oversized orders bypass bucketing and
    are scanned file by file, so that they are spread over many tasks.
    """
    shop = optimise_table_layout(
        spark, source, out_dir or scratch_path(spark, "layout")
    )
    orders = shop.table("orders").select("order_id", "order_month")
    return (
        union_all([orders, sales.join_raw_order_lines(shop, orders)])
        .groupBy("order_month")
        .agg(
            count_if(col("order_item_id").isNull()).alias("order_count"),
            count("order_item_id").alias("line_count"),
            total(line_revenue()).alias("line_revenue"),
        )
    )


def optimise_table_layout(
    spark: SparkSession, source: Source, out_dir: str, buckets: int | None = None
) -> Shop:
    """Overwrite the five core tables under ``out_dir`` with deduplicated rows, and return them via ``Shop.stored``.

    Orders are partitioned by ``order_month``. Orders and lines are bucketed by ``order_id`` with the same bucket
    count, which by default scales with the number of lines. The other tables are sorted by ``SORT_ORDERS``.
    """
    shop = open_shop(spark, source)
    buckets = buckets or 1 + math.ceil(shop.order_items.count() / LINES_PER_BUCKET)

    def write_with_layout(table_name: str, base_dir: str) -> None:
        df = shop.unique(table_name)
        path = f"{base_dir}/{table_name}"
        if table_name == "orders":
            orders_with_month = df.withColumn("order_month", month_label("order_date"))
            write_bucketed(orders_with_month, path, "order_month", "order_id", buckets)
        elif table_name == "order_items":
            write_bucketed(
                _with_oversized_flag(df, shop.order_items),
                path,
                "oversized",
                "order_id",
                buckets,
            )
        else:
            df.orderBy(*SORT_ORDERS[table_name]).write.parquet(path)

    with short_lived_scratch(spark), replacing(spark, out_dir) as staging_dir:
        run_concurrently(
            spark,
            lambda name: write_with_layout(name, staging_dir),
            ["order_items", "orders", *SORT_ORDERS],
        )
    return Shop.stored(spark, out_dir)


def _with_oversized_flag(lines: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Flag lines of oversized orders. Lines with a null ``order_id`` are flagged too, as they hash to one bucket."""
    large_orders = materialize(
        raw_lines.groupBy("order_id")
        .count()
        .filter(col("count") > OVERSIZED_ORDER_LINES)
    )
    is_oversized = col("order_id").isNull() | col("count").isNotNull()
    return lookup_join(lines, large_orders, "order_id", "left").select(
        *lines.columns, is_oversized.alias("oversized")
    )
