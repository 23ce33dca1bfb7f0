"""Full-refresh tables built from the landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillroll.functions.dates import month_label
from tillroll.functions.terms import customer_segment, is_completed, line_revenue
from tillroll.model import AMOUNT, CORE_TABLES
from tillroll.operators.joins import lookup_join
from tillroll.plans import sales
from tillroll.session import run_concurrently
from tillroll.sources.parquet import replacing, write_table
from tillroll.sources.scratch import scratch_path
from tillroll.sources.shop import Shop, Source, open_shop


def build_tables(spark: SparkSession, source: Source, out_dir: str) -> Shop:
    """Write the five typed, deduplicated tables. The previous build is replaced only after all five writes succeed."""
    shop = open_shop(spark, source)
    with replacing(spark, out_dir) as staging_dir:
        run_concurrently(
            spark,
            lambda t: shop.unique(t.name).write.parquet(f"{staging_dir}/{t.name}"),
            CORE_TABLES,
        )
    return Shop.stored(spark, out_dir)


def table_rebuild(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the five typed tables in place, and return the rebuilt customers table.

    Without ``out_dir`` this is a dry run: the tables are built twice in scratch space to show
    that a rerun is idempotent.
    """
    if out_dir is None:
        out_dir = scratch_path(spark, "tables")
        build_tables(spark, source, out_dir)
    return build_tables(spark, source, out_dir).customers


def order_line_fact(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Build a denormalised fact table for reporting tools, with one row per order line.

    Columns from an unmatched order, customer or product are null. The table is written to
    ``<out_dir>/order_lines``, partitioned by ``order_month``.
    """
    shop = open_shop(spark, source)
    orders = shop.without_copies(
        shop.orders.select("order_id", "customer_id", "order_date", "status")
    )
    customer_cols = (col("country").alias("customer_country"), customer_segment())
    orders = sales.with_customer(shop, orders, *customer_cols, how="left")
    # Join the wide order columns last, so they are shuffled only once, with each order's lines co-located.
    lines = sales.with_product(
        shop, shop.unique("order_items"), "category", "cost", how="left"
    )
    fact = lookup_join(
        lines, orders, "order_id", "left", hot_in=shop.order_items
    ).select(
        "order_item_id",
        "order_id",
        "product_id",
        "order_date",
        "status",
        coalesce(is_completed(), lit(False)).alias("is_completed"),
        "customer_id",
        "customer_country",
        "customer_segment",
        "category",
        "quantity",
        "unit_price",
        line_revenue().cast(AMOUNT).alias("line_revenue"),
        (col("quantity") * col("cost")).cast(AMOUNT).alias("line_cost"),
        month_label("order_date").alias("order_month"),
    )
    out_dir = out_dir or scratch_path(spark, "facts")
    return write_table(fact, f"{out_dir}/order_lines", "order_month").drop(
        "order_month"
    )
