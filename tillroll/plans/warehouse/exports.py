"""Export shop data as CSV, as nested JSON documents, or as a referentially consistent sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    sort_array,
    struct,
)

from tillroll.functions.draws import RowRandom
from tillroll.model import CORE_TABLES, REVIEWS
from tillroll.operators.joins import lookup_join
from tillroll.plans import sales
from tillroll.session import run_concurrently
from tillroll.sources.csv_exports import CsvExports
from tillroll.sources.csv_files import read_records, write_csv
from tillroll.sources.parquet import replacing, write_table
from tillroll.sources.scratch import scratch_path
from tillroll.sources.shop import Source, open_shop

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": False,
}


def export_csv(spark: SparkSession, source: Source, out_dir: str) -> None:
    """Write the five core tables unchanged to ``<out_dir>/<table>``, in the CSV format that the loader reads."""
    shop = open_shop(spark, source)
    tables = {
        table.name: shop.table(table.name).select(*table.columns)
        for table in CORE_TABLES
    }
    with replacing(spark, out_dir) as staging_dir:
        run_concurrently(
            spark, lambda name: write_csv(tables[name], f"{staging_dir}/{name}"), tables
        )


def csv_write_roundtrip(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Export the five core tables as CSV, and return the reviews as read back by the loader.

    CSV cannot represent null strings, so they are read back as empty strings. All other values are unchanged.
    """
    out_dir = out_dir or scratch_path(spark, "csv")
    export_csv(spark, source, out_dir)
    return (
        CsvExports(read_records(spark, out_dir, REVIEWS.name))
        .scan(REVIEWS)
        .select(*REVIEWS.columns)
    )


def order_documents_export(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write orders with their nested customer and order lines as JSON Lines, and return the documents.

    Output is written to ``<out_dir>/order_documents``. Each document is a single row, so an order's lines
    must fit in one task's memory.
    """
    shop = open_shop(spark, source)
    lines = sales.join_distinct_order_lines(
        shop, shop.without_copies(shop.orders.select("order_id"))
    )
    line_struct = struct(
        "order_item_id", "product_id", "product_name", "quantity", "unit_price"
    )
    lines_per_order = (
        sales.with_product(shop, lines, col("name").alias("product_name"), how="left")
        .groupBy("order_id")
        .agg(sort_array(collect_list(line_struct)).alias("lines"))
    )
    customer_struct = struct("name", "email", "country").alias("customer")
    orders = shop.without_copies(shop.orders.drop("shipping_country"))
    documents = (
        sales.with_customer(shop, orders, customer_struct, how="left")
        .join(lines_per_order, "order_id", "left")
        .withColumn("lines", coalesce("lines", array()))
        .drop("customer_id")
    )
    out_dir = out_dir or scratch_path(spark, "documents")
    with replacing(spark, out_dir) as staging_dir:
        documents.write.options(**_JSON_OPTIONS).json(f"{staging_dir}/order_documents")
    return spark.read.options(**_JSON_OPTIONS).json(
        f"{out_dir}/order_documents", documents.schema, mode="FAILFAST"
    )


def customer_subset_extract(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    share: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Write an extract for a sample of customers, and return order, line and review counts per customer.

    Sampling depends only on the customer ID and the seed. The extract contains all orders, lines and reviews
    of the sampled customers, plus the products they reference, so it introduces no new orphan records.
    """
    shop = open_shop(spark, source)
    out_dir = out_dir or scratch_path(spark, "subset")

    def extract(table_name: str, join_key: str, keys_df: DataFrame) -> DataFrame:
        df = lookup_join(
            shop.typed(table_name),
            keys_df.select(join_key),
            join_key,
            "left_semi",
            hot_in=shop.table(table_name),
        )
        return write_table(shop.without_copies(df), f"{out_dir}/{table_name}")

    is_sampled = RowRandom(seed, (col("customer_id"),)).chance("subset", share)
    customers = write_table(shop.customers.filter(is_sampled), f"{out_dir}/customers")
    orders, reviews = run_concurrently(
        spark,
        lambda name: extract(name, "customer_id", customers),
        ["orders", "reviews"],
    )
    lines = extract("order_items", "order_id", orders)
    extract(
        "products",
        "product_id",
        lines.select("product_id").union(reviews.select("product_id")).distinct(),
    )

    customer_lines = lookup_join(
        lines, orders.select("order_id", "customer_id"), "order_id", hot_in=lines
    )
    count_sources = {
        "order_count": orders,
        "line_count": customer_lines,
        "review_count": reviews,
    }
    summary = customers.select("customer_id")
    for count_col, df in count_sources.items():
        summary = summary.join(
            df.groupBy("customer_id").agg(count("*").alias(count_col)),
            "customer_id",
            "left",
        )
    return summary.fillna(0)
