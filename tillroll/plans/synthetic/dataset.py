"""Write a synthetic shop dataset as a CSV export, then validate and summarise the output."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.model import CORE_TABLES, DEFAULT_AS_OF, Table
from tillroll.operators.joins import lookup_join
from tillroll.plans.products.catalogue import top_categories
from tillroll.plans.quality.constraints import dq_integrity_report
from tillroll.plans.synthetic.generator import ShopGenerator, ShopSize
from tillroll.plans.warehouse.exports import export_csv
from tillroll.session import run_concurrently
from tillroll.sources.parquet import write_table
from tillroll.sources.scratch import materialize, scratch_path
from tillroll.sources.shop import Shop, Source, open_shop

log = logging.getLogger(__name__)

# Columns not needed by the checks or the returned order lines. They are written to the files but pruned on read.
_UNUSED_COLUMNS = (
    "name",
    "email",
    "signup_date",
    "sku",
    "created_at",
    "review_id",
    "rating",
    "review_text",
)


def generate_shop_dataset(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    seed: int = 42,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write a synthetic dataset with the same customer count as the source, and return denormalised order lines.

    Each line is read back from the written files and joined to its order, customer and product.
    """
    out_dir = out_dir or scratch_path(spark, "dataset")
    dataset = _write_and_read_back(
        spark, out_dir, open_shop(spark, source).customers.count(), seed, as_of
    )
    _summarise(spark, dataset, out_dir)
    customers = dataset.customers.select("customer_id", "country", "is_premium")
    products = dataset.products.select("product_id", "category", "price", "cost")
    orders = lookup_join(dataset.orders, customers, "customer_id")
    return lookup_join(
        lookup_join(dataset.order_items, products, "product_id"), orders, "order_id"
    ).select(
        "order_item_id",
        *dataset.orders.drop("customer_id").columns,
        *customers.columns,
        *products.columns,
        "quantity",
        "unit_price",
    )


def write_dataset(
    spark: SparkSession,
    out_dir: str,
    *,
    customers: int = 500,
    seed: int = 42,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write a synthetic dataset of the given size as five CSV tables, and return its summary.

    The summary contains row counts, the top three categories and integrity checks on keys and totals. It
    is logged and written to ``<out_dir>/summary``. Failed checks are logged as warnings.
    """
    return _summarise(
        spark, _write_and_read_back(spark, out_dir, customers, seed, as_of), out_dir
    )


def _write_and_read_back(
    spark: SparkSession, out_dir: str, customers: int, seed: int, as_of: date
) -> Shop:
    """Export the dataset and parse each file once. Synthetic text needs no quoting, so Spark's CSV reader suffices."""
    export_csv(
        spark,
        ShopGenerator(spark, ShopSize.for_customers(customers), seed, as_of).shop(),
        out_dir,
    )

    def read_table(table: Table) -> tuple[str, DataFrame]:
        df = spark.read.csv(
            f"{out_dir}/{table.name}", table.schema, header=True, mode="FAILFAST"
        )
        null_cols = {
            name: lit(None).cast(dtype)
            for name, dtype in table.columns.items()
            if name in _UNUSED_COLUMNS
        }
        return table.name, materialize(df.drop(*null_cols)).withColumns(null_cols)

    return Shop(
        dict(run_concurrently(spark, read_table, CORE_TABLES)).get, has_copies=False
    )


def _summarise(spark: SparkSession, dataset: Shop, out_dir: str) -> DataFrame:
    categories = top_categories(spark, dataset).select(lit("top_category"), "*")
    summary = write_table(
        dq_integrity_report(spark, dataset).union(categories), f"{out_dir}/summary"
    )
    for (
        check,
        subject,
        value,
    ) in summary.collect():  # Safe to collect: fewer than 20 rows
        failed = check in ("null_keys", "orphans", "wrong_totals") and value > 0
        log.log(
            logging.WARNING if failed else logging.INFO,
            "%s %s: %d",
            check,
            subject,
            value,
        )
    return summary
