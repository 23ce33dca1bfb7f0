"""Month-end close: process each completed month once and keep its reports as immutable snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from tillroll.functions.dates import month_label, today
from tillroll.functions.money import total
from tillroll.functions.terms import line_revenue
from tillroll.model import COMPLETED_STATUSES, DEFAULT_AS_OF
from tillroll.operators.ranking import top_per_group
from tillroll.plans import sales
from tillroll.plans.warehouse.layout import optimise_table_layout
from tillroll.sources.scratch import scratch_path
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.sources.store import TableStore

PAIR_STATEMENT = Path(__file__).with_name("statements") / "monthly_product_pairs.sql"


def monthly_report_close(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the tables to ``<out_dir>/tables`` in an optimised layout, then run ``close_months`` on them."""
    out_dir = out_dir or scratch_path(spark, "close")
    optimise_table_layout(spark, source, f"{out_dir}/tables")
    return close_months(spark, f"{out_dir}/tables", f"{out_dir}/reports", as_of=as_of)


def close_months(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    *,
    as_of: date | None = None,
    statuses: Sequence[str] = COMPLETED_STATUSES,
    k: int = 10,
    pair_statement: Path = PAIR_STATEMENT,
) -> DataFrame:
    """Write reports for each unclosed month before the ``as_of`` month and return a summary of all closed months.

    ``as_of`` defaults to today. Stored orders are read only for the pending months. Each month gets ``totals``,
    ``category_revenue``, and up to ``k`` ``top_customers`` and ``top_pairs``, based on orders with the given
    statuses. Reports are published atomically, so a failed run changes nothing and the next run catches up.
    """
    shop = open_shop(spark, Shop.stored(spark, tables_dir))
    store = TableStore(spark, out_dir, col("month"))
    stored_orders = shop.table("orders")
    month = (
        col("order_month")
        if "order_month" in stored_orders.columns
        else month_label("order_date")
    )
    orders = stored_orders.withColumn("month", month)
    # Labels for years after 9999 start with a plus sign, which sorts before the digits.
    is_past_month = (col("month") >= "0") & (
        col("month") < (as_of or today()).isoformat()[:7]
    )
    closed = store.note("months", [])
    pending = sorted(
        store.partitions_of(orders.filter(is_past_month & ~col("month").isin(closed)))
    )
    if pending or not store.has("totals"):
        report_orders = orders.filter(
            col("month").isin(pending) & col("status").isin(*statuses)
        )
        sql_params = {"months": pending or [""], "statuses": list(statuses), "k": k}
        tables = {
            "orders": orders,
            "order_items": shop.order_items,
            "products": shop.products,
        }
        pairs = spark.sql(
            pair_statement.read_text(encoding="utf-8"), sql_params, **tables
        )
        store.publish(
            _build_reports(shop, report_orders, k) | {"top_pairs": pairs},
            pending,
            months=sorted([*closed, *pending]),
        )
    return _build_summary(store)


def _build_reports(shop: Shop, orders: DataFrame, k: int) -> dict[str, DataFrame]:
    measures = count("*").alias("order_count"), total("total_amount").alias("revenue")
    spend = (
        orders.groupBy("month", "customer_id")
        .agg(*measures)
        .join(shop.customers, "customer_id", "left_semi")
    )
    lines = sales.with_product(
        shop,
        sales.join_distinct_order_lines(shop, orders.select("order_id", "month")),
        "category",
    )
    return {
        "totals": orders.groupBy("month").agg(*measures),
        "top_customers": top_per_group(
            spend, ["month"], [desc("revenue"), "customer_id"], k
        ),
        "category_revenue": lines.groupBy("month", "category").agg(
            total(line_revenue()).alias("revenue")
        ),
    }


def _build_summary(store: TableStore) -> DataFrame:
    """Join each closed month's totals with its top customer, category and product pair."""
    categories = store.read("category_revenue").filter(col("category").isNotNull())
    rankings = (
        store.read("top_customers").selectExpr(
            "month", "rank", "customer_id AS top_customer_id"
        ),
        top_per_group(
            categories, ["month"], [desc("revenue"), "category"], 1
        ).selectExpr("month", "rank", "category AS top_category"),
        store.read("top_pairs"),
    )
    summary = store.read("totals")
    for ranking in rankings:
        summary = summary.join(ranking.filter("rank = 1").drop("rank"), "month", "left")
    return summary
