"""Per-customer summaries and RFM scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from tillroll.functions.dates import days_between, start_of_day
from tillroll.functions.money import to_amount, or_zero, total
from tillroll.functions.terms import has_customer, is_completed, is_returned
from tillroll.model import DEFAULT_AS_OF
from tillroll.operators.ranking import exact_percentiles
from tillroll.plans import sales
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop, Source, open_shop


def customer_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each customer's orders, spend, returns, distinct products, favourite category and reviews.

    Returns one row per customer for service and marketing tools. Spend, dates and products come from
    completed orders. The favourite category has the most order lines, with ties broken by ascending name.
    Customers with no orders get zeros.
    """
    shop = open_shop(spark, source)
    order_stats = (
        shop.orders.filter(is_completed() | is_returned())
        .drop("shipping_country")
        .transform(shop.without_copies)
        .groupBy("customer_id")
        .agg(
            count_if(is_completed()).alias("completed_orders"),
            F.sum(when(is_completed(), col("total_amount"))).alias("total_spend"),
            F.min(when(is_completed(), col("order_date"))).alias("first_order_at"),
            F.max(when(is_completed(), col("order_date"))).alias("last_order_at"),
            count_if(is_returned()).alias("returned_orders"),
        )
    )
    review_counts = shop.reviews.groupBy("customer_id").agg(
        count_distinct("review_id").alias("review_count")
    )
    return (
        shop.customers.join(order_stats, "customer_id", "left")
        .join(_compute_purchase_diversity(shop), "customer_id", "left")
        .join(review_counts, "customer_id", "left")
        .select(
            "customer_id",
            or_zero("completed_orders").alias("completed_orders"),
            to_amount("total_spend").alias("total_spend"),
            "first_order_at",
            "last_order_at",
            or_zero("returned_orders").alias("returned_orders"),
            or_zero("distinct_products").alias("distinct_products"),
            "favourite_category",
            or_zero("review_count").alias("review_count"),
        )
    )


def customer_rfm_scores(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Score each buyer from 1 (worst) to 5 (best) by recency, frequency and monetary (RFM) quintile.

    A score is 1 plus the number of exact quintile boundaries the value exceeds, with recency negated.
    Equal values therefore get equal scores, and no global sort of buyers is needed.
    """
    buyers = materialize(compute_rfm(open_shop(spark, source), as_of))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    values = buyers.unpivot(
        [],
        [to_amount(metric).alias(name) for name, metric in metrics.items()],
        "score",
        "merit",
    )
    quintiles = {f"p{percentile}": percentile for percentile in (20, 40, 60, 80)}
    scores = dict.fromkeys(metrics, lit(1))
    for bounds in exact_percentiles(
        values, ["score"], "merit", quintiles
    ).collect():  # one row per score
        scores[bounds.score] += sum(
            (metrics[bounds.score] > bounds[name]).cast("int") for name in quintiles
        )
    return buyers.withColumns(scores)


def compute_rfm(shop: Shop, as_of: date) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``monetary`` for known customers who bought before ``as_of``."""
    buyers = (
        sales.completed_orders(shop, "customer_id", "order_date", "total_amount")
        .filter(col("order_date") < start_of_day(as_of))
        .groupBy("customer_id")
        .agg(
            days_between(F.max("order_date"), lit(as_of)).alias("recency_days"),
            count("*").alias("frequency"),
            total("total_amount").alias("monetary"),
        )
    )
    return buyers.join(shop.customers, "customer_id", "left_semi")


def _compute_purchase_diversity(shop: Shop) -> DataFrame:
    """Compute each buyer's ``distinct_products`` and ``favourite_category`` (by order line count)."""
    lines = sales.join_distinct_order_lines(
        shop, sales.completed_orders(shop, "customer_id", where=has_customer())
    )
    per_category = (
        sales.with_product(
            shop, lines.groupBy("customer_id", "product_id").count(), "category"
        )
        .groupBy("customer_id", "category")
        .agg(count("*").alias("products"), F.sum("count").alias("lines"))
    )
    sort_key = when(col("category").isNotNull(), struct(-col("lines"), "category"))
    return per_category.groupBy("customer_id").agg(
        F.sum("products").alias("distinct_products"),
        F.min(sort_key)["category"].alias("favourite_category"),
    )
