"""Customer order sequences and sequential purchase patterns."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillroll.functions.dates import days_between
from tillroll.functions.money import to_amount
from tillroll.functions.terms import has_customer, is_dated
from tillroll.operators.joins import lookup_join, union_all
from tillroll.operators.running import running_max, running_sum, with_running_aggregates
from tillroll.plans import sales
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Source, open_shop


def customer_order_sequence(spark: SparkSession, source: Source) -> DataFrame:
    """Number each customer's completed orders and add days since the previous order and cumulative spend.

    This is the basis for analysing first and second orders. Timestamp ties are broken by order id,
    and accounts with very many orders are split across tasks to mitigate skew.
    """
    shop = open_shop(spark, source)
    return with_running_aggregates(
        sales.completed_orders(
            shop,
            "customer_id",
            "order_date",
            "total_amount",
            where=is_dated() & has_customer(),
        ),
        ["customer_id"],
        ["order_date", "order_id"],
        hot_in=shop.orders,
        orders_before=running_sum(lit(1)),
        previous_date=running_max(col("order_date")),
        spent_before=running_sum(col("total_amount")),
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        (col("orders_before") + 1).alias("order_no"),
        days_between("previous_date", "order_date").alias("days_since_previous"),
        to_amount(to_amount("spent_before") + to_amount("total_amount")).alias(
            "running_spend"
        ),
    )


def category_purchase_sequences(
    spark: SparkSession, source: Source, *, min_share: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find sequences of two or three categories, across orders, bought by at least ``min_share`` of buyers.

    A customer matches A, B, C if their earliest B after their first A precedes their last C. This avoids
    a self-join on orders: purchases are joined only to one row per customer and category. A sequence
    is extended only if it already meets the support threshold.
    """
    shop = open_shop(spark, source)
    orders = sales.completed_orders(
        shop, "customer_id", "order_date", where=is_dated() & has_customer()
    )
    lines = sales.filter_categorised_lines(
        shop, sales.join_raw_order_lines(shop, orders)
    )
    purchases = materialize(
        lines.select(*orders.columns, "category").distinct().drop("order_id")
    )
    date_ranges = materialize(
        purchases.groupBy("customer_id", "category").agg(
            F.min("order_date").alias("first_at"), F.max("order_date").alias("last_at")
        )
    )
    min_customers = math.ceil(
        min_share * date_ranges.select("customer_id").distinct().count()
    )

    def find_frequent(df: DataFrame, *category_cols: str) -> DataFrame:
        counts = df.groupBy(*category_cols).agg(count("*").alias("customer_count"))
        return counts.filter(col("customer_count") >= min_customers)

    frequent_categories = materialize(find_frequent(date_ranges, "category"))
    date_ranges, purchases = (
        lookup_join(df, frequent_categories, "category", "left_semi")
        for df in (date_ranges, purchases)
    )
    first_purchases = date_ranges.select(
        "customer_id", col("category").alias("first_category"), "first_at"
    )
    last_purchases = date_ranges.select(
        "customer_id", col("category").alias("third_category"), "last_at"
    )

    pair_cols = ["first_category", "second_category"]
    customer_pairs = materialize(
        lookup_join(
            purchases,
            first_purchases,
            "customer_id",
            where=col("first_at") < col("order_date"),
            hot_in=purchases,
        )
        .groupBy(
            "customer_id", "first_category", col("category").alias("second_category")
        )
        .agg(F.min("order_date").alias("second_at"))
    )
    frequent_pairs = find_frequent(customer_pairs, *pair_cols)
    customer_triples = lookup_join(
        lookup_join(customer_pairs, frequent_pairs, pair_cols, "left_semi"),
        last_purchases,
        "customer_id",
        where=col("second_at") < col("last_at"),
    )
    return union_all(
        [find_frequent(customer_triples, *pair_cols, "third_category"), frequent_pairs]
    )
