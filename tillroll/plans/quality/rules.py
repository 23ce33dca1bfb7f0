"""Checks for business rules that no schema enforces. Comparisons with null are not treated as violations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from tillroll.functions.money import or_zero
from tillroll.functions.terms import is_delete
from tillroll.model import MAX_LINES_PER_ORDER, MAX_QUANTITY, ORDERS, STATUSES
from tillroll.operators.joins import lookup_join, union_all
from tillroll.operators.ranking import latest_per_key
from tillroll.operators.running import running_last, with_running_aggregates
from tillroll.plans import sales
from tillroll.sources.shop import Source, open_shop


def dq_order_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per order and violated business rule.

    The rules: ``unknown_status``; a ``line_count`` outside 1 to 6; a ``repeated_product``; a line
    outside the ``quantity_range`` of 1 to 5; shipping to an ``other_country`` than the customer's; and
    an order date ``before_signup``. Orders of every status are checked.
    """
    shop = open_shop(spark, source)
    order_product_stats = (
        sales.deduplicate_by_order(
            shop, shop.order_items.drop("unit_price"), shop.order_items
        )
        .groupBy("order_id", "product_id")
        .agg(
            count("*").alias("lines"),
            bool_or(~col("quantity").between(1, MAX_QUANTITY)).alias("odd"),
        )
    )
    order_stats = order_product_stats.groupBy("order_id").agg(
        F.sum("lines").alias("lines"),
        bool_or(col("product_id").isNotNull() & (col("lines") > 1)).alias(
            "repeats_product"
        ),
        bool_or("odd").alias("has_odd_quantity"),
    )
    orders = sales.with_customer(
        shop, shop.unique("orders"), "country", "signup_date", how="left"
    )
    rules = {
        "unknown_status": ~col("status").isin(*STATUSES),
        "line_count": ~or_zero("lines").between(1, MAX_LINES_PER_ORDER),
        "repeated_product": col("repeats_product"),
        "quantity_range": col("has_odd_quantity"),
        "other_country": col("shipping_country") != col("country"),
        "before_signup": col("order_date") < col("signup_date"),
    }
    return _find_rule_violations(
        orders.join(order_stats, "order_id", "left"), rules, "order_id"
    )


def dq_product_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per product and violated catalogue rule. These violations distort margins or reports.

    The rules: ``cost_above_price``; ``sold_before_created``, based on completed orders; and
    ``unlisted_price``, where the catalogue price differs from the latest price in the price feed.
    """
    shop = open_shop(spark, source)
    lines = sales.join_raw_order_lines(shop, sales.completed_orders(shop, "order_date"))
    first_sales = lines.groupBy("product_id").agg(
        F.min("order_date").alias("first_sold_at")
    )
    prices = shop.price_changes.selectExpr(
        "product_id", "changed_at", "price_change_id", "price AS listed"
    ).dropna()
    latest_prices = latest_per_key(
        prices, ["product_id"], ["changed_at", "price_change_id"]
    )
    rules = {
        "cost_above_price": col("cost") > col("price"),
        "sold_before_created": col("first_sold_at") < col("created_at"),
        "unlisted_price": col("price") != col("listed"),
    }
    products = shop.products.join(first_sales, "product_id", "left").join(
        latest_prices, "product_id", "left"
    )
    return _find_rule_violations(products, rules, "product_id")


def dq_change_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per CDC event that is inconsistent with the order's prior state. A merge applies these silently.

    ``missing_order`` is an update or delete of an order that doesn't exist at that point, and
    ``existing_order`` is an insert of one that does; both indicate lost events. ``no_effect`` is a
    no-op update.
    """
    shop = open_shop(spark, source)
    state = struct((~is_delete()).alias("exists"), *ORDERS.columns).alias("state")
    changes = shop.unique("order_changes").select(
        "change_id", "order_id", "op", "changed_at", state
    )
    changed_order_ids = shop.order_changes.select("order_id").distinct()
    snapshot = lookup_join(
        shop.orders, changed_order_ids, "order_id", "left_semi", hot_in=shop.orders
    ).distinct()
    timeline = union_all(
        [changes, snapshot.withColumn("op", lit("insert")).select("order_id", state)]
    )
    transitions = with_running_aggregates(
        timeline,
        ["order_id"],
        ["changed_at", "change_id"],
        hot_in=shop.order_changes,
        before=running_last(col("state")),
    )

    existed = coalesce("before.exists", lit(False))
    is_insert = col("op") == "insert"
    rules = {
        "missing_order": ~existed & ~is_insert,
        "existing_order": existed & is_insert,
        "no_effect": existed & ~is_insert & (col("before") == col("state")),
    }
    return _find_rule_violations(transitions, rules, "change_id", "order_id")


def _find_rule_violations(
    df: DataFrame, rules: Mapping[str, Column], *key_columns: str
) -> DataFrame:
    violated_rules = array(
        *(when(condition, name) for name, condition in rules.items())
    )
    return df.select(*key_columns, explode(violated_rules).alias("rule")).filter(
        col("rule").isNotNull()
    )
