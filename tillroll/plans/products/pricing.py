"""Pricing and margin analysis of order lines using point-in-time prices and costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    log,
    try_divide,
    var_pop,
    when,
)

from tillroll.functions.dates import month_label, month_start
from tillroll.functions.money import percent, total
from tillroll.functions.terms import is_dated, line_revenue
from tillroll.model import AMOUNT
from tillroll.operators.as_of import as_of_join
from tillroll.plans import sales
from tillroll.session import tasks_for_table
from tillroll.sources.shop import Shop, Source, open_shop


def line_price_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find order lines not charged at the effective list price, or sold before any list price existed.

    Detects discounts and pricing errors in orders of any status. The effective price is the latest one
    in the price feed at or before the order date; ``price_gap`` is the unit price minus that price.
    """
    shop = open_shop(spark, source)
    orders = shop.without_copies(
        shop.orders.filter(is_dated()).select("order_id", "order_date")
    )
    lines = (
        sales.join_distinct_order_lines(shop, orders)
        .drop("quantity")
        .dropna(subset=["product_id", "unit_price"])
    )
    mismatches = _with_value_as_of_order(shop, lines, "price").filter(
        ~col("unit_price").eqNullSafe(col("price"))
    )
    return mismatches.select(
        "order_item_id",
        "order_id",
        "product_id",
        "unit_price",
        col("price").alias("list_price"),
        col("changed_at").alias("listed_at"),
        (col("unit_price") - col("price")).cast(AMOUNT).alias("price_gap"),
    )


def category_margin_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return gross margin by month and category, using the cost as of each order date.

    Lines sold before any cost was known are counted in ``uncosted_lines`` and excluded from revenue and cost.
    """
    shop = open_shop(spark, source)
    lines = sales.join_distinct_order_lines(
        shop, sales.completed_orders(shop, "order_date", where=is_dated())
    )
    lines = lines.select(
        "order_item_id", "product_id", "order_date", "quantity", "unit_price"
    ).dropna()
    revenue = col("revenue")
    cost = col("cost_of_goods")
    return (
        sales.with_product(
            shop, _with_value_as_of_order(shop, lines, "cost"), "category"
        )
        .groupBy(month_start("order_date").alias("month"), "category")
        .agg(
            total(when(col("cost").isNotNull(), line_revenue())).alias("revenue"),
            total(col("quantity") * col("cost")).alias("cost_of_goods"),
            count_if(col("cost").isNull()).alias("uncosted_lines"),
        )
        .select(
            month_label("month").alias("month"),
            "category",
            revenue,
            cost,
            when(revenue > 0, percent(revenue - cost, revenue, AMOUNT)).alias(
                "margin_pct"
            ),
            "uncosted_lines",
        )
    )


def category_price_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate price elasticity per category: the percent change in line quantity per 1% change in price.

    Uses the within-product log-log regression slope, so price differences between products do not
    affect the estimate. Per-product covariance and variance are computed in a single aggregation.
    """
    shop = open_shop(spark, source)
    lines = sales.join_distinct_order_lines(shop, sales.completed_orders(shop))
    log_price = log("unit_price")
    log_quantity = log("quantity")
    row_count = count("*")
    price_varies = F.min("unit_price") < F.max("unit_price")
    product_stats = (
        lines.filter((col("quantity") > 0) & (col("unit_price") > 0))
        .groupBy("product_id")
        .agg(
            row_count.alias("lines"),
            when(price_varies, covar_pop(log_price, log_quantity) * row_count).alias(
                "xy"
            ),
            when(price_varies, var_pop(log_price) * row_count).alias("xx"),
        )
    )
    return (
        sales.enrich_product_totals(shop, product_stats, "category")
        .filter(col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.sum("lines").alias("line_count"),
            row_count.alias("product_count"),
            try_divide(F.sum("xy"), F.sum("xx")).alias("elasticity"),
        )
    )


def _with_value_as_of_order(
    shop: Shop, lines: DataFrame, value_column: str
) -> DataFrame:
    """Add the product's last known ``price`` or ``cost`` as of ``order_date``, and its ``changed_at``."""
    history = shop.price_changes.select(
        "product_id", "changed_at", "price_change_id", value_column
    ).dropna()
    return as_of_join(
        lines,
        history,
        ["product_id"],
        at="order_date",
        since="changed_at",
        tiebreak="price_change_id",
        hot_in=shop.order_items,
        tasks=tasks_for_table(shop.order_items),
    )
