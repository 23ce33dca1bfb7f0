"""Year-over-year revenue bridge analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillroll.functions.dates import start_of_day, months_before
from tillroll.functions.money import money_sum, rounded_ratio, total
from tillroll.functions.terms import line_revenue
from tillroll.model import DEFAULT_AS_OF
from tillroll.plans import sales
from tillroll.sources.shop import Source, open_shop


def category_revenue_bridge(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    months: int = 12,
) -> DataFrame:
    """Decompose each category's revenue change between the last ``months`` months and the preceding period.

    Products sold in only one period count as ``new_products`` or ``lost_products``. For the rest,
    ``volume_effect`` is the change in units at the previous average price, and ``price_effect`` is the
    residual. The four components reconcile ``previous_revenue`` with ``current_revenue`` to the cent. Only
    completed-order lines with a non-null price and a positive quantity are included.
    """
    shop = open_shop(spark, source)
    start, midpoint, end = (
        start_of_day(months_before(as_of, offset)) for offset in (2 * months, months, 0)
    )
    order_date = col("order_date")
    orders = sales.completed_orders(
        shop,
        (order_date >= midpoint).alias("recent"),
        where=(order_date >= start) & (order_date < end),
    )
    periods = {"previous": ~col("recent"), "current": col("recent")}
    product_totals = (
        sales.join_distinct_order_lines(shop, orders)
        .filter((col("quantity") > 0) & col("unit_price").isNotNull())
        .groupBy("product_id")
        .agg(
            *(
                money_sum(when(in_period, line_revenue())).alias(name)
                for name, in_period in periods.items()
            ),
            *(
                F.sum(when(in_period, col("quantity"))).alias(f"{name}_units")
                for name, in_period in periods.items()
            ),
        )
    )
    previous = col("previous")
    current = col("current")
    previous_units = col("previous_units")
    volume_effect = rounded_ratio(
        previous * (col("current_units") - previous_units), previous_units
    )
    return (
        sales.enrich_product_totals(shop, product_totals, "category")
        .groupBy("category")
        .agg(
            total(previous).alias("previous_revenue"),
            total(when(previous.isNull(), current)).alias("new_products"),
            total(when(current.isNull(), -previous)).alias("lost_products"),
            total(volume_effect).alias("volume_effect"),
            total(current - previous - volume_effect).alias("price_effect"),
            total(current).alias("current_revenue"),
        )
    )
