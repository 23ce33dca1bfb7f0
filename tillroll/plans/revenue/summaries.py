"""Exact revenue summaries of completed orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    grouping,
    lead,
    lit,
    sequence,
    to_date,
    when,
    year,
)

from tillroll.functions.dates import month_label, month_start
from tillroll.functions.money import to_amount, or_zero, total
from tillroll.functions.terms import customer_segment, is_dated, line_revenue
from tillroll.operators.ranking import exact_percentiles
from tillroll.plans import sales
from tillroll.sources.shop import Source, open_shop


def revenue_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue, units and distinct orders for every combination of month, category and country.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for category and 1 for country. An
    order has one month and one country, so order counts are additive across those dimensions. Only the
    category rollup needs order IDs; the other subtotals are derived from the small pre-aggregated result.
    """
    shop = open_shop(spark, source)
    orders = sales.completed_orders(
        shop, month_start("order_date").alias("month"), "shipping_country"
    )
    order_dims = ["month", "shipping_country"]
    order_grouping_sets = [
        ["order_id", *order_dims, "category"],
        ["order_id", *order_dims],
    ]
    order_totals = (
        sales.with_product(
            shop, sales.join_distinct_order_lines(shop, orders), "category"
        )
        .groupingSets(order_grouping_sets, "order_id", *order_dims, "category")
        .agg(
            grouping("category").alias("all_categories"),
            total(line_revenue()).alias("revenue"),
            F.sum("quantity").alias("units"),
            lit(1).alias("order_count"),
        )
    )
    measures = [
        total("revenue").alias("revenue"),
        or_zero(F.sum("units")).alias("units"),
        F.sum("order_count").alias("order_count"),
    ]
    category_dims = ["all_categories", "category"]
    subtotal_sets = [
        [*category_dims, *columns]
        for columns in (order_dims, ["month"], ["shipping_country"], [])
    ]
    rolled_up = (
        grouping("month") * 4 + col("all_categories") * 2 + grouping("shipping_country")
    )
    return (
        order_totals.groupBy(*category_dims, *order_dims)
        .agg(*measures)
        .withColumn("month", month_label("month"))
        .groupingSets(subtotal_sets, *category_dims, *order_dims)
        .agg(rolled_up.cast("int").alias("rolled_up"), *measures)
        .select(
            "rolled_up",
            "month",
            "category",
            "shipping_country",
            "revenue",
            "units",
            "order_count",
        )
    )


def daily_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return gap-filled daily revenue per category, with trailing 7-day, 28-day and year-to-date sums.

    The windows run over one row per category and day, so their size is bounded by the date range.
    """
    shop = open_shop(spark, source)
    orders = sales.completed_orders(
        shop, to_date("order_date").alias("sales_day"), where=is_dated()
    )
    daily_revenue = (
        sales.filter_categorised_lines(
            shop, sales.join_distinct_order_lines(shop, orders)
        )
        .groupBy("category", "sales_day")
        .agg(total(line_revenue()).alias("revenue"))
    )
    next_sales_day = lead("sales_day").over(
        Window.partitionBy("category").orderBy("sales_day")
    )
    gap_filled = (
        daily_revenue.withColumn(
            "until", coalesce(date_sub(next_sales_day, 1), "sales_day")
        )
        .withColumn("order_day", explode(sequence("sales_day", "until")))
        .withColumn(
            "revenue",
            to_amount(when(col("order_day") == col("sales_day"), col("revenue"))),
        )
    )
    category_window = Window.partitionBy("category").orderBy("order_day")
    windows = {
        "revenue_7d": category_window.rowsBetween(-6, 0),
        "revenue_28d": category_window.rowsBetween(-27, 0),
        "revenue_ytd": Window.partitionBy("category", year("order_day")).orderBy(
            "order_day"
        ),
    }
    window_sums = (
        to_amount(F.sum("revenue").over(window)).alias(name)
        for name, window in windows.items()
    )
    return gap_filled.select("category", "order_day", "revenue", *window_sums)


def order_value_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact order value percentiles per customer segment, as a summary that is robust to outliers.

    Includes completed orders with a known customer and a non-null total. Percentiles use the nearest-rank
    method, so each is an actual order total.
    """
    shop = open_shop(spark, source)
    orders = sales.completed_orders(
        shop, "customer_id", "total_amount", where=col("total_amount").isNotNull()
    )
    segmented_orders = sales.with_customer(shop, orders, customer_segment())
    percentile_levels = {f"p{level}": level for level in (25, 50, 75, 90, 99)}
    percentiles = exact_percentiles(
        segmented_orders, ["customer_segment"], "total_amount", percentile_levels
    )
    return percentiles.withColumnRenamed("row_count", "order_count")
