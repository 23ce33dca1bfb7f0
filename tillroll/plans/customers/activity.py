"""Customer activity, retention and reactivation metrics.

Orders are first reduced to one row per customer and day or month. This bounds each customer's window
partition by the number of calendar periods, regardless of how many orders the account has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    least,
    lit,
    month,
    sequence,
    to_date,
    when,
    year,
)

from tillroll.functions.dates import month_label, month_start
from tillroll.functions.money import percent, total
from tillroll.functions.terms import has_customer, is_completed, is_dated
from tillroll.plans import sales
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop, Source, open_shop

TRAILING_DAYS = (1, 7, 30)


def cohort_retention_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly retention rate and revenue for each signup-month cohort.

    ``month_offset`` counts calendar months from signup, so cohorts can be compared at the same age.
    Only completed orders count. Months with none, and months before the signup month, are omitted.
    """
    shop = open_shop(spark, source)
    cohort_members = shop.customers.select(
        "customer_id", month_start("signup_date").alias("cohort")
    ).dropna()
    monthly_spend = (
        sales.completed_orders(
            shop,
            "customer_id",
            month_start("order_date").alias("month"),
            "total_amount",
        )
        .groupBy("customer_id", "month")
        .agg(total("total_amount").alias("spend"))
    )
    cohort_activity = (
        monthly_spend.join(cohort_members, "customer_id")
        .filter(col("month") >= col("cohort"))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"), total("spend").alias("revenue"))
    )
    offset = (year("month") - year("cohort")) * 12 + month("month") - month("cohort")
    return cohort_activity.join(
        cohort_members.groupBy("cohort").agg(count("*").alias("cohort_size")), "cohort"
    ).select(
        month_label("cohort").alias("cohort_month"),
        offset.alias("month_offset"),
        "cohort_size",
        "active_customers",
        percent(col("active_customers"), col("cohort_size")).alias("retention_pct"),
        "revenue",
    )


def customer_growth_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month.

    Shows whether growth comes from acquisition or retention. Retained customers also completed an order
    in the previous month, reactivated customers return after a gap, and lapsed customers were active in
    the previous month but not this one. Months with no active customers are included.
    """
    activity = _get_active_periods(open_shop(spark, source), month_start("order_date"))
    monthly_counts = materialize(
        activity.groupBy("period").agg(
            count("*").alias("active"),
            count_if(col("previous").isNull()).alias("new"),
            count_if(add_months("previous", 1) == col("period")).alias("retained"),
        )
    )
    calendar = monthly_counts.select(
        sequence(F.min("period"), F.max("period"), expr("INTERVAL 1 MONTH")).alias(
            "all"
        )
    )
    previous_month = monthly_counts.select(
        add_months("period", 1).alias("period"), col("active").alias("active_before")
    )
    active = col("active")
    new = col("new")
    retained = col("retained")
    return (
        calendar.select(explode("all").alias("period"))
        .join(monthly_counts, "period", "left")
        .join(previous_month, "period", "left")
        .fillna(0)
        .select(
            month_label("period").alias("month"),
            active.alias("active_customers"),
            new.alias("new_customers"),
            retained.alias("retained_customers"),
            (active - new - retained).alias("reactivated_customers"),
            (col("active_before") - retained).alias("lapsed_customers"),
        )
    )


def rolling_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact distinct buyer counts over trailing 1, 7 and 30-day windows for each day with orders.

    A customer is counted once per window, on the active day whose previous active day falls before the
    window. This turns distinct counts into sums over counts pre-aggregated by (day, gap).
    """
    max_window_days = max(TRAILING_DAYS)
    gap = least(datediff("period", "previous"), lit(max_window_days)).alias("gap")
    gap_counts = (
        _get_active_periods(open_shop(spark, source), to_date("order_date"))
        .groupBy("period", gap)
        .count()
    )
    age = col("age")
    buyer_counts = (
        F.sum(when((age < days) & (age + col("gap") >= days), col("count"))).alias(
            f"buyers_{days}d"
        )
        for days in TRAILING_DAYS
    )
    return (
        gap_counts.withColumn(
            "age", explode(sequence(lit(0), lit(max_window_days - 1)))
        )
        .groupBy(date_add("period", age).alias("order_day"))
        .agg(*buyer_counts)
        .filter(col("buyers_1d") > 0)
    )


def _get_active_periods(shop: Shop, period: Column) -> DataFrame:
    """Return each ``period`` in which a customer completed an order, with their ``previous`` active period."""
    orders = shop.orders.filter(is_completed() & is_dated() & has_customer())
    activity = orders.select("customer_id", period.alias("period")).distinct()
    return activity.withColumn(
        "previous",
        lag("period").over(Window.partitionBy("customer_id").orderBy("period")),
    )
