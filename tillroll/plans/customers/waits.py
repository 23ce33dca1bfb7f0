"""Survival analysis of time to repeat purchase."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, product, when

from tillroll.functions.dates import days_between, start_of_day, month_label
from tillroll.model import DEFAULT_AS_OF
from tillroll.operators.ranking import top_per_group
from tillroll.plans import sales
from tillroll.sources.shop import Source, open_shop


def time_to_second_order(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate each signup-month cohort's cumulative repeat purchase rate by days since the first order.

    Uses the Kaplan-Meier estimator so cohorts of different ages are comparable: buyers with one completed
    order are right-censored at ``as_of`` (``still_waiting``) and are ``at_risk`` only until then. Returns
    one row per cohort and observed ``wait_days``. Buyers without a signup date form one cohort.
    """
    shop = open_shop(spark, source)
    orders = sales.completed_orders(
        shop, "customer_id", "order_date", where=col("order_date") < start_of_day(as_of)
    )
    has_second_order = count("*") == 2
    observation_end = when(has_second_order, F.max("order_date")).otherwise(
        start_of_day(as_of)
    )
    event_counts = (
        top_per_group(orders, ["customer_id"], ["order_date"], 2)
        .groupBy("customer_id")
        .agg(
            has_second_order.alias("came_back"),
            days_between(F.min("order_date"), observation_end).alias("wait_days"),
        )
        .join(shop.customers, "customer_id")
        .groupBy(month_label("signup_date").alias("cohort_month"), "wait_days")
        .agg(
            count_if("came_back").alias("repeat_customers"),
            count_if(~col("came_back")).alias("still_waiting"),
        )
    )
    # Window partitions stay small: each cohort now has one row per duration, regardless of its size.
    cohort_window = Window.partitionBy("cohort_month")
    repeat_customers = col("repeat_customers")
    at_risk = F.sum(repeat_customers + col("still_waiting")).over(
        cohort_window.orderBy(desc("wait_days"))
    )
    risk_table = event_counts.select(
        "cohort_month",
        "wait_days",
        at_risk.alias("at_risk"),
        repeat_customers,
        "still_waiting",
    )
    survival_probability = product(1 - repeat_customers / col("at_risk")).over(
        cohort_window.orderBy("wait_days")
    )
    return risk_table.withColumn("repeat_share", 1 - survival_probability)
