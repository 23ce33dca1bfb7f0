"""Volume anomaly detection for missing or duplicated batches, which row-level checks cannot catch."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    greatest,
    lit,
    percentile,
    sqrt,
    to_date,
    weekday,
    when,
)

from tillroll.functions.dates import start_of_day
from tillroll.model import DEFAULT_AS_OF
from tillroll.operators.joins import union_all
from tillroll.sources.shop import Source, open_shop

# Tables that receive new rows daily, mapped to their event time column.
DATE_COLUMNS = {
    "customers": "signup_date",
    "orders": "order_date",
    "reviews": "created_at",
}

# A daily count is anomalous if it deviates from the baseline by more than both this fraction of the
# baseline and this many standard deviations, assuming Poisson-distributed counts.
ANOMALY_SHARE = 0.5
ANOMALY_DEVIATIONS = 4


def dq_daily_volume(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    days: int = 365,
    weeks: int = 8,
) -> DataFrame:
    """Return recent daily signup, order and review counts, with a ``verdict`` of ``low``, ``high`` or ``usual``.

    The baseline, ``usual_count``, is the median for the same weekday over the preceding ``weeks``. Empty days
    are included and duplicate rows are counted, so both missing and duplicated batches are detected.
    """
    shop = open_shop(spark, source)
    report_start = as_of - timedelta(days=days)
    lookback_start = report_start - timedelta(weeks=weeks)
    date_spine = spark.range((as_of - lookback_start).days, numPartitions=1)
    date_spine = date_spine.select(
        date_add(lit(lookback_start), col("id").cast("int")).alias("day")
    )

    def get_padded_dates(table_name: str, timestamp_column: str) -> DataFrame:
        recent = shop.table(table_name).filter(
            (col(timestamp_column) >= start_of_day(lookback_start))
            & (col(timestamp_column) < start_of_day(as_of))
        )
        event_dates = recent.select(
            to_date(timestamp_column).alias("day"), lit(True).alias("is_row")
        )
        return union_all([event_dates, date_spine]).withColumn(
            "table_name", lit(table_name)
        )

    # Each window partition has one row per week, regardless of daily volume.
    baseline_window = (
        Window.partitionBy("table_name", weekday("day"))
        .orderBy("day")
        .rowsBetween(-weeks, -1)
    )
    row_count = col("row_count")
    baseline = col("usual_count")
    tolerance = greatest(
        ANOMALY_SHARE * baseline, ANOMALY_DEVIATIONS * sqrt(baseline + 1)
    )
    verdict = (
        when(row_count < baseline - tolerance, "low")
        .when(row_count > baseline + tolerance, "high")
        .otherwise("usual")
    )
    return (
        union_all(
            get_padded_dates(table_name, timestamp_column)
            for table_name, timestamp_column in DATE_COLUMNS.items()
        )
        .groupBy("table_name", "day")
        .agg(count("is_row").alias("row_count"))
        .withColumn("usual_count", percentile("row_count", 0.5).over(baseline_window))
        .filter(col("day") >= report_start)
        .withColumn("verdict", verdict)
    )
