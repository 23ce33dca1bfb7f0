"""Approximate order value quantiles without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx

from tillroll.functions.dates import month_label, month_start
from tillroll.plans import sales
from tillroll.sources.shop import Source, open_shop

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_order_value_quantiles(
    spark: SparkSession, source: Source, *, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median, p90 and p99 of completed-order totals per month and over ``all`` time.

    Each estimate is an actual order total with a relative rank error of at most ``1 / accuracy``.
    """
    orders = sales.completed_orders(
        open_shop(spark, source),
        month_start("order_date").alias("month"),
        "total_amount",
    )
    estimates = percentile_approx("total_amount", list(QUANTILES.values()), accuracy)
    return (
        orders.dropna()
        .rollup("month")
        .agg(count("*").alias("order_count"), estimates.alias("estimates"))
        .select(
            coalesce(month_label("month"), lit("all")).alias("period"),
            "order_count",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )
