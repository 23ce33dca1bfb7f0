"""Impact of price changes on product sales."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from tillroll.functions.money import to_amount
from tillroll.functions.terms import is_dated, line_revenue
from tillroll.operators.joins import union_all
from tillroll.operators.ranking import latest_per_key
from tillroll.operators.running import (
    running_last,
    running_sum,
    with_running_aggregates,
)
from tillroll.plans import sales
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Source, open_shop

_CHANGE_COLUMNS = (
    "price_change_id",
    "product_id",
    "changed_at",
    "old_price",
    "new_price",
)


def price_change_impact(
    spark: SparkSession, source: Source, *, days: int = 28
) -> DataFrame:
    """Return units and revenue of completed orders in the ``days`` before and after each list price change.

    For changes with the same timestamp, the highest ``price_change_id`` is used. Periods are half-open,
    ``[start, end)``, and are not truncated by other changes. Each metric is the difference of two running
    totals, which avoids a range join that would fan out for high-volume products with many changes.
    """
    shop = open_shop(spark, source)
    prices = (
        shop.price_changes.drop("cost").withColumnRenamed("price", "new_price").dropna()
    )
    changes = with_running_aggregates(
        latest_per_key(prices, ["product_id", "changed_at"], ["price_change_id"]),
        ["product_id"],
        ["changed_at"],
        hot_in=shop.price_changes,
        old_price=running_last(col("new_price")),
    )
    boundaries = changes.filter("new_price != old_price").withColumn(
        "step", explode(lit([-1, 0, 1]))
    )
    boundaries = boundaries.withColumn(
        "moment", col("changed_at") + col("step") * lit(timedelta(days=days))
    )
    lines = sales.join_distinct_order_lines(
        shop,
        sales.completed_orders(
            shop, col("order_date").alias("moment"), where=is_dated()
        ),
    )

    # Boundary rows have a null order_item_id, so they sort before sales with the same timestamp.
    events = materialize(union_all([boundaries, lines.drop("order_id").dropna()]))
    aggregates = {
        "units": running_sum(col("quantity")),
        "revenue": running_sum(line_revenue()),
    }
    running_totals = with_running_aggregates(
        events, ["product_id"], ["moment", "order_item_id"], hot_in=events, **aggregates
    )

    def period_total(metric: str, end_step: int) -> Column:
        at_end, at_start = (
            F.max(when(col("step") == step, col(metric)))
            for step in (end_step, end_step - 1)
        )
        return at_end - at_start

    periods = {"before": 0, "after": 1}
    return (
        running_totals.filter(col("step").isNotNull())
        .groupBy(*_CHANGE_COLUMNS)
        .agg(
            *(
                period_total("units", step).alias(f"units_{period}")
                for period, step in periods.items()
            ),
            *(
                to_amount(period_total("revenue", step)).alias(f"revenue_{period}")
                for period, step in periods.items()
            ),
        )
    )
