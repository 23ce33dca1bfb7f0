"""Incremental refresh of the daily revenue table from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from tillroll.functions.money import to_amount, or_zero, total
from tillroll.functions.terms import is_completed, is_dated
from tillroll.operators.joins import lookup_join
from tillroll.plans.changes.merge import (
    change_versions,
    filter_live_orders,
    open_order_store,
    plan_merge,
)
from tillroll.sources.scratch import materialize, scratch_path
from tillroll.sources.shop import Source, open_shop
from tillroll.sources.store import TableStore


def daily_revenue_refresh(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored daily revenue and return each day's metrics with the deltas from the feed.

    If ``out_dir`` has no daily table yet, it is first built from the snapshot. Only affected month
    partitions are rewritten, and reapplying a feed is a no-op.
    """
    shop = open_shop(spark, source)
    store = open_order_store(spark, out_dir or scratch_path(spark, "daily-revenue"))
    if not store.has("daily"):
        # Besides the aggregates, the store keeps only the orders that have changed since the snapshot.
        store.publish(
            {
                "daily": _aggregate_daily_metrics(shop.orders),
                "orders": change_versions(shop.order_changes).limit(0),
            }
        )
    previous_daily = store.read("daily").toDF(
        "order_date", "count_before", "revenue_before"
    )
    _apply_changes(store, shop.orders, shop.order_changes)
    return (
        store.read("daily")
        .join(previous_daily, "order_date", "full")
        .select(
            col("order_date").alias("order_day"),
            or_zero("order_count").alias("order_count"),
            to_amount("revenue").alias("revenue"),
            (or_zero("order_count") - or_zero("count_before")).alias(
                "order_count_change"
            ),
            to_amount(to_amount("revenue") - to_amount("revenue_before")).alias(
                "revenue_change"
            ),
        )
    )


def _apply_changes(store: TableStore, snapshot: DataFrame, changes: DataFrame) -> None:
    """Update the daily metrics by subtracting the old versions of changed orders and adding the new ones."""
    merge = plan_merge(store, changes)
    if merge is None:
        return
    previous = store.read("orders", merge.months)
    current = merge.versions
    newly_changed = current.join(previous, "order_id", "left_anti")
    from_snapshot = lookup_join(
        snapshot,
        newly_changed.select("order_id"),
        "order_id",
        "left_semi",
        hot_in=snapshot,
    )
    superseded = from_snapshot.unionByName(
        filter_live_orders(previous).select(*snapshot.columns)
    )
    retractions = _aggregate_daily_metrics(superseded).select(
        "order_date", -col("order_count"), -col("revenue")
    )
    deltas = materialize(
        _aggregate_daily_metrics(filter_live_orders(current)).union(retractions)
    )

    months = merge.months | store.partitions_of(deltas)
    daily = (
        store.read("daily", months)
        .union(deltas)
        .groupBy("order_date")
        .agg(
            F.sum("order_count").alias("order_count"), total("revenue").alias("revenue")
        )
        .filter(col("order_count") > 0)
    )
    store.publish(
        {
            "daily": daily,
            "orders": current.union(store.read("orders", months - merge.months)),
        },
        months,
    )


def _aggregate_daily_metrics(orders: DataFrame) -> DataFrame:
    return (
        orders.filter(is_completed() & is_dated())
        .select("order_id", to_date("order_date").alias("order_date"), "total_amount")
        .distinct()
        .groupBy("order_date")
        .agg(count("*").alias("order_count"), total("total_amount").alias("revenue"))
    )
