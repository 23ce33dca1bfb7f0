"""Order status history and time spent in each status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit, struct, when

from tillroll.functions.dates import seconds_between
from tillroll.functions.terms import is_delete
from tillroll.operators.joins import lookup_join, union_all
from tillroll.operators.ranking import exact_percentiles
from tillroll.operators.running import (
    running_last,
    running_sum,
    with_running_aggregates,
)
from tillroll.sources.parquet import write_table
from tillroll.sources.scratch import materialize, scratch_path
from tillroll.sources.shop import Shop, Source, open_shop

_CHANGE_ORDER = ["changed_at", "change_id"]


def order_status_history(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of order statuses and write it to ``<out_dir>/status_history``.

    ``valid_from`` is null for a period that began before the snapshot, and ``valid_to`` is null for the
    current period. The table depends only on the snapshot and the feed, so reruns are idempotent.
    """
    shop = open_shop(spark, source)
    changed_ids = shop.order_changes.select("order_id").distinct()
    snapshot = shop.orders.select("order_id", "status").distinct()
    period_starts = _get_status_transitions(
        shop,
        union_all(
            [
                _get_status_history(shop),
                lookup_join(snapshot, changed_ids, "order_id", "left_semi"),
            ]
        ),
    )

    # Each transition closes the previous period. A sentinel row, sorted last, yields the open-ended period.
    period_ends = with_running_aggregates(
        union_all(
            [
                period_starts.withColumn("is_current", lit(False)),
                changed_ids.withColumn("is_current", lit(True)),
            ]
        ),
        ["order_id"],
        ["is_current", *_CHANGE_ORDER],
        hot_in=shop.order_changes,
        period=running_last(struct("status", col("changed_at").alias("valid_from"))),
        version=running_sum(lit(1)),
    )
    periods = period_ends.filter(col("version") > 0).select(
        "order_id",
        col("version").cast("int"),
        "period.*",
        col("changed_at").alias("valid_to"),
        "is_current",
    )
    unchanged = lookup_join(snapshot, changed_ids, "order_id", "left_anti")
    history = union_all(
        [periods, unchanged.withColumns({"version": lit(1), "is_current": lit(True)})]
    )
    return write_table(
        history, f"{out_dir or scratch_path(spark, 'history')}/status_history"
    )


def order_status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count the transitions between each pair of statuses, with their exact median and p90 durations.

    Useful for finding fulfilment bottlenecks. Deletes map to the status ``deleted``. Changes with a null
    or unchanged status are ignored, and the snapshot is excluded because it has no change timestamps.
    """
    shop = open_shop(spark, source)
    period_starts = _get_status_transitions(
        shop, _get_status_history(shop).dropna(subset="status")
    )
    previous_state = running_last(struct("status", "changed_at"))
    with_previous = with_running_aggregates(
        period_starts,
        ["order_id"],
        _CHANGE_ORDER,
        hot_in=shop.order_changes,
        origin=previous_state,
    )
    transitions = with_previous.filter(col("origin").isNotNull()).select(
        "order_id",
        col("origin.status").alias("from_status"),
        col("status").alias("to_status"),
        seconds_between(col("origin.changed_at"), col("changed_at")).alias("seconds"),
    )
    transitions = materialize(transitions)
    group_cols = ["from_status", "to_status"]
    order_counts = transitions.groupBy(*group_cols).agg(
        count_distinct("order_id").alias("order_count")
    )
    durations = exact_percentiles(
        transitions, group_cols, "seconds", {"median_seconds": 50, "p90_seconds": 90}
    )
    return durations.join(order_counts, group_cols).select(
        *group_cols,
        col("row_count").alias("moves"),
        "order_count",
        "median_seconds",
        "p90_seconds",
    )


def _get_status_history(shop: Shop) -> DataFrame:
    """Return the order's ``status`` after each change."""
    status = when(is_delete(), "deleted").otherwise(col("status"))
    return shop.order_changes.select(
        "order_id", *_CHANGE_ORDER, status.alias("status")
    ).distinct()


def _get_status_transitions(shop: Shop, history: DataFrame) -> DataFrame:
    """Drop consecutive duplicate statuses, keeping the first. Snapshot rows have no timestamp and sort first."""
    state = struct("status")
    with_previous = with_running_aggregates(
        history,
        ["order_id"],
        _CHANGE_ORDER,
        hot_in=shop.order_changes,
        previous=running_last(state),
    )
    return with_previous.filter(~col("previous").eqNullSafe(state)).drop("previous")
