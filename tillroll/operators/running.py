"""Skew-resistant running aggregates that do not need a whole group in one task.

A window partitioned by key sorts each key in a single task. Here the rows are range-partitioned by key
and order into equal-sized slices, so a hot key spans many slices. Windows run within each slice, and the
carry-over from a key's preceding slices is joined from a table with at most two rows per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    last,
    lit,
    max_by,
    struct,
    when,
)

from tillroll.functions.money import or_zero
from tillroll.operators.joins import lookup_join
from tillroll.operators.skew import find_hot_keys
from tillroll.sources.scratch import materialize_and_measure


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be computed by merging partial results.

    ``in_window`` aggregates values that are already sorted, ``in_group`` aggregates values given
    their sort keys, and ``merge`` combines an earlier and a later partial result.
    """

    value: Column
    in_window: Callable[[Column], Column]
    in_group: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Build an aggregate for the sum of the preceding values, or 0 if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        lambda v, _: F.sum(v),
        lambda earlier, later: or_zero(earlier) + or_zero(later),
    )


def running_max(value: Column) -> RunningAggregate:
    """Build an aggregate for the maximum preceding value, or null if there is none."""
    return RunningAggregate(value, F.max, lambda v, _: F.max(v), greatest)


def running_last(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null preceding value, or null if there is none."""
    return RunningAggregate(
        value,
        lambda v: last(v, ignorenulls=True),
        lambda v, sort_key: max_by(v, when(v.isNotNull(), sort_key)),
        lambda earlier, later: coalesce(later, earlier),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    hot_in: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows with the same key.

    ``order`` is ascending and should be unique within a key, because tied rows stay in one slice.
    With no keys, the whole DataFrame is one sequence. If the first key has no hot values in ``hot_in``,
    the materialized source table of ``df``, slicing is skipped and a plain window is used.
    """
    null_carryover = {f"_{name}": lit(None) for name in aggregates}

    def apply_window(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        result_cols = (
            agg.merge(col(f"_{name}"), agg.in_window(agg.value).over(window)).alias(
                name
            )
            for name, agg in aggregates.items()
        )
        return input_df.select(*df.columns, *result_cols)

    if hot_in is not None and not find_hot_keys(hot_in, keys[0]):
        return apply_window(df.withColumns(null_carryover), *keys)

    # Range boundaries come from sampling, so materialize the slices before reading them more than once.
    sliced, last_slice = materialize_and_measure(
        df.repartitionByRange(*keys, *order).selectExpr(
            "*", "spark_partition_id() AS _slice", "0 AS _whole"
        ),
        F.max("_slice"),
    )
    keys = list(keys) or ["_whole"]
    if not last_slice:
        return apply_window(sliced.withColumns(null_carryover), *keys)
    carryover = broadcast(_aggregate_preceding_slices(sliced, keys, order, aggregates))
    sliced = lookup_join(sliced, carryover, [*keys, "_slice"], "left", match_nulls=True)
    return apply_window(
        sliced.repartitionById(last_slice + 1, col("_slice")), *keys, "_slice"
    )


def _aggregate_preceding_slices(
    sliced: DataFrame,
    keys: list[str],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute each aggregate over a key's preceding slices.

    Only the last key of a slice can continue into the next one. The result therefore has at most two
    rows per shuffle partition, regardless of data size, and is safe to broadcast.
    """
    last_keys = (
        sliced.groupBy("_slice").agg(F.max(struct(*keys)).alias("key")).select("key.*")
    )
    partials = (
        lookup_join(sliced, broadcast(last_keys), keys, "left_semi", match_nulls=True)
        .groupBy(*keys, "_slice")
        .agg(
            *(
                agg.in_group(agg.value, struct(*order)).alias(name)
                for name, agg in aggregates.items()
            )
        )
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return partials.select(
        *keys,
        "_slice",
        *(
            agg.in_window(col(name)).over(window).alias(f"_{name}")
            for name, agg in aggregates.items()
        ),
    )
