"""Hot key detection for materialized tables, so that only skewed tables incur the cost of skew handling."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.session import shuffle_partitions, tasks_for_table

# Minimum fraction of rows for a key to be hot, which caps the number of hot keys at ten thousand.
MIN_HOT_SHARE = 0.0001

# The sample is sized to contain about this many rows of a key at the hot key threshold.
SAMPLED_ROWS_PER_KEY = 400


def find_hot_keys(
    table: DataFrame, key: str, num_partitions: int | None = None
) -> tuple[Any, ...]:
    """Return the values of ``key``, including null, that have more rows than an average shuffle partition.

    ``num_partitions`` defaults to the session's shuffle partition count. The result is cached, so
    the steps of a job share one scan of the column.
    """
    return _find_keys_above_share(
        table,
        key,
        max(
            MIN_HOT_SHARE,
            1 / (num_partitions or shuffle_partitions(table.sparkSession)),
        ),
    )


@lru_cache(maxsize=64)
def _find_keys_above_share(table: DataFrame, key: str, share: float) -> tuple[Any, ...]:
    num_rows = max(table.count(), 1)
    fraction = min(1.0, SAMPLED_ROWS_PER_KEY / (share * num_rows))
    counts = table.select(key).sample(fraction, seed=0).groupBy(key).count()
    return tuple(
        value
        for value, _ in counts.filter(
            col("count") > share * fraction * num_rows
        ).collect()
    )


def deduplicate_for_keys(
    df: DataFrame, keys: Sequence[str], hot_in: DataFrame
) -> DataFrame:
    """Deduplicate rows before a join or aggregation on ``keys``. ``hot_in`` is the materialized source of ``df``.

    A large table without hot keys is repartitioned by ``keys``, so one shuffle serves both steps. Otherwise
    the shuffle is on all columns, which spreads hot keys and removes duplicates map-side.
    """
    if is_broadcastable(hot_in) or find_hot_keys(hot_in, keys[0]):
        return df.distinct()
    return df.repartition(*keys).distinct()


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], hot_in: DataFrame
) -> DataFrame:
    """Repartition for an aggregation on ``keys``, with a fixed partition count based on the materialized source ``hot_in``.

    When there are nearly as many groups as rows, this avoids holding them in memory in scan tasks and coalesced
    partitions. A table with hot keys is left as is, so partial aggregation reduces it before the shuffle.
    """
    num_partitions = tasks_for_table(hot_in)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions and not find_hot_keys(hot_in, keys[0], num_partitions)
        else df
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold.

    PySpark has no public API for this. If the private API is unavailable, every DataFrame is treated as
    large, which adds a hot key check but does not affect results.
    """
    try:
        threshold = (
            df.sparkSession._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
        return (
            df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
        )
    except (AttributeError, Py4JError):
        return False
