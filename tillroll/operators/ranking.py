"""Per-group ranking: top-k rows, latest records and percentiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tillroll.operators.joins import lookup_join
from tillroll.operators.running import running_sum, with_running_aggregates
from tillroll.sources.scratch import materialize

# Largest k for which Spark applies a per-group top-k limit in each task before the shuffle.
MAX_PARTIAL_TOP_K = 1000


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    The limit is also applied map-side, so a skewed group shuffles only ``k`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def top_rows(
    df: DataFrame, scope: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows by ``order`` for each ``scope`` group, or overall if ``scope`` is empty."""
    if not scope:
        return df.orderBy(*order).limit(k)
    return top_per_group(df, scope, order, k, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(F.max(struct(*order, *value_cols)).alias("latest"))
    return latest.select(*keys, "latest.*").select(*df.columns)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's ``row_count`` and the nearest-rank percentiles of the non-null column ``value_col``.

    ``percentiles`` maps output column names to integer percentages. Rows are counted per value first, and the
    counts are accumulated over range partitions, so no task has to hold all of a group's values.
    """
    counts = materialize(df.groupBy(*keys, value_col).agg(count("*").alias("_rows")))
    group_sizes = counts.groupBy(*keys).agg(F.sum("_rows").alias("row_count"))
    cumulative_counts = with_running_aggregates(
        counts, keys, [value_col], rows_below=running_sum(col("_rows"))
    )
    return (
        lookup_join(cumulative_counts, group_sizes, keys, match_nulls=True)
        .groupBy(*keys, "row_count")
        .agg(
            *(
                F.max(
                    when(
                        col("rows_below") * 100 < col("row_count") * percent,
                        col(value_col),
                    )
                ).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )
