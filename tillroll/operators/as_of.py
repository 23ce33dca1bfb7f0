"""As-of (point-in-time) join of each fact to the version of its key that was valid at the time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, struct, xxhash64

from tillroll.operators.joins import lookup_join, union_all
from tillroll.operators.ranking import latest_per_key
from tillroll.operators.running import running_last, with_running_aggregates
from tillroll.sources.scratch import materialize

# Maximum number of versions a fact is compared with. Keys with longer histories use forward fill instead.
MAX_SHORT_HISTORY_VERSIONS = 64


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    since: str,
    tiebreak: str,
    hot_in: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join each fact to the latest version of its key with ``since`` at or before ``at``.

    For versions with the same timestamp, the highest ``tiebreak`` wins. Each fact is returned once, with
    nulls if no version was valid. Nulls never match. The DataFrames must share only the key columns.
    See ``lookup_join`` for ``hot_in`` and ``tasks``.
    """
    versions = materialize(
        latest_per_key(
            versions.dropna(subset=[*keys, since]), [*keys, since], [tiebreak]
        )
    )
    long_history_keys = (
        versions.groupBy(*keys)
        .count()
        .filter(col("count") > MAX_SHORT_HISTORY_VERSIONS)
        .select(*keys)
    )
    if long_history_keys.isEmpty():
        return _join_validity_periods(facts, versions, keys, at, since, hot_in, tasks)

    long_history_keys, facts = materialize(long_history_keys), materialize(facts)
    short_history = [
        lookup_join(df, long_history_keys, keys, "left_anti")
        for df in (facts, versions)
    ]
    long_history = [
        lookup_join(df, long_history_keys, keys, "left_semi")
        for df in (facts, versions)
    ]
    return _join_validity_periods(
        *short_history, keys, at, since, hot_in, tasks
    ).unionByName(_join_by_forward_fill(*long_history, keys, at, since))


def _join_validity_periods(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    hot_in: DataFrame | None,
    tasks: int | None,
) -> DataFrame:
    """Join facts to the validity periods of short histories, which avoids sorting the facts by time."""
    periods = versions.withColumn(
        "_until", lead(since).over(Window.partitionBy(*keys).orderBy(since))
    )
    in_period = (col(since) <= col(at)) & (
        col("_until").isNull() | (col(at) < col("_until"))
    )
    return lookup_join(
        facts, periods, keys, "left", where=in_period, hot_in=hot_in, tasks=tasks
    ).drop("_until")


def _join_by_forward_fill(
    facts: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, since: str
) -> DataFrame:
    """Union facts with versions and forward-fill the latest version in time order, slice by slice."""
    payload = struct(*(name for name in versions.columns if name not in keys))
    # Versions have a null _fact, so they sort before facts with the same timestamp.
    # The hash distributes those facts across slices.
    timeline = union_all(
        [
            facts.withColumns({"_time": col(at), "_fact": xxhash64(*facts.columns)}),
            versions.select(
                *keys, col(since).alias("_time"), payload.alias("_version")
            ),
        ]
    )
    filled = with_running_aggregates(
        timeline, keys, ["_time", "_fact"], in_force=running_last(col("_version"))
    )
    return filled.filter(col("_fact").isNotNull()).select(*facts.columns, "in_force.*")
