"""Join and union helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import IntegralType

from tillroll.operators.skew import find_hot_keys, is_broadcastable
from tillroll.session import fits_in_tasks, shuffle_partitions

# Maximum number of key ranges to push down into a scan.
KEY_RANGES = 64


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    match_nulls: bool = False,
    hot_in: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension with few rows per key.

    Supports inner joins and the left join types. ``where`` is an additional join condition, and
    ``match_nulls`` enables null-safe key equality. Skew is handled in one of three ways:

    - Spark broadcasts ``dimension`` if it is small enough, so the facts are not shuffled.
    - Otherwise the hot keys of ``hot_in``, the materialized source table of the facts, are salted.
      Detection uses row counts, so it also catches duplicates, which compress too well to look large.
    - Adaptive query execution (AQE) splits any remaining skewed partitions, but only if both sides come
      directly from a shuffle. A dimension that was just grouped by the join key would skip its shuffle;
      joining on a computed copy of the key prevents that.

    Unless ``dimension`` is broadcastable, ``tasks`` fixes the partition count for the join and later steps on
    the same keys. AQE neither coalesces nor splits those partitions, so pass ``hot_in`` too. If each partition
    of ``dimension`` is known to be small, a shuffle hash join is used to avoid sorting the facts.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if (
        hot_in is not None
        and not is_broadcastable(dimension)
        and (hot_keys := find_hot_keys(hot_in, keys[0], tasks))
    ):
        salted = _salt_hot_keys(
            facts,
            dimension,
            keys[0],
            hot_keys,
            tasks or shuffle_partitions(facts.sparkSession),
        )
        return lookup_join(
            *salted,
            [*keys, "_salt"],
            how,
            where=where,
            match_nulls=match_nulls,
            tasks=tasks,
        ).drop("_salt")
    if tasks and not is_broadcastable(dimension):
        facts = facts.repartition(tasks, *keys)
        if fits_in_tasks(tasks, dimension):
            dimension = dimension.hint("shuffle_hash")

    key_aliases = {key: f"_lookup_{key}" for key in keys}
    dimension = dimension.selectExpr(
        "*",
        *(
            f"greatest(`{key}`, `{key}`) AS `{alias}`"
            for key, alias in key_aliases.items()
        ),
    )
    equality_op = "<=>" if match_nulls else "="
    keys_match = expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
        )
    )
    condition = keys_match if where is None else keys_match & where
    return facts.join(dimension.drop(*keys), condition, how).drop(*key_aliases.values())


def filter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large materialized table whose numeric ``key`` occurs in the smaller ``keys_df``.

    Ranges covering the requested keys are pushed down into the scan, so Parquet can skip the data
    between them. A single old key among recent ones adds just one narrow range.
    """
    min_key, max_key = (
        value or 0 for value in keys_df.agg(F.min(key), F.max(key)).first()
    )
    bucket_width = (max_key - min_key) // KEY_RANGES + 1
    buckets = (
        keys_df.select(key)
        .dropna()
        .groupBy(expr(f"`{key}` div {bucket_width}"))
        .agg(F.min(key), F.max(key))
    )
    ranges: list[list[int]] = []
    for _, start, end in sorted(buckets.collect()):
        if ranges and start - ranges[-1][1] <= bucket_width:
            ranges[-1][1] = end
        else:
            ranges.append([start, end])
    in_range = table.filter(
        reduce(or_, (col(key).between(*bounds) for bounds in ranges), lit(False))
    )
    return lookup_join(
        in_range, keys_df.select(key).distinct(), key, "left_semi", hot_in=in_range
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _salt_hot_keys(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    hot_keys: Sequence[Any],
    num_partitions: int,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to both sides, replicating the dimension rows of hot keys for every salt value.

    The salt combines a fact's first non-key integer column (usually its id), which spreads the rows of one
    partition, with its partition id, which spreads duplicates. Hashing entire rows would prevent column pruning.
    """
    integer_cols = (
        field.name for field in facts.schema if isinstance(field.dataType, IntegralType)
    )
    non_key_cols = [f"`{name}`" for name in integer_cols if name != key]
    salt_hash = F.hash(lit(0), *non_key_cols[:1]).cast("bigint") + spark_partition_id()
    is_hot = col(key).isin(*hot_keys) | col(key).isNull()
    num_salts = when(is_hot, num_partitions).otherwise(1)
    return (
        facts.withColumn("_salt", pmod(salt_hash, num_salts).cast("int")),
        dimension.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))),
    )
