"""Exact item co-occurrence counts, without enumerating every pair in a large basket.

Three steps keep the work nearly linear in the number of ``(basket, item)`` rows:

1. Items in fewer than ``min_baskets`` baskets cannot be part of a frequent pair and are dropped.
2. Each item is *deferred* (the ``parked`` column) in its ``min_baskets - 1`` widest baskets, where it
   generates no candidate pairs. Two items that share ``min_baskets`` baskets are both still active in
   the narrowest of them, so every frequent pair becomes a candidate (prefix filtering; Chaudhuri, Ganti
   and Kaushik, 2006). A basket containing the whole catalogue therefore generates no candidates.
3. Candidate pairs are joined to their deferred baskets to make the counts exact.

The ``scope`` columns divide the rows into independent groups, such as storefronts with their own
ids. All groups are counted in one pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from tillroll.operators.joins import lookup_join, union_all
from tillroll.operators.ranking import MAX_PARTIAL_TOP_K, top_per_group, top_rows
from tillroll.operators.skew import repartition_by_keys, find_hot_keys, is_broadcastable
from tillroll.session import shuffle_partitions, tasks_for_table, tasks_for_rows
from tillroll.sources.scratch import materialize, materialize_inline

# Baskets of up to this many items are paired within a single row. Wider ones are split into tiles of this size.
MAX_NARROW_BASKET_SIZE = 32

# Baskets of up to this many items are also paired within a single row, provided they are rare enough to
# add no more pairs than a table of narrow baskets could produce.
OUTLIER_BASKET_SIZE = 512

# This many distinct pairs fit in any task's memory, so they are best aggregated map-side.
FEW_PAIRS = 1_000_000

# Approximate number of salt buckets per task when joining the baskets of frequent items or pairs.
SHARES_PER_TASK = 10

_PAIR_COLUMNS = ["item1", "item2"]


class PairCounter:
    """Finds the item pairs (``item1`` < ``item2``) that co-occur in at least ``min_baskets`` baskets.

    ``basket_items`` must be materialized and deduplicated.
    """

    def __init__(
        self, basket_items: DataFrame, min_baskets: int, scope: Sequence[str] = ()
    ):
        self._members = basket_items
        self._min_baskets = min_baskets
        self._scope = scope
        basket_keys = ["basket", *scope]
        item_keys = ["item", *scope]
        pruned, frequent_items = basket_items, None
        if min_baskets > 1:
            num_partitions = tasks_for_table(basket_items)
            counts = self._count_baskets(basket_items, ["item"], num_partitions)
            frequent_items = materialize(counts.filter(col("together") >= min_baskets))
            pruned = _filter_by_counted_keys(
                basket_items, frequent_items, item_keys, num_partitions
            )

        self._common = frequent_items
        self._narrow = pruned
        self._wide = None
        wide_baskets, self._tasks = _measure_baskets(basket_items, scope)
        if wide_baskets is not None:
            self._narrow = lookup_join(
                pruned, wide_baskets, basket_keys, "left_anti", hot_in=basket_items
            )
            self._wide = materialize(
                _mark_deferred_baskets(
                    lookup_join(pruned, wide_baskets, basket_keys, hot_in=basket_items),
                    min_baskets - 1,
                    scope,
                )
            )
        if self._tasks:
            self._narrow = self._narrow.repartition(self._tasks, *basket_keys)

    def frequent_pairs(self) -> DataFrame:
        """Return the scope columns, ``item1``, ``item2`` and ``together``, the exact number of baskets containing both."""
        counts = self._count_baskets(
            self._proposed(),
            _PAIR_COLUMNS,
            self._tasks if self._worth_sifting() else None,
        )
        if self._wide is not None and self._min_baskets > 1:
            counts = materialize(counts)
            deferred = self._parked(counts).withColumn("together", lit(1))
            counts = (
                union_all([counts, deferred])
                .groupBy(*self._scope, *_PAIR_COLUMNS)
                .agg(F.sum("together").alias("together"))
            )
        return counts.filter(col("together") >= self._min_baskets)

    def baskets_of(self, frequent_pairs: DataFrame) -> DataFrame:
        """Return the scope columns, ``basket``, ``item1`` and ``item2`` for each occurrence of a frequent pair.

        Pass the output of ``frequent_pairs()``, including its counts and preferably materialized.
        """
        matched = _filter_by_counted_keys(
            self._proposed(),
            frequent_pairs,
            [*_PAIR_COLUMNS, *self._scope],
            self._tasks,
        )
        return (
            matched
            if self._wide is None
            else matched.unionByName(self._parked(frequent_pairs))
        )

    def _worth_sifting(self) -> bool:
        """Return whether to prune early: many distinct pairs are possible, and no deferred basket can add to a count."""
        if not self._tasks or self._common is None or self._wide is not None:
            return False
        return math.comb(self._common.count(), 2) > FEW_PAIRS

    def _count_baskets(
        self, df: DataFrame, item_cols: Sequence[str], num_partitions: int | None
    ) -> DataFrame:
        """Count the baskets per value of ``item_cols`` as ``together``. Setting ``num_partitions`` prunes rare values.

        Only a hot item, or a pair of hot items, can overload a task. These are salted, and their partial
        counts are summed without pruning.
        """
        keys = [*self._scope, *item_cols]
        if not num_partitions:
            return df.groupBy(keys).agg(count("*").alias("together"))
        hot_items = find_hot_keys(self._members, "item", num_partitions)
        is_hot = (
            reduce(and_, (col(name).isin(*hot_items) for name in item_cols))
            if hot_items
            else lit(False)
        )
        df = df.select(
            *keys,
            when(is_hot, pmod(F.hash("basket"), lit(num_partitions))).alias("share"),
        )
        partial_counts = (
            df.repartition(num_partitions, *df.columns).groupBy(df.columns).count()
        )
        pruned = partial_counts.filter(
            col("share").isNotNull() | (col("count") >= self._min_baskets)
        )
        return pruned.groupBy(keys).agg(F.sum("count").alias("together"))

    def _proposed(self) -> DataFrame:
        """Return the candidate pairs, once per basket in which both items are active."""
        pairs = _generate_pairs_in_rows(self._narrow, self._scope)
        if self._wide is None:
            return pairs
        return pairs.unionByName(
            _generate_tiled_pairs(self._wide.filter(~col("parked")), self._scope)
        )

    def _parked(self, pairs: DataFrame) -> DataFrame:
        """Return the baskets of the given pairs in which at least one of the two items is deferred."""
        scope = self._scope

        def find_deferred_baskets(
            deferred_col: str, partner_col: str, partners: DataFrame
        ) -> DataFrame:
            deferred = self._wide.filter("parked").select(
                *scope, "basket", col("item").alias(deferred_col)
            )
            partners = partners.select(*scope, "basket", col("item").alias(partner_col))
            candidates = lookup_join(
                pairs.select(*scope, deferred_col, partner_col),
                deferred,
                [deferred_col, *scope],
            )
            return candidates.join(
                partners, [*scope, "basket", partner_col], "left_semi"
            )

        active = self._wide.filter(~col("parked"))
        return union_all(
            [
                find_deferred_baskets("item1", "item2", self._wide),
                find_deferred_baskets("item2", "item1", active),
            ]
        )


def top_pairs(
    basket_items: DataFrame,
    k: int,
    scope: Sequence[str] = (),
    eligible: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the ``k`` pairs per scope that share the most baskets, breaking ties by the lowest item ids.

    ``basket_items`` must be materialized and may contain duplicates. Only rows that pass the ``eligible``
    filter are counted. That filter can be expensive, so it is applied once the candidate items are known.

    Pairs of the most frequent items give a lower bound (``floor``) on the top ``k`` counts. If no other item
    has that many rows, those pairs are the result; otherwise the bound prunes the full search.
    """
    item_keys = ["item", *scope]
    order = [desc("together"), *_PAIR_COLUMNS]
    counts = materialize(basket_items.groupBy(item_keys).count())

    def get_eligible_rows(items: DataFrame) -> DataFrame:
        return eligible(
            lookup_join(
                basket_items, items, item_keys, "left_semi", hot_in=basket_items
            )
        )

    top_items = materialize_inline(
        top_rows(counts, scope, [desc("count"), "item"], MAX_NARROW_BASKET_SIZE)
    )
    seed_pairs = materialize_inline(
        top_rows(
            _count_pairs(
                _generate_pairs_in_rows(get_eligible_rows(top_items), scope), scope
            ),
            scope,
            order,
            k,
        )
    )
    unresolved_scopes = (
        union_all([top_items, seed_pairs])
        .groupBy(*scope)
        .agg(
            when(count("together") == k, F.min("together")).otherwise(1).alias("floor"),
            when(count("count") == MAX_NARROW_BASKET_SIZE, F.min("count")).alias(
                "reach_of_others"
            ),
        )
        .filter(col("reach_of_others") >= col("floor"))
    )
    min_support = unresolved_scopes.agg(F.min("floor")).first()[0]
    if min_support is None:
        return top_rows(seed_pairs, scope, order, k)

    with_bounds = (
        lookup_join(counts, materialize(unresolved_scopes), scope)
        if scope
        else counts.withColumn("floor", lit(min_support))
    )
    candidate_rows = materialize(
        get_eligible_rows(with_bounds.filter(col("count") >= col("floor"))).distinct()
    )
    pair_dfs = [
        seed_pairs,
        PairCounter(candidate_rows, max(min_support, 2), scope).frequent_pairs(),
    ]
    if min_support == 1:
        # Pairs that occur once rank by item id alone, and a basket's lowest k pairs use only its lowest k + 1 items.
        lowest_items = top_per_group(
            candidate_rows, ["basket", *scope], ["item"], k + 1
        )
        pair_dfs.append(
            _generate_pairs_in_rows(lowest_items, scope).withColumn("together", lit(1))
        )
    pairs = (
        union_all(pair_dfs)
        .groupBy(*scope, *_PAIR_COLUMNS)
        .agg(F.max("together").alias("together"))
    )
    return top_rows(pairs, scope, order, k)


def _count_pairs(pairs: DataFrame, scope: Sequence[str]) -> DataFrame:
    return pairs.groupBy(*scope, *_PAIR_COLUMNS).agg(count("*").alias("together"))


def _filter_by_counted_keys(
    df: DataFrame, counts: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Return the rows whose ``keys`` occur in ``counts``, which has one row per key with its basket count in ``together``.

    If there are too many keys to broadcast, a salted join runs in ``num_partitions`` partitions. Each key is salted
    in proportion to its count, so a best seller is spread out without replicating its many rare pairs.
    """
    if is_broadcastable(keys_df := counts.select(*keys)):
        return lookup_join(df, keys_df, keys, "left_semi")
    total_buckets = SHARES_PER_TASK * (
        num_partitions or shuffle_partitions(df.sparkSession)
    )
    bucket_size = (counts.agg(F.sum("together")).first()[0] or 0) // total_buckets + 1
    buckets_per_key = counts.select(
        *keys, ceil(col("together") / bucket_size).alias("shares")
    )
    # Safe to broadcast: fewer than ``total_buckets`` keys can have more than one salt bucket.
    with_buckets = lookup_join(
        df, broadcast(buckets_per_key.filter(col("shares") > 1)), keys, "left"
    )
    salted = with_buckets.select(
        *df.columns, pmod(F.hash("basket"), coalesce("shares", lit(1))).alias("share")
    )
    keys_df = buckets_per_key.select(
        *keys, explode(sequence(lit(0), col("shares") - 1)).alias("share")
    )
    # Use an inner join, because Spark would push a semi join below the repartition.
    return lookup_join(salted, keys_df, [*keys, "share"], tasks=num_partitions).drop(
        "share"
    )


def _measure_baskets(
    basket_items: DataFrame, scope: Sequence[str]
) -> tuple[DataFrame | None, int | None]:
    """Return the baskets too wide to pair within a row, with their ``width`` (or None), and a partition count for the rest.

    The partition count is based on the number of items and pairs, which the input size in bytes predicts poorly.
    """
    basket_keys = ["basket", *scope]
    width = col("width")
    widths = (
        repartition_by_keys(basket_items, basket_keys, hot_in=basket_items)
        .groupBy(basket_keys)
        .agg(count("*").alias("width"))
    )
    outlier_width = when(
        width.between(MAX_NARROW_BASKET_SIZE + 1, OUTLIER_BASKET_SIZE), width
    ).otherwise(0)
    outliers_are_rare = F.sum(
        outlier_width * outlier_width
    ) <= MAX_NARROW_BASKET_SIZE * F.sum(width)
    row_estimate = F.sum(when(width <= OUTLIER_BASKET_SIZE, width * (width + 1) / 2))
    limit, max_width, num_rows = widths.agg(
        when(outliers_are_rare, OUTLIER_BASKET_SIZE).otherwise(MAX_NARROW_BASKET_SIZE),
        F.max(width),
        row_estimate,
    ).first()
    wide_baskets = (
        materialize(widths.filter(width > limit)) if (max_width or 0) > limit else None
    )
    return wide_baskets, tasks_for_rows(basket_items.sparkSession, num_rows or 0)


def _mark_deferred_baskets(
    basket_items: DataFrame, max_deferred: int, scope: Sequence[str]
) -> DataFrame:
    """Flag each item's widest baskets in the ``parked`` column. Deferring fewer than allowed keeps the counts exact."""
    keys = ["basket", "item", *scope]
    widest = top_per_group(
        basket_items,
        ["item", *scope],
        [desc("width"), "basket"],
        min(max_deferred, MAX_PARTIAL_TOP_K),
    )
    ranked = basket_items.join(widest.select(*keys, "rank"), keys, "left")
    return ranked.select(*keys, col("rank").isNotNull().alias("parked"))


def _generate_pairs_in_rows(basket_items: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Generate each basket's pairs within one row. The caller must bound its distinct items by a small constant."""
    baskets = basket_items.groupBy(*scope, "basket").agg(
        sort_array(collect_set("item")).alias("items")
    )
    exploded = baskets.select("*", posexplode("items").alias("place", "item1"))
    remaining_items = F.slice("items", col("place") + 2, size("items"))
    return exploded.select(
        *scope, "basket", "item1", explode(remaining_items).alias("item2")
    )


def _generate_tiled_pairs(basket_items: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Generate pairs of the active items in wide baskets, distributing pairs of tiles across all partitions."""
    basket_keys = ["basket", *scope]
    tile_counts = basket_items.groupBy(basket_keys).agg(
        ceil(count("*") / MAX_NARROW_BASKET_SIZE).alias("tiles")
    )
    tiles = (
        lookup_join(basket_items, tile_counts, basket_keys)
        .groupBy(*basket_keys, pmod(xxhash64("item"), "tiles").alias("tile"))
        .agg(collect_list("item").alias("items"))
    )
    tile_pairs = lookup_join(
        tiles.withColumn("other_tile", explode(sequence(lit(0), "tile"))),
        tiles.toDF(*basket_keys, "other_tile", "other_items"),
        [*basket_keys, "other_tile"],
    ).repartition(
        shuffle_partitions(basket_items.sparkSession),
        *basket_keys,
        "tile",
        "other_tile",
    )
    return (
        tile_pairs.withColumn("one", explode("items"))
        .withColumn("other", explode("other_items"))
        .filter((col("tile") != col("other_tile")) | (col("one") < col("other")))
        .select(
            *basket_keys,
            least("one", "other").alias("item1"),
            greatest("one", "other").alias("item2"),
        )
    )
