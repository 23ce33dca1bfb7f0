"""Exact set similarity join: find pairs of items with similar sets of members.

A *narrow* (low-frequency) member occurs in few sets and generates a candidate for every pair of them. Counting a
pair's candidate rows gives the number of narrow members it shares, without shuffling whole sets to compare them.

*Broad* (high-frequency) members use prefix filtering (Xiao et al., 2008). Each set's broad members are sorted by
ascending frequency, and a member generates a candidate only if it and all later members could meet the similarity
threshold. Members of nearly every set sort last, so however many there are, they generate no candidates unless they
alone could make a pair qualify. Shared broad members are only looked up for pairs that can still qualify.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    xxhash64,
)

from tillroll.operators.components import symmetrize_edges
from tillroll.operators.joins import lookup_join, union_all
from tillroll.operators.running import running_sum, with_running_aggregates
from tillroll.sources.scratch import materialize, short_lived_scratch

# A member is narrow if it occurs in at most this many sets and those sets fit in one tile.
NARROW_MEMBER = 256

# Members of more sets than this generate candidates in tiles of about this size, one task per tile.
ITEMS_PER_TILE = 1_000

# Length filter: sets are only compared to sets of compatible size, in classes that each span this ratio.
SIZE_CLASS_RATIO = 1.5

# Number of 64-bit words in a set's bitmap signature.
BITMAP_WORDS = 4

# Bounds are relaxed by this factor so that rounding errors never drop a valid pair.
_TOLERANCE_FACTOR = 1 + 1e-9

_PAIR_COLUMNS = ["item1", "item2", "size1", "size2"]
_SUMMARY_COLUMNS = ["item", "size", "broad", "bitmap"]


def find_similar_pairs(
    sets: DataFrame, min_size: int, min_similarity: float
) -> DataFrame:
    """Return each ``item1``, ``item2`` pair meeting the threshold, with its ``shared`` count and Jaccard ``similarity``.

    ``sets`` is a materialized table of distinct ``(item, member)`` rows. Items with fewer than ``min_size``
    members are excluded.
    """
    with short_lived_scratch(sets.sparkSession) as persist_result:
        narrow, broad = _split_by_frequency(sets)
        candidates = _build_candidates(sets, narrow, broad, min_size, min_similarity)
        pruned = materialize(
            candidates.filter(
                _jaccard_similarity(_overlap_upper_bound()) >= min_similarity
            )
            .groupBy(*_PAIR_COLUMNS, least("broad1", "broad2").alias("uncounted"))
            .agg(count_if("is_narrow").alias("shared"))
            .filter(
                _jaccard_similarity(col("shared") + col("uncounted")) >= min_similarity
            )
        )
        broad_matches = _join_shared_members(
            pruned.filter("uncounted > 0"), broad
        ).withColumn("shared", lit(1))
        ordered_pair = least("item1", "item2").alias("item1"), greatest(
            "item1", "item2"
        ).alias("item2")
        return persist_result(
            union_all([pruned, broad_matches])
            .groupBy(_PAIR_COLUMNS)
            .agg(
                F.sum("shared").alias("shared"),
                _jaccard_similarity(F.sum("shared")).alias("similarity"),
            )
            .filter(col("similarity") >= min_similarity)
            .select(*ordered_pair, "shared", "similarity")
        )


def generate_candidate_pairs(
    sets: DataFrame, min_size: int, min_similarity: float
) -> DataFrame:
    """Return one row per candidate pair and generating member, with an ``is_narrow`` flag for that member.

    The smaller set (suffix 1) and the larger (2) each have an ``item``, ``size``, ``broad`` member count and ``bitmap``.
    """
    return _build_candidates(sets, *_split_by_frequency(sets), min_size, min_similarity)


def _split_by_frequency(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into narrow and broad members. Broad rows are materialized with their frequency as ``breadth``."""
    frequencies = sets.groupBy("member").agg(count("*").alias("breadth"))
    broad = materialize(
        frequencies.filter(col("breadth") > min(NARROW_MEMBER, ITEMS_PER_TILE))
    )
    narrow = lookup_join(sets, broad, "member", "left_anti", hot_in=sets)
    return narrow, materialize(lookup_join(sets, broad, "member", hot_in=sets))


def _build_candidates(
    sets: DataFrame,
    narrow: DataFrame,
    broad: DataFrame,
    min_size: int,
    min_similarity: float,
) -> DataFrame:
    if not 0 < min_similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1")
    broad_counts = broad.groupBy("item").agg(count("*").alias("broad"))
    summaries = (
        _summarise_sets(sets)
        .filter(col("size") >= min_size)
        .join(broad_counts, "item", "left")
    )
    summaries = materialize(summaries.fillna(0, ["broad"]))

    postings = lookup_join(narrow, summaries, "item", hot_in=sets)
    narrow_pairs = (
        _select_join_side(postings, 1, ["member"])
        .join(_select_join_side(postings, 2, ["member"]), "member")
        .drop("member")
    )
    broad_pairs = _prefix_filter_candidates(broad, summaries, min_similarity).select(
        *narrow_pairs.columns
    )
    pair_dfs = narrow_pairs.withColumn("is_narrow", lit(True)), broad_pairs.withColumn(
        "is_narrow", lit(False)
    )
    return union_all(pair_dfs).filter(
        "size1 < size2 OR size1 = size2 AND item1 < item2"
    )


def _prefix_filter_candidates(
    broad: DataFrame, summaries: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the pairs that could meet the similarity threshold on broad members alone."""
    size = col("size")
    max_partner_size = col("reach")
    eligible_sets = summaries.filter(
        col("broad") * _TOLERANCE_FACTOR >= size * min_similarity
    )
    with_sizes = lookup_join(broad, eligible_sets.drop("bitmap"), "item", hot_in=broad)
    hashed = materialize(with_sizes.withColumn("member", xxhash64("member")))
    ranked = with_running_aggregates(
        hashed,
        ["item"],
        ["breadth", "member"],
        hot_in=hashed,
        rarer=running_sum(lit(1)),
    )

    # ``reach`` is the size of the largest set that could match using only this member and the more frequent ones.
    with_bounds = ranked.withColumn(
        "reach",
        (col("broad") - col("rarer")) * (1 + 1 / min_similarity) * _TOLERANCE_FACTOR
        - size,
    )
    prefixes = materialize(
        with_bounds.filter(max_partner_size >= size * min_similarity)
    )
    postings = lookup_join(
        prefixes, eligible_sets.select("item", "bitmap"), "item", hot_in=hashed
    )
    num_tiles = ceil(col("breadth") / ITEMS_PER_TILE)

    def get_size_class(set_size: Column) -> Column:
        return floor(log(SIZE_CLASS_RATIO, set_size))

    smaller = (
        postings.filter(max_partner_size >= size)
        .withColumn(
            "size_class",
            explode(sequence(get_size_class(size), get_size_class(max_partner_size))),
        )
        .withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
    )
    larger = postings.withColumns(
        {"size_class": get_size_class(size), "tile": pmod(xxhash64("item"), num_tiles)}
    )
    sizes_compatible = (col("size2") <= col("reach1")) & (col("size1") <= col("reach2"))
    join_keys = ["member", "size_class", "tile"]
    return (
        _select_join_side(smaller, 1, join_keys, "reach")
        .join(_select_join_side(larger, 2, join_keys, "reach"), join_keys)
        .filter(sizes_compatible)
    )


def _select_join_side(
    postings: DataFrame, suffix: int, keys: list[str], *extra_cols: str
) -> DataFrame:
    return postings.select(
        *keys,
        *(
            col(name).alias(f"{name}{suffix}")
            for name in (*_SUMMARY_COLUMNS, *extra_cols)
        ),
    )


def _jaccard_similarity(overlap: Column) -> Column:
    return overlap / (col("size1") + col("size2") - overlap)


def _summarise_sets(sets: DataFrame) -> DataFrame:
    """Return each item's set ``size`` and a ``bitmap`` signature in which each member sets one bit."""
    bits = sets.select(
        "item", pmod(F.hash("member"), lit(64 * BITMAP_WORDS)).alias("bit")
    )
    words = (
        expr(f"bit_or(if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0))")
        for word in range(BITMAP_WORDS)
    )
    return bits.groupBy("item").agg(
        count("*").alias("size"), array(*words).alias("bitmap")
    )


def _overlap_upper_bound() -> Column:
    """Return an upper bound on a pair's overlap (the bitmap filter of Sandes, Teodoro and Melo, 2020).

    Each bit that differs between the bitmaps implies a member that is in only one of the two sets.
    """
    bitmap1 = col("bitmap1")
    bitmap2 = col("bitmap2")
    hamming_distance = sum(
        bit_count(bitmap1[word].bitwiseXOR(bitmap2[word]))
        for word in range(BITMAP_WORDS)
    )
    return least(
        "size1", "size2", floor((col("size1") + col("size2") - hamming_distance) / 2)
    )


def _join_shared_members(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each materialized pair once per shared member, looking up the smaller set's members in the larger set."""
    paired_items = (
        symmetrize_edges(pairs.select("item1", "item2"))
        .select(col("node").alias("item"))
        .distinct()
    )
    sets = lookup_join(
        sets.select("item", "member"), paired_items, "item", "left_semi", hot_in=sets
    )
    keyed_pairs = pairs.selectExpr("*", "item1 AS item", "item2 AS larger")
    larger_sets = sets.select(col("item").alias("larger"), "member")
    return lookup_join(keyed_pairs, sets, "item").join(
        larger_sets, ["larger", "member"], "left_semi"
    )
