"""Detect benchmark contamination in training text with spaced seeds (Ma, Tromp and Li, 2002), in plain Spark SQL.

A seed hashes only the words at a mask's 1 positions, so substitutions at its 0 positions do not affect it.
The masks guarantee that every window within the substitution limit has at least one matching seed. Document
seeds are joined with benchmark seeds, and each candidate match is verified by comparing the surrounding words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillroll.llm.support.documents import (
    row_key,
    get_configured_session,
    temp_column_name,
    with_struct_fields,
    workspace,
)
from tillroll.operators.joins import lookup_join, union_all
from tillroll.sources.scratch import materialize, materialize_and_measure

# Approximate limit on benchmark words per broadcast. Larger benchmarks require multiple passes over the corpus.
WORDS_PER_PASS = 2_000_000

# Items are split into overlapping passages of this many windows, so that no item is too large for a single pass.
_WINDOWS_PER_PASSAGE = 256


@dataclass(frozen=True)
class SeedConfig:
    """Spaced seed settings. An overlap is ``window`` words matching an item with up to ``substitutions`` mismatches."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11101011", "1101001101")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.ones
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks miss a window whose words {mismatches} are changed"
                )

    @property
    def ones(self) -> list[list[int]]:
        """The offsets of the 1 bits in each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def shortest(self) -> int:
        return min(offsets[-1] + 1 for offsets in self.ones)


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of ``item_id`` and ``text`` rows.

    Adds ``contaminated``, the sorted non-null ``item_ids``, ``n_overlap_words``, and ``overlap_spans`` as
    zero-based, end-exclusive word offsets. Words are lowercased runs of letters and digits, compared by 64-bit
    hash. Items shorter than the window must match exactly and in full, and items shorter than the shortest mask
    are ignored as too common. Null or empty text, or an empty benchmark, produces no matches. Duplicate items
    count once. Each row is evaluated on its own text, regardless of its id.
    """
    key_col = temp_column_name()
    overlap_col = temp_column_name()
    overlaps = _find_overlaps(docs, benchmark, config)
    lookup_df = overlaps.select(
        col("key").alias(key_col), struct("*").alias(overlap_col)
    )
    overlap = col(overlap_col)
    result = struct(
        overlap.isNotNull().alias("contaminated"),
        coalesce(overlap["item_ids"], array()).alias("item_ids"),
        coalesce(overlap["n_overlap_words"], lit(0)).alias("n_overlap_words"),
        coalesce(overlap["overlap_spans"], array()).alias("overlap_spans"),
    )
    return with_struct_fields(
        lookup_join(docs.withColumn(key_col, row_key()), lookup_df, key_col, "left"),
        result,
    ).drop(key_col, overlap_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Drop the rows that ``with_contamination`` would flag, leaving the input columns unchanged."""
    key_col = temp_column_name()
    contaminated_keys = _find_overlaps(docs, benchmark, config).select(
        col("key").alias(key_col)
    )
    return lookup_join(
        docs.withColumn(key_col, row_key()), contaminated_keys, key_col, "left_anti"
    ).drop(key_col)


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig
) -> DataFrame:
    """Return a materialized DataFrame with one row per contaminated document ``key``."""
    with workspace(get_configured_session(docs)) as materialize_result:
        passages, total_words = materialize_and_measure(
            _split_passages(benchmark, config), F.sum(size("item_words"))
        )
        num_passes = math.ceil((total_words or 1) / WORDS_PER_PASS)
        pass_id = pmod(xxhash64("passage"), lit(num_passes))
        matches = union_all(
            materialize(matching_windows(docs, passages.filter(pass_id == n), config))
            for n in range(num_passes)
        )
        by_document = matches.groupBy("key").agg(
            array_sort(array_distinct(flatten(collect_list("item_ids")))).alias(
                "item_ids"
            ),
            flatten(collect_list("windows")).alias("windows"),
        )
        positions = flatten(
            transform(
                "windows", lambda window: sequence(window["first"], window["last"])
            )
        )
        covered = col("covered")
        starts = F.filter(
            covered, lambda pos, index: ~get(covered, index - 1).eqNullSafe(pos - 1)
        )
        ends = F.filter(
            covered, lambda pos, index: ~get(covered, index + 1).eqNullSafe(pos + 1)
        )
        spans = zip_with(
            starts,
            ends,
            lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
        )
        return materialize_result(
            by_document.withColumn(
                "covered", sort_array(array_distinct(positions))
            ).select(
                "key",
                "item_ids",
                size(covered).cast("long").alias("n_overlap_words"),
                spans.alias("overlap_spans"),
            )
        )


def matching_windows(
    docs: DataFrame, passages: DataFrame, config: SeedConfig
) -> DataFrame:
    """Run one pass and return the verified ``windows`` and ``item_ids`` per ``key``. Only these are shuffled."""
    doc_seeds = _with_seeds(
        docs.select(row_key().alias("key"), _word_hashes().alias("words")),
        "words",
        "place",
        config,
    )
    seed_index = _with_seeds(passages, "item_words", "item_place", config).select(
        "seed", "passage", "item_place"
    )
    candidates = doc_seeds.join(broadcast(seed_index), "seed").join(
        broadcast(passages), "passage"
    )

    doc_pos = col("place")
    item_pos = col("item_place")
    lookback = least(doc_pos, item_pos, lit(config.window - config.shortest))
    length = lookback + least(
        size("words") - doc_pos, size("item_words") - item_pos, lit(config.window)
    )
    contexts = candidates.select(
        "key",
        "item_id",
        least(size("item_words"), lit(config.window)).alias("window"),
        (doc_pos - lookback).alias("origin"),
        F.slice("words", doc_pos - lookback + 1, length).alias("ours"),
        F.slice("item_words", item_pos - lookback + 1, length).alias("theirs"),
    )

    window = col("window")
    max_mismatches = when(window == config.window, config.substitutions).otherwise(0)

    def is_match(shift: Column) -> Column:
        item_words = col("theirs")
        mismatches = F.filter(
            F.slice("ours", shift + 1, window),
            lambda word, i: word != get(item_words, shift + i),
        )
        return size(mismatches) <= max_mismatches

    matches = contexts.withColumn(
        "shift", explode(F.filter(_starts("ours", window), is_match))
    )
    start = col("origin") + col("shift")
    return matches.groupBy("key").agg(
        collect_set("item_id").alias("item_ids"),
        collect_set(
            struct(start.alias("first"), (start + window - 1).alias("last"))
        ).alias("windows"),
    )


def _split_passages(benchmark: DataFrame, config: SeedConfig) -> DataFrame:
    items = benchmark.select("item_id", _word_hashes().alias("words"))
    last_start = greatest(size("words") - config.window, lit(0))
    chunks = transform(
        sequence(lit(0), last_start, lit(_WINDOWS_PER_PASSAGE)),
        lambda start: F.slice(
            "words", start + 1, _WINDOWS_PER_PASSAGE + config.window - 1
        ),
    )
    passages = items.select("item_id", explode(chunks).alias("item_words")).distinct()
    return passages.withColumn("passage", monotonically_increasing_id())


def _with_seeds(df: DataFrame, words: str, place: str, config: SeedConfig) -> DataFrame:
    """Explode to one row per mask and start position (``place``) in the ``words`` column, adding its ``seed`` hash."""
    hashes = (
        xxhash64(
            lit(mask_index), *(get(words, col(place) + offset) for offset in offsets)
        )
        for mask_index, offsets in enumerate(config.ones)
    )
    exploded_df = df.withColumn(place, explode(_starts(words, lit(config.shortest))))
    return exploded_df.withColumn("seed", explode(array(*hashes)))


def _word_hashes() -> Column:
    words = array_remove(split(lower(coalesce("text", lit(""))), r"[^\p{L}\p{N}]+"), "")
    return transform(words, lambda word: xxhash64(word))


def _starts(words: str, length: Column) -> Column:
    """Return the start position of every window of ``length`` words, or null if the array is too short."""
    return when(size(words) >= length, sequence(lit(0), size(words) - length))
