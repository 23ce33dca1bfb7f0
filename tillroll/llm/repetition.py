"""Quality filters that reject short or repetitive texts.

Repeats are found with a word-level suffix array. Suffixes with a common prefix form an interval of the
array, and the deepest such interval containing a suffix gives the longest repeat starting at that position.
Repeats that are not a suffix of a longer one are maximal, and their union covers all repeated content.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillroll.llm.support.arrays import (
    to_list_array,
    run_start_mask,
    to_binary_array,
    dense_ranks,
    flatten,
    merge_spans,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
    word_spans,
)
from tillroll.llm.support.documents import (
    chunked_text_udf,
    get_configured_session,
    text_bytes,
    with_struct_fields,
)

# Characters that are common in markup and tables but rare in prose.
SYMBOLS = b"#*$%&|<>"

# Minimum length, in words, of the repeats counted by ``n_repeat_words``.
SHORT_REPEAT_WORDS = 3

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeated_chars long, longest_repeat long, repeated_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a text must meet. The first two are the base rules; the rest apply to its maximal repeats."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    min_repeat_words: int = 5
    max_covered_percent: int = 30
    max_longest_repeat: int = 200


def with_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each document without a shuffle. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` and ``n_symbols``: counts of words, their code points, and ``SYMBOLS`` characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by repeated word trigrams, including the first occurrence.
    - ``repeated_spans``: union of the maximal repeats of at least ``min_repeat_words`` words, as zero-based,
      end-exclusive word offsets. ``repeated_chars`` counts the code points in those words.
    - ``longest_repeat``: length of the longest word sequence that occurs twice; occurrences may overlap.
    - ``base_failed`` and ``kept``: whether any base rule fails, and whether all ``thresholds`` are met.

    Null or empty texts get 0 for every metric and fail. Rows are evaluated independently, regardless of ID.
    """
    get_configured_session(docs)
    metrics_udf = chunked_text_udf(
        lambda texts: _compute_metrics(texts, thresholds.min_repeat_words),
        _METRICS_SCHEMA,
    )
    n_words = col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_word_percent * n_words
    )
    within_limits = (
        100 * col("repeated_chars")
        <= thresholds.max_covered_percent * col("word_chars")
    ) & (col("longest_repeat") <= thresholds.max_longest_repeat)
    docs_with_metrics = with_struct_fields(docs, metrics_udf(text_bytes()))
    return docs_with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )


def drop_low_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that pass the ``with_quality`` checks, with their original columns unchanged."""
    return (
        with_quality(docs.select("text", struct("*").alias("row")), thresholds)
        .filter("kept")
        .select("row.*")
    )


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated sequence of symbols starting at each position."""
    repeat_lengths = np.zeros(len(symbols), np.int64)
    if not len(symbols):
        return repeat_lengths
    *levels, final_ranks = _rank_levels(symbols)
    suffix_array = np.empty(len(symbols), np.int64)
    suffix_array[final_ranks[:-1] - 1] = np.arange(len(symbols))
    matches = np.flatnonzero(~run_start_mask(symbols[suffix_array]))
    previous = suffix_array[matches - 1]
    current = suffix_array[matches]
    lcp = np.zeros(len(matches), np.int64)
    for level, ranks in reversed(list(enumerate(levels))):
        lcp += (ranks[previous + lcp] == ranks[current + lcp]) * (1 << level)
    repeat_lengths[previous] = lcp
    repeat_lengths[current] = np.maximum(repeat_lengths[current], lcp)
    return repeat_lengths


def _rank_levels(symbols: np.ndarray) -> list[np.ndarray]:
    """Rank suffixes by their first 1, 2, 4, ... symbols until all ranks are unique. The empty suffix has rank 0."""
    size, levels = len(symbols), []
    ranks = np.append(np.ones(size, np.int32), np.int32(0))
    tied, keys = np.arange(size), symbols
    while len(tied):
        _, groups = dense_ranks(keys)
        group_sizes = np.bincount(groups)
        offsets = lengths_to_offsets(group_sizes)[:-1]
        parent_ranks = np.empty(len(group_sizes), np.int32)
        parent_ranks[groups] = ranks[tied]
        ranks = ranks.copy()
        ranks[tied] = (
            parent_ranks
            + offsets
            - np.maximum.accumulate(offsets * run_start_mask(parent_ranks))
        )[groups]
        tied = tied[(group_sizes > 1)[groups]]
        keys = (
            ranks[tied].astype(np.int64) * (size + 1) + ranks[tied + (1 << len(levels))]
        )
        levels.append(ranks)
    return levels


def _compute_metrics(texts: pa.Array, min_repeat_words: int) -> pa.Array:
    data, offsets = flatten(texts)
    starts, lengths, bounds = word_spans(data, offsets)
    word_boundaries = np.append(np.column_stack([starts, starts + lengths]), len(data))
    encoded = to_binary_array(data, word_boundaries)[::2].dictionary_encode()
    continuation_word_indices = (
        np.searchsorted(starts, np.flatnonzero(data & 0xC0 == 0x80), "right") - 1
    )
    char_counts = lengths - np.bincount(
        continuation_word_indices, minlength=len(starts)
    )

    # Give each text a disjoint symbol range so that all share one suffix array and no repeat crosses texts.
    text_ids = segment_ids(bounds)
    repeat_lengths = longest_repeats(
        text_ids.astype(np.int64) * len(encoded.dictionary) + encoded.indices.to_numpy()
    )
    repeat_ends = np.arange(len(repeat_lengths)) + repeat_lengths
    is_maximal = run_start_mask(repeat_ends)
    longest_by_text = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_by_text, text_ids, repeat_lengths)

    def merge_repeats(min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the merged repeat spans as chunk-relative word indices, and the offsets of each text's spans."""
        repeats = np.flatnonzero(is_maximal & (repeat_lengths >= min_words))
        span_starts, span_ends = merge_spans(
            repeats + text_ids[repeats], repeat_ends[repeats] + text_ids[repeats]
        )
        span_bounds = np.searchsorted(span_starts, bounds + np.arange(len(bounds)))
        shift = segment_ids(span_bounds)
        return span_starts - shift, span_ends - shift, span_bounds

    short_starts, short_ends, short_bounds = merge_repeats(SHORT_REPEAT_WORDS)
    span_starts, span_ends, span_bounds = merge_repeats(min_repeat_words)
    text_starts = bounds[segment_ids(span_bounds)]
    char_offsets = lengths_to_offsets(char_counts)
    spans = pa.StructArray.from_arrays(
        [span_starts - text_starts, span_ends - text_starts], ["start", "end"]
    )
    raw_texts = texts.to_pylist()
    metrics = {
        "n_words": np.diff(bounds),
        "word_chars": np.diff(char_offsets[bounds]),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in raw_texts],
        "n_repeat_words": segment_sums(short_ends - short_starts, short_bounds),
        "repeated_chars": segment_sums(
            char_offsets[span_ends] - char_offsets[span_starts], span_bounds
        ),
        "longest_repeat": longest_by_text,
        "repeated_spans": to_list_array(spans, span_bounds),
    }
    return pa.record_batch(metrics).to_struct_array()


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
