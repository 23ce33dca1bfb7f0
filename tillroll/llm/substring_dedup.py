"""Remove substrings that already occur in an earlier document, using suffix sorting (Lee et al., 2022).

Most suffixes have no match, so two lossless prefilters exclude them from the sort. First, identical texts
are deduplicated to their first occurrence. Then winnowing (Schleimer, Wilkerson and Aiken, 2003) fingerprints
each window with its minimum n-gram hash; if no other document has that fingerprint, none contains the window.
Prefix doubling compares the remaining windows by their bytes, so hash collisions never cause a removal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillroll.llm.prefix_doubling import find_duplicate_spans
from tillroll.llm.support.arrays import (
    run_start_mask,
    mix64,
    segment_ids,
    machine_words,
)
from tillroll.llm.support.blocks import (
    Block,
    Features,
    key_column,
    text_blocks,
    with_frequencies,
)
from tillroll.llm.support.documents import (
    doc_id,
    row_key,
    get_configured_session,
    text_bytes,
    text_digest,
    temp_column_name,
    workspace,
)
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize, release

# Number of windows hashed per chunk. Also caps the windows per segment, regardless of a duplicate's length.
_STRETCH = 1 << 16

_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "n_removed": pa.int64(),
        "removed_spans": _SPANS,
        "kept_bytes": pa.binary(),
        "repaired": pa.string(),
    }
)
_SEGMENT_SCHEMA = "key binary, doc_id long, start long, anchor long, text binary"


def with_repeats_removed(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Matches are computed on the original input, may overlap, and never cross document boundaries. Adds
    ``n_bytes``, ``n_removed``, the merged ``removed_spans`` as end-exclusive byte offsets, ``kept_bytes``,
    and ``kept_text``, which also drops the remaining bytes of any partially removed character.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and rows
    with a null id are excluded from matching entirely.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    key_col = temp_column_name()
    removal_col = temp_column_name()
    n_bytes = length(text_bytes()).cast("long")
    is_eligible = doc_id().isNotNull() & (n_bytes >= min_bytes)
    first_copy_spans = _spans_of_first_copies(docs.where(is_eligible), min_bytes).toDF(
        key_col, removal_col
    )

    full_span = array(struct(lit(0), n_bytes)).cast(from_arrow_type(_SPANS))
    spans = when(is_eligible, coalesce(removal_col, full_span)).otherwise(array())
    remove_spans_udf = arrow_udf(
        _remove_spans, from_arrow_type(_REMOVAL_RESULT_TYPE)
    ).asNondeterministic()
    joined = lookup_join(
        docs.withColumn(key_col, row_key()), first_copy_spans, key_col, "left"
    )

    # Only send text to Python for partial removals; unchanged texts and exact duplicates don't need it.
    is_partial = size(removal_col) > 0
    result = col(removal_col)
    deduplicated = joined.withColumn(
        removal_col, remove_spans_udf(when(is_partial, text_bytes()), spans)
    )
    kept_bytes = when(result["n_removed"] > 0, result["kept_bytes"]).otherwise(
        text_bytes()
    )
    output_columns = {
        "n_bytes": n_bytes,
        "n_removed": result["n_removed"],
        "removed_spans": result["removed_spans"],
        "kept_bytes": kept_bytes,
        "kept_text": coalesce(result["repaired"], kept_bytes.cast("string")),
    }
    return deduplicated.withColumns(output_columns).drop(key_col, removal_col)


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Replace ``text`` with ``kept_text``, dropping rows that deduplication leaves empty or whitespace-only."""
    deduplicated = with_repeats_removed(
        docs.select("doc_id", "text", struct("*").alias("row")), min_bytes
    )
    is_unchanged = col("n_removed") == 0
    row = col("row").withField(
        "text", when(is_unchanged, col("text")).otherwise(col("kept_text"))
    )
    return (
        deduplicated.where(is_unchanged | col("kept_text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _spans_of_first_copies(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the ``key`` of the first document with each distinct text, and the unmerged spans to remove from it."""
    with workspace(get_configured_session(docs)) as keep_result:
        first_ids = docs.groupBy(text_digest().alias("digest")).agg(
            F.min("doc_id").alias("doc_id")
        )
        first_keys = materialize(first_ids.select(row_key(col("digest")).alias("key")))
        texts = docs.select(row_key().alias("key"), doc_id(), text_bytes())
        blocks = text_blocks(
            lookup_join(texts, first_keys, "key", "left_semi"),
            bytes_per_item=max(1, window_size // 5),
        )
        segments = materialize(
            with_frequencies(
                blocks,
                lambda block: _winnow(block, window_size),
                lambda block, runs, frequency_scores: _shared_segments(
                    block, runs, frequency_scores > 0, window_size
                ),
                _SEGMENT_SCHEMA,
            )
        )
        release(blocks)
        spans = find_duplicate_spans(segments, window_size).select(
            "key", struct("start", "end").alias("span")
        )
        return keep_result(
            first_keys.unionByName(spans, allowMissingColumns=True)
            .groupBy("key")
            .agg(collect_set("span"))
        )


def _winnow(block: Block, window_size: int) -> Features:
    """Return each text's runs of consecutive windows with the same fingerprint, with their start and end offsets."""
    data, offsets = block["data"], block["offsets"]
    chunk_runs = []
    for base in range(0, len(data) - window_size + 1, _STRETCH):
        minima = _window_minima(
            data[base : base + _STRETCH + window_size - 1], window_size
        )
        is_start = run_start_mask(minima)
        is_start[
            offsets[slice(*np.searchsorted(offsets, [base, base + len(minima)]))] - base
        ] = True
        starts = np.flatnonzero(is_start)
        chunk_runs.append((minima[starts], base + starts))
    hashes, starts = (np.concatenate(column) for column in zip(*chunk_runs))
    doc_indices = segment_ids(np.searchsorted(starts, offsets))
    ends = np.minimum(
        np.append(starts[1:], len(data)), (offsets[1:] - window_size + 1)[doc_indices]
    )
    valid_runs = np.flatnonzero(starts < ends)
    return Features(
        mix64(hashes[valid_runs]),
        doc_indices[valid_runs],
        (starts[valid_runs], ends[valid_runs]),
    )


def _window_minima(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum n-gram hash in each window, where n is about two thirds of the window size."""
    ngram_size = max(1, window_size * 2 // 3 - 1)
    width = min(ngram_size, 8)
    hashes = mix64(
        machine_words(data, "<u8")[: len(data) - width + 1] << 8 * (8 - width)
    )
    while width < ngram_size:
        step = min(width, ngram_size - width)
        # Use a different odd multiplier at each width to keep the hash order-sensitive.
        hashes = hashes[:-step] * (0x9E3779B97F4A7C15 + 2 * width) + hashes[step:]
        width += step
    while width < window_size:
        step = min(width - ngram_size + 1, window_size - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes


def _shared_segments(
    block: Block, runs: Features, is_candidate: np.ndarray, window_size: int
) -> pa.Table:
    """Merge adjacent windows that may occur in another text into byte segments, with their minimum hash as ``anchor``."""
    hashes, doc_indices, run_starts, run_ends = (
        values[is_candidate] for values in (runs.hashes, runs.owners, *runs.details)
    )
    is_start = (
        (run_starts != np.roll(run_ends, 1))
        | (run_starts % _STRETCH == 0)
        | run_start_mask(doc_indices)
    )
    starts = run_starts[is_start]
    ends = run_ends[np.roll(is_start, -1)] + window_size - 1
    doc_indices = doc_indices[is_start]
    return pa.table(
        {
            "key": key_column(block["keys"][doc_indices]),
            "doc_id": block["ids"][doc_indices],
            "start": starts - block["offsets"][doc_indices],
            "anchor": np.minimum.reduceat(hashes, np.flatnonzero(is_start)).view(
                np.int64
            ),
            "text": pa.array(
                (
                    block["data"][start:end].tobytes()
                    for start, end in zip(starts, ends)
                ),
                pa.binary(),
            ),
        }
    )


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    """Merge each text's spans and remove them. ``repaired`` is set when a removal splits a UTF-8 character."""
    rows = []
    for text, spans in zip(texts.fill_null(b"").to_pylist(), span_lists.to_pylist()):
        bounds = [0]
        for start, end in sorted((span["start"], span["end"]) for span in spans):
            if len(bounds) > 1 and start <= bounds[-1]:
                bounds[-1] = max(bounds[-1], end)
            else:
                bounds += [start, end]
        removed_spans = list(zip(bounds[1::2], bounds[2::2]))
        fragments = [
            text[start:end] for start, end in zip(bounds[::2], [*bounds[1::2], None])
        ]
        kept_bytes = b"".join(fragments)
        decoded = "".join(fragment.decode(errors="ignore") for fragment in fragments)
        n_removed = sum(end - start for start, end in removed_spans)
        rows.append(
            (
                n_removed,
                removed_spans,
                kept_bytes,
                None if decoded.encode() == kept_bytes else decoded,
            )
        )
    return pa.array(rows, _REMOVAL_RESULT_TYPE)
