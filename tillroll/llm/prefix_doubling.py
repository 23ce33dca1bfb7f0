"""Distributed suffix sorting by prefix doubling (Manber and Myers, 1993) with discarding (Dementiev et al., 2008).

A suffix's initial rank is its first few bytes read as an integer. Each iteration pairs the rank at every
position with the rank at a later offset, sorts the pairs across the cluster and reranks, doubling the
sorted prefix length (the depth). Suffixes with a unique rank are discarded. Iteration stops when none
remain or the depth reaches the match length; suffixes that are still tied then share that many bytes.

Sorting uses a sample sort over packed runs: each block range-partitions its sorted distinct pairs by
sampled splitters, and a rank is the range ID followed by the pair's local rank within that range.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    size,
)

from tillroll.llm.support.arrays import (
    to_list_array,
    to_binary_array,
    dense_ranks,
    flatten,
    merge_spans,
    machine_words,
)
from tillroll.llm.support.blocks import (
    Block,
    block_row,
    block_schema,
    bucket_count,
    build_blocks,
    exchange,
    key_column,
    store_blocks,
)
from tillroll.sources.scratch import release

BLOCK_POSITIONS = 1 << 20

SPAN_SCHEMA = "key binary, start long, end long"

_FIRST_RANK_BYTES = 7

# Sampling stride for splitter candidates, and the number of candidates sorted per selected splitter.
_SAMPLE_STEP, _OVERSAMPLING = 512, 32

# A block's segments are stored contiguously. ``codes`` has one entry per position: 0 if the suffix was
# discarded, otherwise the 1-based index of its rank in the block's ascending ``ranks``.
_SEGMENT_FIELDS = ("offsets", "keys", "ids", "starts")
_STATE_SCHEMA = (
    block_schema(("codes", "ranks", *_SEGMENT_FIELDS))
    + ", top_range long, top_place long, sample array<binary>"
)


def find_duplicate_spans(segments: DataFrame, match_length: int) -> DataFrame:
    """Find spans covered by ``match_length``-byte substrings that also start in a segment with a smaller ``doc_id``.

    ``segments`` is a materialized table with a document's ``key`` and ``doc_id``, a slice of its ``text`` and
    that slice's ``start`` offset. Segments with the same ``anchor`` are co-located so that shared content is
    shuffled once; a skewed anchor is spread across as many tasks as needed. The table is released
    as soon as it has been read. The returned spans may overlap.
    """
    depths = [match_length, -(-match_length // 2)]
    while depths[-1] > _FIRST_RANK_BYTES:
        depths.append(-(-depths[-1] // 2))
    offsets = [next_depth - depth for depth, next_depth in pairwise(reversed(depths))]

    # Append a sentinel byte to each segment so that no pair crosses into the next one.
    padded = segments.withColumn("text", concat("text", lit(b"\0")))
    colocated = padded.repartitionByRange(
        "anchor", "key", "start"
    ).sortWithinPartitions("anchor")
    state = build_blocks(
        colocated,
        lambda batch: _initial_state(batch, depths[-1], offsets[0]),
        _STATE_SCHEMA,
        BLOCK_POSITIONS,
    )
    release(segments)
    for offset, next_offset in pairwise(offsets):
        if state.filter("items > 0").isEmpty():
            return segments.sparkSession.createDataFrame([], SPAN_SCHEMA)
        previous = state
        state = store_blocks(_rerank(state, offset, next_offset))
        release(previous)
    return _mark_later_occurrences(state, offsets[-1], match_length)


def _initial_state(batch: pa.RecordBatch, depth: int, offset: int) -> pa.Table:
    data, offsets = flatten(batch["text"])
    ranks, rank_ids = dense_ranks(machine_words(data, ">u8") >> 8 * (8 - depth))
    codes = rank_ids.astype(np.int32) + 1
    codes[offsets[1:, None] - 1 - np.arange(depth)] = 0
    keys, _ = flatten(batch["key"], "V16")
    doc_ids, starts = (batch[name].to_numpy() for name in ("doc_id", "start"))
    return _state_row(
        {"offsets": offsets, "keys": keys, "ids": doc_ids, "starts": starts},
        codes,
        ranks,
        offset,
    )


def _state_row(
    segments: Block, codes: np.ndarray, ranks: np.ndarray, offset: int
) -> pa.Table:
    """Build a block row with the statistics for the next sort: upper bounds on its ranks and a sample of its pairs."""
    tied = _tied_positions(codes, offset)
    sample_positions = tied[::_SAMPLE_STEP]
    sample = np.unique(
        _sort_keys(
            ranks[codes[sample_positions] - 1],
            ranks[codes[sample_positions + offset] - 1],
        )
    )
    row = block_row(
        len(tied),
        codes=codes,
        ranks=ranks,
        **{field: segments[field] for field in _SEGMENT_FIELDS},
    )
    row = row.append_column("top_range", [[int(ranks.max(initial=0)) >> 32]])
    row = row.append_column("top_place", [[int((ranks & 0xFFFFFFFF).max(initial=0))]])
    return row.append_column(
        "sample", to_list_array(key_column(sample), np.array([0, len(sample)]))
    )


def _rerank(state: DataFrame, offset: int, next_offset: int) -> DataFrame:
    """Rerank each block's suffixes by their rank pairs at ``offset``, discarding those that become unique."""
    item_dtype, partition_pairs = _make_range_partitioner(state)

    def build_requests(block: Block) -> pa.Array:
        _, _, first_ranks, second_ranks = _rank_pairs(block, offset)
        return partition_pairs(first_ranks, second_ranks)

    def rank_within_range(requests: pa.Array) -> pa.Array:
        """Return each pair's local rank, with the lowest bit flagging pairs that also occur in another block."""
        items, bounds = flatten(requests, item_dtype)
        local_ranks = _dense_pair_ranks(items)
        return to_binary_array(
            local_ranks.astype(np.uint32) << 1
            | (np.bincount(local_ranks) > 1)[local_ranks],
            bounds,
        )

    def update_block(
        block: Block, range_ids: np.ndarray, responses: pa.Array
    ) -> pa.Table:
        positions, pair_ids, _, _ = _rank_pairs(block, offset)
        packed_ranks, bounds = flatten(responses, np.uint32)
        ranks = (
            np.repeat(range_ids.astype(np.uint64) << 32, np.diff(bounds))
            | packed_ranks >> 1
        )
        is_tied = (packed_ranks & 1 > 0) | (np.bincount(pair_ids) > 1)
        codes = np.zeros(len(block["codes"]), np.int32)
        codes[positions] = (np.cumsum(is_tied, dtype=np.int32) * is_tied)[pair_ids]
        return _state_row(block, codes, ranks[is_tied], next_offset)

    return exchange(
        state,
        build_requests,
        rank_within_range,
        update_block,
        _STATE_SCHEMA,
        ("codes", "ranks"),
        (item_dtype.itemsize, 4),
    )


def _mark_later_occurrences(
    state: DataFrame, offset: int, match_length: int
) -> DataFrame:
    """Run the final sort and, instead of reranking, return the spans of suffixes tied with a smaller ``doc_id``."""
    item_dtype, partition_pairs = _make_range_partitioner(state, ("doc_id", "<i8"))

    def min_per_group(doc_ids: np.ndarray, groups: np.ndarray) -> np.ndarray:
        result = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
        np.minimum.at(result, groups, doc_ids)
        return result

    def build_requests(block: Block) -> pa.Array:
        positions, pair_ids, first_ranks, second_ranks = _rank_pairs(block, offset)
        return partition_pairs(
            first_ranks,
            second_ranks,
            min_per_group(
                np.repeat(block["ids"], np.diff(block["offsets"]))[positions], pair_ids
            ),
        )

    def flag_duplicates(requests: pa.Array) -> pa.Array:
        items, bounds = flatten(requests, item_dtype)
        local_ranks = _dense_pair_ranks(items)
        doc_ids = np.ascontiguousarray(items["doc_id"])
        return to_binary_array(
            doc_ids > min_per_group(doc_ids, local_ranks)[local_ranks], bounds
        )

    def build_spans(block: Block, _: np.ndarray, responses: pa.Array) -> pa.Table:
        positions, pair_ids, _, _ = _rank_pairs(block, offset)
        doc_ids = np.repeat(block["ids"], np.diff(block["offsets"]))[positions]
        duplicate_starts = positions[
            flatten(responses, bool)[0][pair_ids]
            | (doc_ids > min_per_group(doc_ids, pair_ids)[pair_ids])
        ]
        starts, ends = merge_spans(duplicate_starts, duplicate_starts + match_length)
        segment_indices = np.searchsorted(block["offsets"], starts, "right") - 1
        shift = (block["starts"] - block["offsets"][:-1])[segment_indices]
        return pa.table(
            {
                "key": key_column(block["keys"][segment_indices]),
                "start": starts + shift,
                "end": ends + shift,
            }
        )

    return exchange(
        state,
        build_requests,
        flag_duplicates,
        build_spans,
        SPAN_SCHEMA,
        item_bytes=(item_dtype.itemsize, 1),
    )


def _make_range_partitioner(
    state: DataFrame, *payload_fields: tuple[str, str]
) -> tuple[np.dtype, Callable[..., pa.Array]]:
    """Return the dtype of shuffled pairs and a function that splits a block's sorted pairs into one message per range.

    As is standard for range partitioning, one splitter per range is collected and broadcast.
    """
    stats = state.agg(
        F.max("top_range"), F.max("top_place"), F.sum(size("sample"))
    ).first()
    max_range_id, max_local_rank, num_candidates = (value or 0 for value in stats)
    fraction = min(1.0, _OVERSAMPLING * bucket_count(state) / max(num_candidates, 1))
    candidates = (
        state.select(explode("sample").alias("pair"))
        .sample(fraction, seed=0)
        .distinct()
        .orderBy("pair")
    )
    selected = candidates.filter(
        monotonically_increasing_id() % _OVERSAMPLING == 0
    ).toArrow()
    splitters = state.sparkSession.sparkContext.broadcast(
        np.sort(flatten(selected["pair"], "S16")[0])
    )

    stride = max_local_rank + 1
    rank_dtype = "<u4" if (max_range_id + 1) * stride <= 1 << 32 else "<u8"
    item_dtype = np.dtype(
        [("first", rank_dtype), ("second", rank_dtype), *payload_fields]
    )

    def partition_pairs(
        first_ranks: np.ndarray, second_ranks: np.ndarray, *payload: np.ndarray
    ) -> pa.Array:
        items = np.empty(len(first_ranks), item_dtype)
        compact_ranks = (
            (ranks >> 32) * stride + (ranks & 0xFFFFFFFF)
            for ranks in (first_ranks, second_ranks)
        )
        for name, values in zip(item_dtype.names, (*compact_ranks, *payload)):
            items[name] = values
        split_indices = np.searchsorted(
            _sort_keys(first_ranks, second_ranks), splitters.value
        )
        return to_binary_array(
            items, np.concatenate([[0], split_indices, [len(items)]])
        )

    return item_dtype, partition_pairs


def _tied_positions(codes: np.ndarray, offset: int) -> np.ndarray:
    """Return the positions whose rank pair can still tie, meaning neither of its suffixes has been discarded."""
    return np.flatnonzero((codes[: len(codes) - offset] > 0) & (codes[offset:] > 0))


def _rank_pairs(
    block: Block, offset: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tied positions, each position's pair index, and both ranks of the sorted distinct pairs."""
    codes, ranks = block["codes"], block["ranks"]
    positions = _tied_positions(codes, offset)
    bits = len(ranks).bit_length()
    pairs, pair_ids = dense_ranks(
        codes[positions].astype(np.int64) << bits | codes[offset:][positions]
    )
    return (
        positions,
        pair_ids,
        ranks[(pairs >> bits) - 1],
        ranks[(pairs & (1 << bits) - 1) - 1],
    )


def _dense_pair_ranks(items: np.ndarray) -> np.ndarray:
    """Return each pair's dense rank: its index among the sorted distinct pairs."""
    first, second = (items[name] for name in ("first", "second"))
    if first.itemsize > 4:
        first = dense_ranks(first)[1]
        second = dense_ranks(second)[1]
    return dense_ranks(
        (first - first.min()).astype(np.uint64) * (int(second.max()) + 1)
        + second.astype(np.uint64)
    )[1]


def _sort_keys(first_ranks: np.ndarray, second_ranks: np.ndarray) -> np.ndarray:
    """Encode rank pairs as 16-byte keys that preserve their sort order in both NumPy and Spark."""
    return (
        np.column_stack([first_ranks, second_ranks]).astype(">u8").ravel().view("S16")
    )
