"""Corpus-wide lookups for billions of small items, such as words, shingles and suffixes.

The overhead of one Spark row per item would far exceed the item's size, so items are stored in blocks:
named NumPy arrays covering a few megabytes of text, one block per row. In an exchange, each block sends its
distinct items as requests to the buckets that own them, each bucket responds, and each block processes its
responses. Spark shuffles the messages in both directions using one of the ``routes``. The materialized
blocks are never shuffled.

Items are deduplicated within each block before sending, so frequent items do not cause bucket skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id

from tillroll.llm.support.arrays import (
    to_binary_array,
    dense_ranks,
    flatten,
    pack,
    slices_by_weight,
    unpack,
)
from tillroll.llm.support.documents import byte_lengths
from tillroll.llm.support.routes import DirectRoute, MessageBatch, RelayedRoute
from tillroll.session import shuffle_partitions
from tillroll.sources.scratch import materialize_bucketed

Block = dict[str, np.ndarray]

TEXT_BLOCK_BYTES = 6 << 20

# Approximate maximum number of items per bucket, used to choose the bucket count.
ITEMS_PER_BUCKET = 3_000_000

# Above this block count, a bucket receives fewer than 16 items per block, so messages are routed through relays.
DIRECT_BLOCKS = ITEMS_PER_BUCKET // 16

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 32

# Parquet's defaults assume small values. Without these options it would buffer 100 blocks before checking their size.
LARGE_CELL_PARQUET_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "compression": "none",
}

_COUNTED_HASH = np.dtype([("hash", "<u4"), ("holders", "u1")])


class Features(NamedTuple):
    """A block's well-mixed 64-bit feature ``hashes``, the index of the text containing each, and optional details."""

    hashes: np.ndarray
    owners: np.ndarray
    details: tuple[np.ndarray, ...] = ()


def rebatch(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``block_bytes`` of ``text``, preserving row order."""
    pending, pending_bytes = [], 0
    for batch in batches:
        row_sizes = byte_lengths(batch["text"]) + _ROW_BYTES
        for chunk in slices_by_weight(row_sizes, max(1, block_bytes // 8)):
            pending.append(batch[chunk])
            pending_bytes += row_sizes[chunk].sum()
            if pending_bytes >= block_bytes:
                block = pa.concat_batches(pending)
                pending = []
                pending_bytes = 0
                yield block
    if pending:
        yield pa.concat_batches(pending)


def block_schema(fields: Sequence[str]) -> str:
    return ", ".join(["items long", *(f"{field} binary" for field in fields)])


def block_row(items: int, **arrays: np.ndarray) -> pa.Table:
    """Serialize a block as a ``block_schema`` row. ``items`` is an upper bound on the items it sends in an exchange."""
    return pa.table(
        {
            "items": [int(items)],
            **{field: [pack(array)] for field, array in arrays.items()},
        }
    )


def store_blocks(rows: DataFrame) -> DataFrame:
    """Assign block ids and materialize the blocks, so that responses still match them after an executor is lost."""
    spark = rows.sparkSession
    num_buckets = min(
        shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    with_ids = rows.withColumn("block", monotonically_increasing_id())
    return materialize_bucketed(
        with_ids, "block", num_buckets, LARGE_CELL_PARQUET_OPTIONS
    )


def build_blocks(
    texts: DataFrame,
    build_block: Callable[[pa.RecordBatch], pa.Table],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Apply ``build_block`` to each batch of about ``block_bytes`` of ``text`` and materialize the resulting blocks."""

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, block_bytes):
            yield from build_block(batch).to_batches()

    return store_blocks(texts.mapInArrow(build_partition, schema))


def text_blocks(texts: DataFrame, bytes_per_item: int) -> DataFrame:
    """Build blocks of whole texts from rows with a 16-byte ``key``, a ``doc_id`` and binary ``text``."""

    def build_block(batch: pa.RecordBatch) -> pa.Table:
        data, offsets = flatten(batch["text"])
        keys, _ = flatten(batch["key"], "V16")
        return block_row(
            len(data) // bytes_per_item,
            data=data,
            offsets=offsets,
            keys=keys,
            **id_arrays(batch),
        )

    return build_blocks(
        texts,
        build_block,
        block_schema(("data", "offsets", "keys", "ids", "unnamed")),
        TEXT_BLOCK_BYTES,
    )


def id_arrays(batch: pa.RecordBatch) -> Block:
    """Convert the ``doc_id`` column to block arrays: the ids and their null mask."""
    ids = batch["doc_id"]
    return {
        "ids": ids.fill_null(0).to_numpy(),
        "unnamed": ids.is_null().to_numpy(zero_copy_only=False),
    }


def id_column(block: Block) -> pa.Array:
    return pa.array(block["ids"], mask=block["unnamed"])


def key_column(keys: np.ndarray) -> pa.Array:
    """Convert fixed-width keys to a binary column."""
    return to_binary_array(keys, np.arange(len(keys) + 1))


def bucket_count(blocks: DataFrame) -> int:
    _, num_items = _block_totals(blocks)
    return max(
        shuffle_partitions(blocks.sparkSession), math.ceil(num_items / ITEMS_PER_BUCKET)
    )


def exchange(
    blocks: DataFrame,
    build_requests: Callable[[Block], pa.Array],
    answer: Callable[[pa.Array], pa.Array],
    finalize: Callable[[Block, np.ndarray, pa.Array], pa.Table],
    schema: str,
    asks_with: Sequence[str] = (),
    item_bytes: tuple[int, int] = (1, 1),
) -> DataFrame:
    """Run a request/response exchange between materialized blocks and buckets, and return the resulting rows.

    - ``build_requests(block)`` returns one binary message per bucket, empty if it has no request for that
      bucket. If ``asks_with`` is set, only those arrays are read for this step.
    - ``answer(messages)`` receives all requests for one bucket and returns a response to each.
    - ``finalize(block, buckets, responses)`` receives the responses in bucket order and returns rows of ``schema``.

    ``item_bytes`` gives the byte widths of a request item and a response item. These allow sorted numbers
    to be compressed to half their size or less.
    """
    fields = [name for name, dtype in blocks.dtypes if dtype == "binary"]
    asks_with = asks_with or fields
    num_blocks, _ = _block_totals(blocks)
    make_route = (
        DirectRoute
        if num_blocks <= DIRECT_BLOCKS
        else partial(RelayedRoute, blocks=num_blocks, buckets=bucket_count(blocks))
    )
    request_route = make_route("bucket", item_bytes[0])
    response_route = make_route("block", item_bytes[1])

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            messages = build_requests(
                {field: unpack(row[field]) for field in asks_with}
            )
            bucket_ids = np.flatnonzero(byte_lengths(messages))
            block_ids = np.full(len(bucket_ids), row["block"], np.int64)
            yield from request_route.wrap(
                MessageBatch(block_ids, bucket_ids, messages.take(bucket_ids))
            ).to_batches()

    def handle_requests(rows: pa.Table) -> pa.Table:
        requests = request_route.unwrap(rows)
        return response_route.wrap(requests._replace(message=answer(requests.message)))

    def handle_responses(block_table: pa.Table, rows: pa.Table) -> pa.Table:
        block = {field: unpack(block_table[field][0].as_py()) for field in fields}
        responses = response_route.unwrap(rows)
        responses = responses.take(np.argsort(responses.bucket))
        return finalize(block, responses.bucket, responses.message)

    request_rows = blocks.select("block", *asks_with).mapInArrow(
        send_requests, request_route.schema
    )
    response_rows = request_route.carry(request_rows).applyInArrow(
        handle_requests, response_route.schema
    )
    cogrouped = (
        blocks.select("block", *fields)
        .groupBy("block")
        .cogroup(response_route.carry(response_rows))
    )
    return cogrouped.applyInArrow(handle_responses, schema)


def with_frequencies(
    blocks: DataFrame,
    extract_features: Callable[[Block], Features],
    finalize: Callable[[Block, Features, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Run an exchange that passes ``finalize`` a corpus-wide frequency score for each of a block's features.

    The score grows with the logarithm of the feature's document frequency and is the same for every text
    containing it. A score of 0 guarantees that no other text has the feature. Only the bucket id and 32 more
    hash bits are shuffled, so collisions inflate the score of about one feature in a thousand.
    """
    num_buckets = bucket_count(blocks)

    def rank_hash_keys(features: Features) -> tuple[np.ndarray, np.ndarray]:
        return dense_ranks(
            ((features.hashes >> 32) * num_buckets) & (0xFFFFFFFF << 32)
            | features.hashes & 0xFFFFFFFF
        )

    def build_requests(block: Block) -> pa.Array:
        features = extract_features(block)
        hash_keys, ranks = rank_hash_keys(features)
        representative_doc = np.empty(len(hash_keys), features.owners.dtype)
        representative_doc[ranks] = features.owners
        other_occurrences = np.bincount(
            ranks[features.owners != representative_doc[ranks]],
            minlength=len(hash_keys),
        )
        items = np.empty(len(hash_keys), _COUNTED_HASH)
        items["hash"], items["holders"] = hash_keys & 0xFFFFFFFF, np.minimum(
            1 + other_occurrences, 255
        )
        return to_binary_array(
            items,
            np.searchsorted(
                hash_keys, np.arange(num_buckets + 1, dtype=np.uint64) << 32
            ),
        )

    def compute_scores(messages: pa.Array) -> pa.Array:
        items, offsets = flatten(messages, _COUNTED_HASH)
        _, ranks = dense_ranks(items["hash"])
        return to_binary_array(
            np.minimum(6 * np.log2(np.bincount(ranks, items["holders"])), 255).astype(
                np.uint8
            )[ranks],
            offsets,
        )

    def apply_scores(block: Block, _: np.ndarray, responses: pa.Array) -> pa.Table:
        features = extract_features(block)
        return finalize(
            block, features, flatten(responses)[0][rank_hash_keys(features)[1]]
        )

    return exchange(
        blocks,
        build_requests,
        compute_scores,
        apply_scores,
        schema,
        item_bytes=(_COUNTED_HASH.itemsize, 1),
    )


@lru_cache(maxsize=8)
def _block_totals(blocks: DataFrame) -> tuple[int, int]:
    """Return the block count and total item count. Cached so that an exchange only computes them once."""
    num_blocks, num_items = blocks.agg(count("*"), F.sum("items")).first()
    return num_blocks, num_items or 0
