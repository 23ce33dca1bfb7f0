"""Strategies for serializing exchange messages into Spark rows and shuffling them between blocks and buckets.

Block and bucket counts both grow with the corpus, so individual messages shrink until Spark's per-row overhead
exceeds the payload. Beyond that point, messages are batched and routed through relays. This adds a second
shuffle, but reduces each sender's fan-out to about the square root of the number of recipients.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from tillroll.llm.support.arrays import (
    run_start_mask,
    to_binary_array,
    flatten,
    mix64,
    lengths_to_offsets,
    pack,
    unpack,
)

# Messages are compressed individually, which is only worthwhile at this size or larger.
_PACKED_MESSAGE_BYTES = 2048


class MessageBatch(NamedTuple):
    """A batch of binary messages, each sent between one ``block`` and one ``bucket``."""

    block: np.ndarray
    bucket: np.ndarray
    message: pa.Array

    def take(self, indices: np.ndarray) -> MessageBatch:
        return MessageBatch(*(column.take(indices) for column in self))


@dataclass(frozen=True)
class DirectRoute:
    """Shuffles each message directly to its ``recipient`` as one row. ``item_bytes`` is the width of a message item."""

    recipient: Literal["block", "bucket"]
    item_bytes: int

    schema = "block long, bucket long, message binary, packed boolean"

    def wrap(self, batch: MessageBatch) -> pa.Table:
        """Serialize one sender's messages as rows of ``schema``."""
        should_compress = pc.greater_equal(
            pc.binary_length(batch.message), _PACKED_MESSAGE_BYTES
        )
        items = (
            np.frombuffer(message, f"V{self.item_bytes}")
            for message in batch.message.filter(should_compress).to_pylist()
        )
        payloads = pc.replace_with_mask(
            batch.message, should_compress, pa.array(map(pack, items), pa.binary())
        )
        return pa.table(
            {
                "block": batch.block,
                "bucket": batch.bucket,
                "message": payloads,
                "packed": should_compress,
            }
        )

    def carry(self, rows: DataFrame) -> GroupedData:
        """Group the rows from all senders by recipient."""
        return rows.groupBy(self.recipient)

    def unwrap(self, rows: pa.Table) -> MessageBatch:
        """Deserialize one recipient's rows into messages, in no particular order."""
        payloads, is_compressed = (
            rows[name].combine_chunks() for name in ("message", "packed")
        )
        decompressed = (
            unpack(message).tobytes()
            for message in payloads.filter(is_compressed).to_pylist()
        )
        messages = pc.replace_with_mask(
            payloads, is_compressed, pa.array(decompressed, pa.binary())
        )
        return MessageBatch(
            rows["block"].to_numpy(), rows["bucket"].to_numpy(), messages
        )


@dataclass(frozen=True)
class RelayedRoute:
    """Like ``DirectRoute``, but groups the ``blocks`` and ``buckets`` and uses one relay per pair of groups.

    The groups are sized so that a relay handles about as many items as one block sends.
    """

    recipient: Literal["block", "bucket"]
    item_bytes: int
    blocks: int
    buckets: int

    schema = "address long, labels binary, content binary"

    def wrap(self, batch: MessageBatch) -> pa.Table:
        num_bucket_groups = math.isqrt(self.buckets)
        block_group = mix64(batch.block.astype(np.uint64)) % math.ceil(
            self.blocks / num_bucket_groups
        )
        return self._parcels(
            batch,
            block_group.astype(np.int64) * num_bucket_groups
            + batch.bucket % num_bucket_groups,
        )

    def carry(self, rows: DataFrame) -> GroupedData:
        def forward(relay_rows: pa.Table) -> pa.Table:
            batch = self.unwrap(relay_rows)
            return self._parcels(batch, getattr(batch, self.recipient))

        return (
            rows.groupBy("address")
            .applyInArrow(forward, self.schema)
            .groupBy("address")
        )

    def unwrap(self, rows: pa.Table) -> MessageBatch:
        headers, payload = (
            b"".join(unpack(value).tobytes() for value in rows[name].to_pylist())
            for name in ("labels", "content")
        )
        block, bucket, sizes = np.frombuffer(headers, np.int64).reshape(-1, 3).T
        return MessageBatch(
            block,
            bucket,
            to_binary_array(
                np.frombuffer(payload, np.uint8),
                lengths_to_offsets(sizes) * self.item_bytes,
            ),
        )

    def _parcels(self, batch: MessageBatch, addresses: np.ndarray) -> pa.Table:
        """Pack messages into one row per address, holding their headers (block, bucket and size) and payloads."""
        order = np.argsort(addresses, kind="stable")
        addresses = addresses[order]
        batch = batch.take(order)
        items, offsets = flatten(batch.message, f"V{self.item_bytes}")
        headers = (
            np.column_stack([batch.block, batch.bucket, np.diff(offsets)])
            .ravel()
            .view("V24")
        )
        bounds = np.append(np.flatnonzero(run_start_mask(addresses)), len(addresses))

        def pack_segments(values: np.ndarray, segment_offsets: np.ndarray) -> pa.Array:
            return pa.array(
                (pack(values[start:end]) for start, end in pairwise(segment_offsets)),
                pa.binary(),
            )

        packed_columns = {
            "labels": pack_segments(headers, bounds),
            "content": pack_segments(items, offsets[bounds]),
        }
        return pa.table({"address": addresses[bounds[:-1]], **packed_columns})
