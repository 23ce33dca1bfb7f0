"""Store a corpus as one stream of token ids, compressed into Re-Pair grammars that support random access.

The files are Parquet, with one row per shard of whole documents:

- ``part`` is the writing task's partition id, in stream order. ``offset`` is the shard's token offset
  within that partition, and ``n_tokens`` is its token count.
- ``doc_ids`` and ``doc_lengths`` list its documents.
- ``sequence``, ``lefts``, ``rights`` and ``lengths`` are the arrays of its ``Grammar``, serialized by ``pack``.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from tillroll.llm.grammar import Grammar, compress
from tillroll.llm.support.arrays import (
    to_binary_array,
    flatten,
    lengths_to_offsets,
    pack,
    unpack,
)
from tillroll.llm.support.blocks import LARGE_CELL_PARQUET_OPTIONS, rebatch
from tillroll.llm.support.documents import doc_id, get_configured_session, valid_text
from tillroll.llm.support.tokenizers import BroadcastTokenizer

_SHARD_SCHEMA = (
    "offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    + ", ".join(f"{field} binary" for field in Grammar._fields)
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int = 0,
    shard_bytes: int = 2 << 20,
    min_count: int = 8,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the ids to a new directory in ascending ``doc_id`` order.

    A shard holds about ``shard_bytes`` of text, and pairs that occur at least ``min_count`` times in it become
    rules. A null or empty text yields only the EOS id, and invalid UTF-8 is encoded as U+FFFD. Null document
    ids sort first. Rows with duplicate ids are all written, ordered by text hash. Other columns are not read.
    """
    if min_count < 2:
        raise ValueError("A rule needs a pair that occurs at least twice")
    tokenizer = BroadcastTokenizer(get_configured_session(docs), tokenizer_path)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = tokenizer.open().split(texts)
        encoded = words.dictionary_encode()
        ids_by_word = tokenizer.cache(
            "ids", lambda ids: array("i", ids).tobytes()
        ).look_up(encoded.dictionary)
        ids, word_offsets = flatten(
            pa.array(ids_by_word, pa.binary()).take(encoded.indices), np.int32
        )
        return (
            np.insert(ids, word_offsets[text_offsets[1:]], eos_id),
            np.diff(word_offsets[text_offsets]) + 1,
        )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in rebatch(batches, shard_bytes):
            ids, lengths = encode(batch["text"])
            index = {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "doc_lengths": [lengths],
            }
            grammar = {
                field: [pack(values)]
                for field, values in compress(ids, min_count)._asdict().items()
            }
            yield pa.record_batch(
                {"offset": [offset], "n_tokens": [len(ids)], **index, **grammar}
            )
            offset += len(ids)

    texts = docs.select(doc_id(), valid_text(), xxhash64("text").alias("tie"))
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    shards = sorted_texts.mapInArrow(compress_partition, _SHARD_SCHEMA).withColumn(
        "part", spark_partition_id()
    )
    shards.write.options(**LARGE_CELL_PARQUET_OPTIONS).parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, its ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    The token ids are little-endian unsigned 32-bit integers and include the EOS id.
    """

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _unpack_grammars(batches):
            offsets = lengths_to_offsets(np.array(shard["doc_lengths"]))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(grammar.expand_all().astype("<u4"), offsets),
                }
            )

    return _read_shards(spark, path).mapInArrow(
        decompress, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as one row of ``start`` and ``ids`` per overlapping shard."""

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _unpack_grammars(batches):
            overlap_start = max(start, shard["start"])
            ids = grammar.expand(overlap_start - shard["start"], stop - shard["start"])
            yield pa.record_batch(
                {"start": [overlap_start], "ids": [ids.astype("<u4").tobytes()]}
            )

    overlaps_range = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    shards = _read_shards(spark, path).filter(overlaps_range)
    part_filter = col("part").between(*shards.agg(F.min("part"), F.max("part")).first())
    return shards.filter(part_filter).mapInArrow(decompress, "start long, ids binary")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards and add their global ``start`` offsets. The broadcast table has one row per write task."""
    shards = spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(path)
    get_configured_session(shards)
    part_totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    part_offset = F.sum("total").over(Window.orderBy("part")) - col("total")
    with_offsets = shards.join(
        broadcast(part_totals.select("part", part_offset.alias("before"))), "part"
    )
    return with_offsets.withColumn("start", col("before") + col("offset"))


def _unpack_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        yield shard, Grammar(*(unpack(shard[field]) for field in Grammar._fields))
