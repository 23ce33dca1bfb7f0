"""Jobs that run each text operator on a folder of tables and return per-document counts and digests.

The folder contains ``documents.parquet`` and, for decontamination, ``benchmark.parquet``. Tokenizer files are
loaded from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, sha2, size
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm import bpe, language
from tillroll.llm.chat import read_trained_texts, read_turns
from tillroll.llm.decontamination import with_contamination
from tillroll.llm.near_duplicates import similarity_clusters
from tillroll.llm.repetition import with_quality
from tillroll.llm.sharding import shard_documents
from tillroll.llm.substring_dedup import with_repeats_removed
from tillroll.llm.support.documents import text_bytes
from tillroll.llm.token_counts import with_token_counts
from tillroll.llm.token_files import read_documents, write_token_files
from tillroll.sources.scratch import scratch_path

BYTE_BPE = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"

_CHAT_DIGEST = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def grammar_token_files(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as grammar-compressed token ids, then read back each one's offset, length and checksum."""
    out_dir = out_dir or scratch_path(spark, "tokens")
    write_token_files(
        _read_texts(spark, folder), out_dir, tokenizer_file(BYTE_BPE, tokenizer_dir)
    )
    return read_documents(spark, out_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by bytes, so adding one rebalances all of them."""
    sharded_df = shard_documents(
        _read_texts(spark, folder),
        shards,
        ["doc_id", crc32(text_bytes()).alias("text_crc32")],
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def chat_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and digests per ``conv_id`` by parsing ``formatted`` and ``loss_mask`` in ``part`` order.

    Parts are hashed incrementally, so memory use does not depend on conversation length.
    """

    def digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            formatted_chars += len(part["formatted"])
            for role, text in read_turns(part["formatted"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for text in read_trained_texts(part["formatted"], part["loss_mask"]):
                loss_hash.update(text.encode())
                loss_chars += len(text)
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            digest_conversation(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_CHAT_DIGEST))
            )

    valid_df = formatted_df.where(col("formatted").isNotNull())
    parts_df = valid_df.select(
        col("conv_id").cast("long"), "part", "formatted", "loss_mask"
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(digest_partition, from_arrow_schema(_CHAT_DIGEST))


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded bytes."""
    ranks_path = tokenizer_file(MULTILINGUAL_RANKS, tokenizer_dir)
    return bpe.decode(
        bpe.encode(_read_texts(spark, folder), ranks_path), ranks_path
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A third of the documents, chosen by id hash, are ``held_out`` from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language.train(docs.where(~col("held_out")))
    return language.with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and overlap spans."""
    return with_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    ).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a digest of the remaining bytes."""
    return with_repeats_removed(_read_texts(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, setting ``over_limit`` if it exceeds a context of ``limit`` tokens."""
    counts_df = with_token_counts(
        _read_texts(spark, folder), tokenizer_file(PIECE_MODEL, tokenizer_dir)
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similarity links."""
    return similarity_clusters(_read_texts(spark, folder))


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality filter."""
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return with_quality(_read_texts(spark, folder)).select(
        "doc_id", *base_cols, "kept", "repeated_chars", "longest_repeat"
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
