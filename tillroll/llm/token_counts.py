"""Exact token counts in one map-side pass, using a two-tier lookup.

The first tier is a broadcast hash table with the token counts of the most frequent pre-tokens. Misses
fall back to a cache in each Python worker, and only cache misses reach the tokenizer.

The frequent pre-tokens are found in a separate pass over all texts. Each task keeps a fixed-size heavy
hitters summary (Misra and Gries, 1982), and the summaries are merged in a tree (Agarwal et al., 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tillroll.llm.support.arrays import (
    to_list_array,
    hash_values,
    slices_by_weight,
    segment_sums,
)
from tillroll.llm.support.documents import (
    byte_lengths,
    chunked_text_udf,
    get_configured_session,
    text_bytes,
    valid_text,
)
from tillroll.llm.support.tokenizers import BroadcastTokenizer, WordCache
from tillroll.session import shuffle_partitions

_SLOTS_PER_WORD = 4
_CHUNK_BYTES = 4 << 20

_WORD_COUNT_TYPE = pa.struct({"values": pa.binary(), "counts": pa.int64()})
_SUMMARY_SCHEMA = "tally array<struct<values: binary, counts: long>>"


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, max_table_words: int = 100_000
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``. Counts match encoding the whole text with the tokenizer's own library.

    BOS and EOS tokens are not counted. Null or empty texts have zero bytes and tokens, and invalid UTF-8
    is encoded as U+FFFD. The broadcast table holds at most ``max_table_words`` words of up to 64 bytes.
    Its size only affects performance. Rows are counted independently, regardless of their ids.
    """
    spark = get_configured_session(docs)
    tokenizer = BroadcastTokenizer(spark, tokenizer_path)
    hash_table = spark.sparkContext.broadcast(
        _build_hash_table(frequent_words(docs, tokenizer, max_table_words))
    )

    def count_tokens(texts: pa.Array) -> pa.Array:
        words, text_offsets = tokenizer.open().split(texts)
        encoded = words.dictionary_encode()
        slots, known_words, known_counts = hash_table.value
        entries = slots[hash_values(encoded.dictionary) % len(slots)]
        is_miss = pc.not_equal(known_words.take(entries), encoded.dictionary).to_numpy(
            zero_copy_only=False
        )
        token_counts = known_counts[entries].astype(np.int64)
        token_counts[is_miss] = tokenizer.cache("lengths", len).look_up(
            encoded.dictionary.filter(is_miss)
        )
        return pa.array(
            segment_sums(token_counts[encoded.indices.to_numpy()], text_offsets)
        )

    n_tokens = chunked_text_udf(count_tokens, "long", _CHUNK_BYTES)(valid_text())
    return docs.withColumns(
        {"n_bytes": length(text_bytes()).cast("long"), "n_tokens": n_tokens}
    )


def frequent_words(
    docs: DataFrame, tokenizer: BroadcastTokenizer, max_words: int
) -> pa.Table:
    """Return up to ``max_words`` short words as ``word`` and ``n_tokens``, most frequent first.

    Any word that accounts for more than ``1 / (max_words + 1)`` of the corpus's short words is included.
    """

    def count_words(texts: pa.Array) -> pa.Array:
        words, _ = tokenizer.open().split(texts)
        word_counts = words.value_counts()
        return word_counts.filter(
            byte_lengths(word_counts.field("values")) <= WordCache.MAX_WORD_BYTES
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        columns = (batch["text"] for batch in batches)
        counts = (
            count_words(texts[chunk])
            for texts in columns
            for chunk in slices_by_weight(byte_lengths(texts), _CHUNK_BYTES)
        )
        yield _merge_heavy_hitters(counts, max_words)

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _merge_heavy_hitters(
            (batch["tally"].flatten() for batch in batches), max_words
        )

    def count_word_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for summary in merge_summaries(batches):
            words = (
                summary["tally"].flatten().sort("descending", "counts").field("values")
            )
            token_counts = map(len, map(tokenizer.open().encode, words.to_pylist()))
            yield pa.record_batch(
                {"word": words, "n_tokens": pa.array(token_counts, pa.int16())}
            )

    summaries = docs.select(valid_text()).mapInArrow(
        summarize_partition, _SUMMARY_SCHEMA
    )
    merged = summaries.repartition(
        math.isqrt(shuffle_partitions(docs.sparkSession))
    ).mapInArrow(merge_summaries, _SUMMARY_SCHEMA)
    return (
        merged.repartition(1)
        .mapInArrow(count_word_tokens, "word binary, n_tokens short")
        .toArrow()
    )


def _merge_heavy_hitters(
    partial_counts: Iterable[pa.Array], max_words: int
) -> pa.RecordBatch:
    """Merge word counts into a single-row Misra-Gries summary.

    Whenever it exceeds ``max_words`` words, all counts are decremented until at most that many remain.
    """
    summary = pa.array([], _WORD_COUNT_TYPE)
    for word_counts in partial_counts:
        words, counts = pa.concat_arrays([summary, word_counts]).flatten()
        encoded = words.dictionary_encode()
        totals = np.bincount(encoded.indices.to_numpy(), counts.to_numpy()).astype(
            np.int64
        )
        if len(totals) > max_words:
            totals -= np.partition(totals, -max_words - 1)[-max_words - 1]
        summary = pa.StructArray.from_arrays(
            [encoded.dictionary, totals], type=_WORD_COUNT_TYPE
        ).filter(totals > 0)
    return pa.record_batch(
        {"tally": to_list_array(summary, np.array([0, len(summary)]))}
    )


def _build_hash_table(top_words: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return each slot's entry index, and each entry's word and token count. Collisions keep the more frequent word.

    Empty slots point to a final sentinel entry, which is invalid UTF-8 and so never matches a word.
    """
    words = pa.concat_arrays([*top_words["word"].chunks, pa.array([b"\xff"])])
    slots = np.full(_SLOTS_PER_WORD * len(words), len(words) - 1, np.int32)
    np.minimum.at(
        slots, hash_values(words) % len(slots), np.arange(len(words), dtype=np.int32)
    )
    return slots, words, np.append(top_words["n_tokens"].to_numpy(), np.int16(0))
