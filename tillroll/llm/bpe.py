"""Byte-level BPE that encodes each distinct word in the corpus only once.

Texts are split into words. Each block dictionary-encodes its words, and only the dictionaries are
shuffled, hash-partitioned by word. The task that owns a word encodes it and returns the token ids to
every block that requested it. Each block then reassembles its documents by word position.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillroll.llm.support.arrays import (
    to_list_array,
    to_binary_array,
    flatten,
    hash_values,
    lengths_to_offsets,
)
from tillroll.llm.support.blocks import (
    Block,
    block_row,
    block_schema,
    bucket_count,
    build_blocks,
    exchange,
    id_arrays,
    id_column,
)
from tillroll.llm.support.documents import doc_id, get_configured_session, valid_text
from tillroll.llm.support.tokenizers import RankTokenizer, BroadcastTokenizer

# Larger blocks reduce the number of words duplicated across blocks.
BLOCK_BYTES = 16 << 20

# This byte never occurs in UTF-8, so it is safe to use as a word terminator.
_END_OF_WORD = 0xFF


def encode(
    docs: DataFrame, ranks_path: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each document, matching tiktoken without special tokens.

    Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows and
    rows with a null ``doc_id`` are preserved. Other columns are not read.
    """
    tokenizer = BroadcastTokenizer(get_configured_session(docs), ranks_path)
    sentinel_id = tokenizer.open().vocabulary_size
    id_type = np.min_scalar_type(sentinel_id)

    def build_word_block(batch: pa.RecordBatch) -> pa.Table:
        words, bounds = tokenizer.open().split(batch["text"])
        dict_array = words.dictionary_encode()
        codes = dict_array.indices.to_numpy()
        # Assign small dictionary indices to frequent words for better compression.
        order = np.argsort(-np.bincount(codes))
        terminated_words = pc.binary_join_element_wise(
            dict_array.dictionary.take(order), b"", bytes([_END_OF_WORD])
        )
        positions = np.argsort(order).astype(np.int32)[codes]
        return block_row(
            len(order),
            words=flatten(terminated_words)[0],
            positions=positions,
            bounds=bounds,
            **id_arrays(batch),
        )

    schema = block_schema(("words", "positions", "bounds", "ids", "unnamed"))
    blocks = build_blocks(
        docs.select(doc_id(), valid_text()), build_word_block, schema, block_bytes
    )
    num_buckets = bucket_count(blocks)

    def assign_buckets(block: Block) -> tuple[pa.Array, np.ndarray]:
        words = _split_after(block["words"], _END_OF_WORD)
        return words, (hash_values(words) % num_buckets).astype(np.int64)

    def build_requests(block: Block) -> pa.Array:
        words, bucket_ids = assign_buckets(block)
        data, offsets = flatten(words.take(np.argsort(bucket_ids, kind="stable")))
        return to_binary_array(
            data,
            offsets[lengths_to_offsets(np.bincount(bucket_ids, minlength=num_buckets))],
        )

    def encode_requested_words(requests: pa.Array) -> pa.Array:
        data, bounds = flatten(requests)
        words = _split_after(data, _END_OF_WORD)
        dict_array = words.dictionary_encode()
        encode_word = tokenizer.open().encode
        encoded = (
            [*encode_word(word[:-1]), sentinel_id]
            for word in dict_array.dictionary.to_numpy(zero_copy_only=False)
        )
        ids_by_word = _split_after(
            np.fromiter(chain.from_iterable(encoded), id_type), sentinel_id
        )
        ids, offsets = flatten(ids_by_word.take(dict_array.indices), id_type)
        return to_binary_array(ids, offsets[np.searchsorted(flatten(words)[1], bounds)])

    def reassemble_documents(
        block: Block, _: np.ndarray, responses: pa.Array
    ) -> pa.Table:
        flat_ids, _ = flatten(responses, id_type)
        ends = np.flatnonzero(flat_ids == sentinel_id)
        in_request_order = to_binary_array(
            flat_ids[flat_ids != sentinel_id], np.append(0, ends - np.arange(len(ends)))
        )
        ids_by_word = in_request_order.take(
            np.argsort(np.argsort(assign_buckets(block)[1], kind="stable"))
        )
        ids, offsets = flatten(ids_by_word.take(block["positions"]), id_type)
        return pa.table(
            {
                "doc_id": id_column(block),
                "ids": to_list_array(ids.astype(np.int32), offsets[block["bounds"]]),
            }
        )

    return exchange(
        blocks,
        build_requests,
        encode_requested_words,
        reassemble_documents,
        "doc_id long, ids array<int>",
        asks_with=["words"],
    )


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, which is null if the list is null or has an unknown id.

    The id-to-bytes lookup table has only one row per token, so it is broadcast to avoid a shuffle.
    """
    spark = get_configured_session(encoded_df)
    with open(ranks_path, "rb") as file:
        tokenizer = RankTokenizer(file.read())
    tokens_by_id = {rank: token for token, rank in tokenizer.ranks.items()}
    vocab = spark.sparkContext.broadcast(
        pa.array(map(tokens_by_id.get, range(tokenizer.vocabulary_size)), pa.binary())
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocab.value)))
        tokens = vocab.value.take(pc.if_else(in_range, ids, None))
        decoded = pc.binary_join(
            to_list_array(
                tokens,
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            ),
            b"",
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)

    return encoded_df.withColumn("decoded", arrow_udf(decode_batch, "binary")("ids"))


def _split_after(values: np.ndarray, terminator: int) -> pa.Array:
    return to_binary_array(
        values, np.append(0, np.flatnonzero(values == terminator) + 1)
    )
