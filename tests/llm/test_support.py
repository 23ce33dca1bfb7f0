import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_docs_df, random_text, tricky_texts, split_words
from tests.support.plans import final_plan
from tillroll.llm.support import arrays, blocks, documents
from tillroll.llm.support.blocks import Features
from tillroll.llm.support.tokenizers import (
    JsonTokenizer,
    PieceTokenizer,
    RankTokenizer,
    BroadcastTokenizer,
    WordCache,
)


@given(st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1)))
def test_dense_ranks_match_sorted_order(keys):
    distinct, ranks = arrays.dense_ranks(np.array(keys, np.uint64))
    assert distinct.tolist() == sorted(set(keys)) and distinct[ranks].tolist() == keys


@pytest.mark.parametrize("dtype", ["u1", "<i4", "<u8", "?", "V16"])
@pytest.mark.parametrize("size", [0, 4800])
def test_packing_is_lossless(dtype, size):
    values = np.random.default_rng(0).integers(0, 2, size, np.uint8).view(dtype)
    restored = arrays.unpack(arrays.pack(values))
    assert restored.dtype == values.dtype and restored.tobytes() == values.tobytes()


@given(st.lists(tricky_texts, max_size=5))
def test_word_spans_match_reference_and_hashes_identify_words(texts):
    data, offsets = arrays.flatten(pa.array(["skipped", *texts])[1:])
    starts, lengths, bounds = arrays.word_spans(data, offsets)
    words = [
        data[start : start + length].tobytes().decode()
        for start, length in zip(starts, lengths)
    ]
    assert [words[start:end] for start, end in zip(bounds, bounds[1:])] == [
        split_words(text) for text in texts
    ]
    hashes = arrays.hash_spans(data, starts, lengths).tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


@pytest.fixture(
    scope="module",
    params=[
        "byte_bpe_multi_50k.tiktoken",
        "byte_bpe_50k.json",
        "word_bpe_49k.json",
        "piece_bpe_32k.model",
    ],
)
def by_word_and_whole(request, tokenizer_dir):
    path = f"{tokenizer_dir}/{request.param}"
    with open(path, "rb") as file:
        content = file.read()
    if path.endswith(".json"):
        hf_tokenizer = tokenizers.Tokenizer.from_file(path)
        return (
            JsonTokenizer(content),
            lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids,
        )
    if path.endswith(".model"):
        return (
            PieceTokenizer(content),
            sentencepiece.SentencePieceProcessor(model_file=path).encode,
        )
    tokenizer = RankTokenizer(content)
    return tokenizer, lambda text: tokenizer.encode(text.encode())


@settings(max_examples=300, deadline=None)
@given(st.lists(tricky_texts, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(by_word_and_whole, texts):
    tokenizer, encode_full_text = by_word_and_whole
    words, bounds = tokenizer.split(pa.array(texts))
    for text, start, end in zip(texts, bounds, bounds[1:]):
        assert [
            token
            for word in words[start:end]
            for token in tokenizer.encode(word.as_py())
        ] == encode_full_text(text)


def test_multi_word_token_disables_word_splitting(tokenizer_dir):
    hf_tokenizer = tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    assert (
        len(
            JsonTokenizer(hf_tokenizer.to_str().encode()).split(
                pa.array(["in New York"])
            )[0]
        )
        == 3
    )
    hf_tokenizer.add_tokens(["New York"])
    hf_tokenizer.enable_truncation(1)
    tokenizer = JsonTokenizer(hf_tokenizer.to_str().encode())
    assert tokenizer.split(pa.array(["in New York"]))[0].to_pylist() == [b"in New York"]
    assert len(tokenizer.encode(b"in New York")) == 3


def test_rejects_unsupported_tokenizer_file_extension(spark):
    with pytest.raises(ValueError, match="ends in one of"):
        BroadcastTokenizer(spark, "vocabulary.txt")


def test_cache_evicts_newer_half_when_full_and_skips_long_words(monkeypatch):
    monkeypatch.setattr(WordCache, "MAX_WORDS", 4)
    cache = WordCache(len)
    assert cache.look_up(pa.array([b"a", b"bb", b"c", b"d", b"e", b"x" * 100])) == [
        1,
        2,
        1,
        1,
        1,
        100,
    ]
    assert list(cache) == [b"a", b"bb", b"e"]


def test_frequencies_are_global_and_only_messages_are_shuffled(
    spread_spark, monkeypatch
):
    monkeypatch.setattr(blocks, "TEXT_BLOCK_BYTES", 300)
    docs_df = create_docs_df(
        spread_spark, [(n, f"everywhere pair{n // 2} own{n} own{n}") for n in range(60)]
    )
    blocks_df = blocks.text_blocks(
        docs_df.select(
            documents.row_key().alias("key"), "doc_id", documents.text_bytes()
        ),
        5,
    )

    def extract_word_features(block):
        starts, lengths, bounds = arrays.word_spans(block["data"], block["offsets"])
        return Features(
            arrays.hash_spans(block["data"], starts, lengths),
            arrays.segment_ids(bounds),
        )

    def build_grades_table(block, features, grades):
        return pa.table({"grades": grades.reshape(-1, 4).astype(np.int64).tolist()})

    result = blocks.with_frequencies(
        blocks_df, extract_word_features, build_grades_table, "grades array<long>"
    )
    assert (
        blocks_df.count() > 10
        and final_plan(result).count("Exchange hashpartitioning") == 2
    )
    assert [row.grades for row in result.collect()] == [[35, 6, 0, 0]] * 60


def test_rebatch_preserves_row_order():
    texts = [random_text(n, n % 40) for n in range(200)]
    batches = (
        pa.record_batch({"text": texts[start : start + 30]})
        for start in range(0, 200, 30)
    )
    rebatched = [batch["text"].to_pylist() for batch in blocks.rebatch(batches, 2000)]
    assert (
        sum(rebatched, []) == texts
        and max(len("".join(batch_texts).encode()) for batch_texts in rebatched) < 2600
    )
