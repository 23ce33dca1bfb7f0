from collections import Counter

import pytest
import sentencepiece
import tokenizers

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_docs_df,
    edge_case_docs,
    random_text,
    with_clashing_columns,
)
from tests.support.plans import executed_plan
from tests.support.tables import assert_same_rows, collect_rows
from tillroll.llm import jobs
from tillroll.llm.support.tokenizers import BroadcastTokenizer
from tillroll.llm.token_counts import frequent_words, with_token_counts


def reference_token_counter(path):
    if path.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    hf_tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(hf_tokenizer.encode(text or "", add_special_tokens=False))


def test_counts_sample_corpus_tokens_without_shuffle(
    spark, sample_dir, sample_docs, tokenizer_dir
):
    count_tokens = reference_token_counter(f"{tokenizer_dir}/{jobs.PIECE_MODEL}")
    result = jobs.token_counts(spark, sample_dir)
    expected = [
        (doc_id, len(text.encode()), n_tokens := count_tokens(text), n_tokens > 4096)
        for doc_id, text in sample_docs
    ]
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    assert_same_rows(collect_rows(result), expected)
    assert "Exchange" not in executed_plan(result)


@pytest.mark.parametrize(
    "name, table_words",
    [
        (jobs.PIECE_MODEL, 0),
        (jobs.PIECE_MODEL, 50),
        (jobs.BYTE_BPE, 5000),
        ("word_bpe_49k.json", 50),
    ],
)
def test_edge_case_counts_are_independent_of_lookup_table_size(
    spark, tokenizer_dir, name, table_words
):
    path = f"{tokenizer_dir}/{name}"
    count_tokens = reference_token_counter(path)
    result = with_token_counts(
        with_clashing_columns(create_docs_df(spark, edge_case_docs())),
        path,
        table_words,
    )
    expected = [
        (doc_id, len((text or "").encode()), count_tokens(text))
        for doc_id, text in edge_case_docs()
    ]
    assert_same_rows(collect_rows(result, "doc_id", "n_bytes", "n_tokens"), expected)
    assert_extra_columns_preserved(result)


def test_lookup_table_contains_all_globally_frequent_words(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/{jobs.PIECE_MODEL}"
    table_size = 60
    docs = [
        *((doc_id, f"{random_text(doc_id, 9)} everywhere") for doc_id in range(20_000)),
        (-1, "lonesome " * 5_000 + "x"),
    ]
    word_counts = Counter(word for _, text in docs for word in text.split())
    heavy_hitters = {
        word
        for word, count in word_counts.items()
        if count * (table_size + 1) > word_counts.total()
    }

    lookup_table = frequent_words(
        create_docs_df(spark, docs), BroadcastTokenizer(spark, path), table_size
    )
    n_tokens_by_word = {
        row["word"].decode(): row["n_tokens"] for row in lookup_table.to_pylist()
    }
    count_tokens = reference_token_counter(path)
    assert {"everywhere", "lonesome"} < heavy_hitters <= n_tokens_by_word.keys()
    assert (
        len(lookup_table) <= table_size and next(iter(n_tokens_by_word)) == "everywhere"
    )
    assert n_tokens_by_word == {word: count_tokens(word) for word in n_tokens_by_word}


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, tokenizer_dir, docs):
    result = with_token_counts(
        create_docs_df(spark, docs), f"{tokenizer_dir}/{jobs.PIECE_MODEL}"
    )
    assert collect_rows(result) == [(*doc, 0, 0) for doc in docs]
