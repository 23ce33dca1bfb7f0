import base64
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    create_docs_df,
    edge_case_docs,
    random_text,
    sha256,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows, collect_rows
from tillroll.llm import bpe, jobs
from tillroll.llm.support.tokenizers import SPLIT_PATTERN, RankTokenizer


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return f"{tokenizer_dir}/{jobs.MULTILINGUAL_RANKS}"


@pytest.fixture(scope="module")
def library(path):
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_sample_corpus_matches_tiktoken_and_round_trips(
    spark, sample_dir, sample_docs, library
):
    encoded = (
        (doc_id, text, library.encode_ordinary(text)) for doc_id, text in sample_docs
    )
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    result = jobs.bpe_round_trip(spark, sample_dir)
    assert dict(result.dtypes) == dict(
        doc_id="bigint", n_tokens="bigint", ids_sha256="string", decoded_sha256="string"
    )
    assert_same_rows(collect_rows(result), expected)


def test_edge_cases_round_trip_across_many_blocks(spread_spark, path, library):
    docs = [*edge_case_docs(), *((100 + n, random_text(n, 100)) for n in range(30))]
    result = bpe.decode(
        bpe.encode(
            with_clashing_columns(create_docs_df(spread_spark, docs)),
            path,
            block_bytes=2000,
        ),
        path,
    )
    assert_same_rows(
        collect_rows(result),
        [
            (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
            for doc_id, text in docs
        ],
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_empty_or_null_input_produces_no_tokens(spark, path, docs):
    assert_same_rows(
        collect_rows(bpe.decode(bpe.encode(create_docs_df(spark, docs), path), path)),
        [(doc_id, (), b"") for doc_id, _ in docs],
    )


def test_invalid_utf8_is_replaced(spark, path):
    # The text deliberately contains an invalid UTF-8 byte.
    docs_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a \xff b").cast("string").alias("text")
    )
    assert collect_rows(bpe.decode(bpe.encode(docs_df, path), path), "decoded") == [
        ("a � b".encode(),)
    ]


def test_unknown_ids_decode_to_null(spark, path, library):
    id_lists = [library.encode_ordinary("fine"), [10**6], [-1], [None], None]
    decoded_df = bpe.decode(
        spark.createDataFrame([(ids,) for ids in id_lists], "ids array<long>").coalesce(
            1
        ),
        path,
    )
    assert collect_rows(decoded_df, "decoded") == [(b"fine",), *[(None,)] * 4]


def test_encodes_very_long_whitespace_runs(path, library):
    tokenizer = RankTokenizer(Path(path).read_bytes())
    assert tokenizer.encode(b" " * 150_000 + b"it's") == library.encode_ordinary(
        " " * 150_000 + "it's"
    )
    assert (
        library.decode(tokenizer.encode(b"\n" * 1_200_000 + b"x"))
        == "\n" * 1_200_000 + "x"
    )
