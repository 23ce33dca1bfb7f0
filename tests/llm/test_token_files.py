import struct
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.llm.corpus import (
    create_docs_df,
    edge_case_docs,
    random_text,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows, collect_rows
from tillroll.llm import jobs
from tillroll.llm.grammar import compress
from tillroll.llm.token_files import read_documents, read_range, write_token_files


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return f"{tokenizer_dir}/{jobs.BYTE_BPE}"


@pytest.fixture(scope="module")
def packed(path):
    hf_tokenizer = tokenizers.Tokenizer.from_file(path)

    def encode(text):
        ids = [*hf_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        return struct.pack(f"<{len(ids)}I", *ids)

    return encode


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=200),
    st.integers(2, 6),
    st.integers(0, 210),
    st.integers(0, 210),
)
def test_grammar_round_trips_any_range_and_replaces_all_frequent_pairs(
    ids, min_count, start, stop
):
    grammar = compress(np.array(ids, np.int32), min_count)
    assert (
        grammar.expand_all().tolist() == ids
        and grammar.expand(start, stop).tolist() == ids[start:stop]
    )
    assert (
        max(Counter(pairwise(grammar.sequence.tolist())).values(), default=0)
        < min_count
    )


def test_repeated_sequences_compress_to_nested_rules():
    grammar = compress(np.tile(np.arange(100), 512), 2)
    assert (
        len(grammar.sequence) + 2 * len(grammar.lefts) < 300
        and grammar.lengths.max() >= 100 * 128
    )


def test_sample_corpus_round_trips_in_doc_id_order(
    spark, sample_dir, sample_docs, packed
):
    expected, start = [], 0
    for doc_id, text in sample_docs:
        ids = packed(text)
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    result = jobs.grammar_token_files(spark, sample_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint>"
    )
    assert_same_rows(collect_rows(result), expected)


def test_edge_case_docs_form_contiguous_stream_with_random_access(
    spread_spark, out_dir, path, packed
):
    docs = [*edge_case_docs(), *((100 + n, random_text(n, 200)) for n in range(60))]
    write_token_files(
        with_clashing_columns(create_docs_df(spread_spark, docs)),
        out_dir,
        path,
        shard_bytes=5000,
        min_count=2,
    )
    rows = sorted(
        read_documents(spread_spark, out_dir).collect(), key=lambda row: row.start
    )
    assert_same_rows(
        [(row.doc_id, row.ids) for row in rows],
        [(doc_id, packed(text)) for doc_id, text in docs],
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc[0] for doc in docs if doc[0] is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]

    stream = b"".join(row.ids for row in rows)
    total_tokens = len(stream) // 4
    for start, stop in [(0, 1), (total_tokens - 20_000, total_tokens + 5), (7, 7)]:
        chunks = sorted(collect_rows(read_range(spread_spark, out_dir, start, stop)))
        assert b"".join(ids for _, ids in chunks) == stream[4 * start : 4 * stop]


def test_writes_empty_input_and_rejects_overwrite(spark, out_dir, path):
    write_token_files(create_docs_df(spark, []), out_dir, path)
    assert collect_rows(read_documents(spark, out_dir)) == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(create_docs_df(spark, [(1, "a")]), out_dir, path)
