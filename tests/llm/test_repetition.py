import re
from bisect import bisect_left

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import create_docs_df, edge_case_docs, with_clashing_columns
from tests.support.plans import executed_plan
from tests.support.tables import assert_same_rows, collect_rows
from tillroll.llm import jobs
from tillroll.llm.repetition import drop_low_quality, longest_repeats, with_quality

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(doc_id, text):
    """Return the expected values of ``BASE_COLUMNS``, ``kept``, ``repeated_chars`` and ``repeated_spans``."""
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    n_repeat_words = len(corpus.repeated_positions(words, 3))
    repeat_positions = corpus.repeated_positions(words, 5)
    word_chars = sum(map(len, words))
    repeated_chars = sum(len(words[pos]) for pos in repeat_positions)
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    passes_filters = (
        not base_failed
        and 100 * repeated_chars <= 30 * word_chars
        and not (repeat_positions and corpus.repeated_positions(words, 201))
    )
    counts = (
        len(words),
        word_chars,
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return (
        doc_id,
        *counts,
        base_failed,
        passes_filters,
        repeated_chars,
        corpus.positions_to_spans(repeat_positions),
    )


@given(st.text("ab", max_size=70))
def test_longest_repeats_match_naive_search(text):
    def find_longest_repeat(start):
        def is_unique(end):
            return text.find(text[start:end]) == text.rfind(text[start:end])

        return bisect_left(range(start + 1, len(text) + 1), True, key=is_unique)

    assert longest_repeats(np.array(list(text.encode()), np.int64)).tolist() == list(
        map(find_longest_repeat, range(len(text)))
    )


def test_quality_threshold_boundaries(spark):
    def make_text(repeat_length: int, gap_length: int) -> str:
        return " ".join(
            f"{n:04}"
            for n in [*range(repeat_length + gap_length), *range(repeat_length)]
        )

    docs = list(
        enumerate(
            [
                make_text(0, 49),
                make_text(0, 50),
                make_text(15, 70),
                make_text(15, 69),
                make_text(25, 50),
                make_text(25, 49),
            ]
        )
    )
    docs += [(6, make_text(200, 2000)), (7, make_text(201, 2000))]
    assert collect_rows(
        with_quality(create_docs_df(spark, docs)),
        "base_failed",
        "kept",
        "longest_repeat",
    ) == [
        (True, False, 0),
        (False, True, 0),
        (False, True, 15),
        (False, False, 15),
        (False, False, 25),
        (True, False, 25),
        (False, True, 200),
        (False, False, 201),
    ]


def test_edge_cases_match_reference(spark):
    docs = [
        *edge_case_docs(),
        (20, "a b\n\n \na b\n \na b \n<é>#"),
        (21, "x y z " * 4),
        (22, "x y z " * 4),
        (23, "x y z"),
    ]
    docs_df = with_clashing_columns(create_docs_df(spark, docs))
    expected = [reference_quality_metrics(*doc) for doc in docs]
    assert_same_rows(
        collect_rows(
            with_quality(docs_df),
            *BASE_COLUMNS,
            "kept",
            "repeated_chars",
            "repeated_spans",
        ),
        expected,
    )
    corpus.assert_extra_columns_preserved(
        with_quality(docs_df), replaced=("n_words", "kept")
    )
    filtered_df = drop_low_quality(docs_df)
    assert_same_rows(
        [row[:2] for row in filtered_df.collect()],
        [doc for doc, row in zip(docs, expected) if row[7]],
    )
    assert (
        filtered_df.columns == docs_df.columns
        and executed_plan(filtered_df).count("EvalPython") == 1
    )
    corpus.assert_extra_columns_preserved(filtered_df)


def test_handles_empty_input_and_null_text(spark):
    assert collect_rows(with_quality(create_docs_df(spark, []))) == []
    assert collect_rows(
        with_quality(create_docs_df(spark, [(1, None)])), *BASE_COLUMNS
    ) == [(1, 0, 0, 0, 0, 0, True)]


def test_sample_corpus_matches_reference_without_shuffle(
    spark, sample_dir, sample_docs
):
    result = jobs.repetition_quality(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 6 + ["boolean"] * 2 + [
        "bigint"
    ] * 2
    assert_same_rows(
        [row[:-1] for row in collect_rows(result)],
        [reference_quality_metrics(*doc)[:-1] for doc in sample_docs],
    )
    assert "Exchange" not in executed_plan(result)
