import random

import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    replace_words,
    create_docs_df,
    edge_case_docs,
    reference_substring_dedup,
    random_text,
    sha256,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows, collect_rows
from tillroll.llm import jobs, prefix_doubling, substring_dedup
from tillroll.llm.substring_dedup import remove_repeats, with_repeats_removed
from tillroll.llm.support import blocks

RESULT_COLUMNS = ("doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes")
DIGITS = "".join(f"{n:03}" for n in range(100))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "TEXT_BLOCK_BYTES", 3000)
    monkeypatch.setattr(substring_dedup, "_STRETCH", 1024)
    monkeypatch.setattr(prefix_doubling, "BLOCK_POSITIONS", 1500)
    monkeypatch.setattr(prefix_doubling, "_SAMPLE_STEP", 8)


@pytest.mark.parametrize("length", [1, 16])
def test_random_binary_alphabet_texts_match_reference(
    spread_spark, small_blocks, length
):
    rng = random.Random(length)
    docs = [
        (rng.randrange(60), "".join(rng.choices("a\0", k=rng.randrange(300))))
        for _ in range(80)
    ]
    result = with_repeats_removed(create_docs_df(spread_spark, docs), length)
    assert_same_rows(
        collect_rows(result, *RESULT_COLUMNS), reference_substring_dedup(docs, length)
    )


def test_edge_cases_and_frequent_passage_match_reference(spread_spark, small_blocks):
    docs = [
        *edge_case_docs(),
        (20, DIGITS),
        (21, f"<{DIGITS[:49]}> <{DIGITS[100:150]}>"),
        (22, DIGITS[:50] + DIGITS[200:250]),
        (23, f"{DIGITS[40:50]}{DIGITS[200:240]} is only in what the last one lost"),
        (24, "two documents that only meet at their " + "é" * 20),
        (25, "ü" * 20 + " ends hold no match"),
        (26, "é" * 20 + "ü" * 20),
        (27, "a" * 60),
        (28, replace_words(random_text(2, 60_000)[:9000], range(0, 1000, 30))),
        (11, random_text(3, 70) + " has the id of its source"),
        (None, DIGITS),
        *(
            (
                100 - n,
                f"{random_text(n, 12)} {random_text('passage', 20)} {random_text(-n, 5)}",
            )
            for n in range(15)
        ),
    ]
    result = with_repeats_removed(
        with_clashing_columns(create_docs_df(spread_spark, docs))
    )
    expected = reference_substring_dedup(docs)
    assert [row[2] for row in expected if row[0] in range(20, 28)] == [
        0,
        50,
        100,
        50,
        0,
        0,
        0,
        60,
    ]
    assert_same_rows(collect_rows(result, *RESULT_COLUMNS), expected)
    assert_extra_columns_preserved(result)


def test_remove_repeats_keeps_valid_utf8_and_drops_docs_that_become_blank(spark):
    docs = [
        (1, f"é{DIGITS}é"),
        (2, f"keep Щ{DIGITS}ü this"),
        (3, f" {DIGITS}\n"),
        (4, None),
        (5, " "),
    ]
    result = remove_repeats(with_clashing_columns(create_docs_df(spark, docs)))
    assert_same_rows(
        collect_rows(result, "doc_id", "text"), [docs[0], (2, "keep  this"), *docs[3:]]
    )
    assert result.columns == with_clashing_columns(create_docs_df(spark, docs)).columns


@pytest.mark.parametrize(
    "docs", [[], [(1, None), (2, random_text(1, 40)), (3, random_text(2, 40))]]
)
def test_input_without_duplicates_matches_reference(spark, docs):
    assert_same_rows(
        collect_rows(
            with_repeats_removed(create_docs_df(spark, docs)), *RESULT_COLUMNS
        ),
        reference_substring_dedup(docs),
    )


def test_sample_corpus_matches_reference(spark, sample_dir, sample_docs):
    result = jobs.repeated_passages(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 4 + ["string"]
    expected = [
        (*counts, len(spans), sha256(kept_bytes))
        for *counts, spans, kept_bytes in reference_substring_dedup(sample_docs)
    ]
    assert_same_rows(collect_rows(result), expected)
