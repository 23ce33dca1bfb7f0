from itertools import combinations

import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    replace_words,
    create_docs_df,
    edge_case_docs,
    reference_contamination,
    random_text,
    with_clashing_columns,
)
from tests.support.plans import final_plan
from tests.support.tables import assert_same_rows, collect_rows
from tillroll.llm import decontamination, jobs
from tillroll.llm.decontamination import (
    SeedConfig,
    drop_contaminated,
    matching_windows,
    with_contamination,
)

RESULT_COLUMNS = (
    "doc_id",
    "contaminated",
    "item_ids",
    "n_overlap_words",
    "overlap_spans",
)


def create_benchmark_df(spark, items):
    return create_docs_df(spark, items).toDF("item_id", "text")


def test_matches_up_to_two_substitutions_but_not_three(spark):
    item = random_text("item", 13)
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    docs = [
        (n, replace_words(item, positions)) for n, positions in enumerate(substitutions)
    ]
    result = with_contamination(
        create_docs_df(spark, docs), create_benchmark_df(spark, [(1, item)])
    )
    assert dict(collect_rows(result, "doc_id", "contaminated")) == {
        n: len(positions) <= 2 for n, positions in enumerate(substitutions)
    }


def test_rejects_seed_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="miss a window"):
        SeedConfig(masks=("111111",))


def test_handles_edge_cases_with_multi_pass_benchmark(spread_spark, monkeypatch):
    monkeypatch.setattr(decontamination, "WORDS_PER_PASS", 500)
    long_item = random_text("long", 700)
    short_item = random_text("short", 9)
    tiny_item = random_text("tiny", 5)
    null_id_item = random_text("unnamed", 20)
    items = [
        (1, long_item),
        (1, long_item),
        (2, short_item),
        (3, tiny_item),
        (None, null_id_item),
        (4, None),
        (5, ""),
        (6, "same " * 14),
    ]
    docs = [
        *edge_case_docs(),
        (
            20,
            f"{random_text(20, 30)} {replace_words(long_item, range(0, 700, 7))} {random_text(21, 30)} {short_item}",
        ),
        (21, " ".join(long_item.split()[250:263])),
        (22, " ".join(long_item.split()[250:262])),
        (23, f"¿{short_item.upper().replace(' ', ', ')}?"),
        (24, replace_words(short_item, [4])),
        (25, f"{tiny_item} {random_text(25, 20)}"),
        (11, null_id_item),
        (None, f"{random_text(26, 40_000)} {short_item}"),
    ]
    input_dfs = with_clashing_columns(
        create_docs_df(spread_spark, docs)
    ), with_clashing_columns(create_benchmark_df(spread_spark, items))
    result = with_contamination(*input_dfs)
    expected = reference_contamination(docs, items)
    assert [row[0] for row in expected if row[1]] == [10, 20, 21, 23, 11, None]
    assert_same_rows(collect_rows(result, *RESULT_COLUMNS), expected)
    assert_extra_columns_preserved(result)
    clean_df = drop_contaminated(*input_dfs)
    assert clean_df.columns == input_dfs[0].columns
    assert_same_rows(
        collect_rows(clean_df, "doc_id", "text"),
        [doc for doc, row in zip(docs, expected) if not row[1]],
    )


@pytest.mark.parametrize(
    "docs, items", [([], [(1, random_text(1, 20))]), ([(1, random_text(1, 20))], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, docs, items):
    result = with_contamination(
        create_docs_df(spark, docs), create_benchmark_df(spark, items)
    )
    assert collect_rows(result, *RESULT_COLUMNS) == [
        (doc_id, False, (), 0, ()) for doc_id, _ in docs
    ]


def test_sample_corpus_matches_reference(spark, sample_dir, sample_docs):
    expected = reference_contamination(
        sample_docs, collect_rows(jobs.read_table(spark, sample_dir, "benchmark"))
    )
    assert any(row[1] for row in expected)
    assert_same_rows(
        collect_rows(jobs.benchmark_contamination(spark, sample_dir)), expected
    )


def test_matching_plan_has_one_split_one_shuffle_and_no_python_udfs(
    spread_spark, sample_dir
):
    passages_df = spread_spark.sql(
        "SELECT 1 AS item_id, sequence(1L, 20L) AS item_words, 0L AS passage"
    )
    matches_df = matching_windows(
        jobs.read_table(spread_spark, sample_dir, "documents"),
        passages_df,
        SeedConfig(),
    )
    plan = matches_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1 and plan.count("Exchange hashpartitioning") == 1
    assert not any(
        keyword in plan + final_plan(matches_df)
        for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
