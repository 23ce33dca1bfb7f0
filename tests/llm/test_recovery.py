"""Test that operators return the same results when Spark has to recompute lost shuffle output."""

import pytest

from tests.llm.corpus import replace_words, create_docs_df, random_text
from tests.support.faults import losing_shuffle_output
from tests.support.tables import assert_same_rows, collect_rows
from tillroll.llm import jobs

SHUFFLING_JOBS = [
    jobs.grammar_token_files,
    jobs.balanced_shards,
    jobs.bpe_round_trip,
    jobs.benchmark_contamination,
    jobs.repeated_passages,
    jobs.near_duplicate_classes,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write 60 texts, each with one exact and three near duplicates. Ten of the texts are also benchmark items."""
    path = tmp_path_factory.mktemp("recovery")
    texts = [random_text(seed, 120) for seed in range(60)]
    variants = [
        replace_words(text, positions)
        for positions in ([], [], [10], [50], [90])
        for text in texts
    ]
    create_docs_df(spark, enumerate(variants)).write.parquet(
        f"{path}/documents.parquet"
    )
    create_docs_df(spark, enumerate(texts[:10])).toDF("item_id", "text").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


@pytest.mark.usefixtures("tokenizer_dir")
@pytest.mark.parametrize("job", SHUFFLING_JOBS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, folder, job):
    expected = collect_rows(job(spark, folder))
    with losing_shuffle_output(spark) as faulty_spark:
        assert_same_rows(collect_rows(job(faulty_spark, folder)), expected)
    assert len(expected) == 300
