import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    replace_words,
    create_docs_df,
    edge_case_docs,
    reference_similarity_clusters,
    random_text,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows, collect_rows
from tillroll.llm import jobs, metric_join
from tillroll.llm.near_duplicates import drop_near_duplicates, similarity_clusters
from tillroll.llm.set_space import JaccardThreshold, intersection_union_sizes
from tillroll.llm.support import blocks


def pack_sets(sets) -> pa.Array:
    return pa.array(
        [np.array(sorted(elements), np.uint64).tobytes() for elements in sets],
        pa.binary(),
    )


def numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{n}" for n in range(start, start + count))


def test_intersection_and_union_sizes_are_exact(monkeypatch):
    monkeypatch.setattr("tillroll.llm.set_space._MATRIX_CELLS", 10_000)
    rng = random.Random(0)
    sets = [
        set(rng.sample(range(6000), rng.choice([0, 3, 100, 4000]))) for _ in range(20)
    ]
    intersection_sizes, union_sizes = intersection_union_sizes(
        pack_sets(sets[:12]), pack_sets(sets[8:])
    )
    assert intersection_sizes.tolist() == [
        [len(left & right) for right in sets[8:]] for left in sets[:12]
    ]
    assert union_sizes.tolist() == [
        [len(left | right) for right in sets[8:]] for left in sets[:12]
    ]


@pytest.mark.parametrize("percent", [70, 80, 100])
def test_partitioning_covers_each_match_once_and_prunes_most_pairs(percent):
    sets = pack_sets(range(start, start + 60) for start in range(0, 1500, 2))
    threshold = JaccardThreshold(percent)
    all_indices = np.arange(len(sets))
    comparison_counts = np.zeros((len(sets), len(sets)), int)
    for members, candidates in threshold.leaves(sets, all_indices, all_indices):
        comparison_counts[np.ix_(members, candidates)] += 1
    assert (comparison_counts[threshold.links(sets, sets)] == 1).all()
    assert percent == 100 or comparison_counts.mean() < 0.25


def test_handles_edge_cases_short_texts_and_threshold_boundary(spread_spark):
    docs = [
        *edge_case_docs(),
        (20, numbered_words(0, 104)),
        (21, numbered_words(0, 84)),
        (22, numbered_words(1000, 104)),
        (23, numbered_words(1000, 83)),
        (24, "Two\tWORDS"),
        (25, " two words\n"),
        (26, "two words more"),
        (27, "É"),
        (28, "é"),
        (29, "same " * 6),
        (None, numbered_words(0, 104)),
    ]
    expected = reference_similarity_clusters(docs)
    assert [row[2] for row in expected[-11:]] == [
        20,
        20,
        22,
        23,
        24,
        24,
        26,
        27,
        28,
        10,
        20,
    ]
    assert_same_rows(
        collect_rows(
            similarity_clusters(
                with_clashing_columns(create_docs_df(spread_spark, docs))
            )
        ),
        expected,
    )


def test_handles_dense_and_chained_clusters_exceeding_task_size(
    spread_spark, monkeypatch
):
    monkeypatch.setattr(blocks, "TEXT_BLOCK_BYTES", 30_000)
    monkeypatch.setattr(metric_join, "TASK_ELEMENTS", 3000)
    rng = random.Random(0)
    base_text = random_text("crowd", 200)
    passages = [random_text(f"passage {n}", 50) for n in range(6)]
    texts = [
        *(
            replace_words(
                base_text, rng.sample(range(200), rng.choice([1, 1, 2, 3, 4])), n
            )
            for n in range(130)
        ),
        *[base_text] * 40,
        *(
            replace_words(random_text("longer than a task", 9000), [n])
            for n in range(2)
        ),
        *(numbered_words(start, 100) for start in range(0, 300, 5)),
        *(replace_words(" ".join(rng.sample(passages, 3)), [n], n) for n in range(150)),
    ]
    rng.shuffle(texts)
    docs_df = create_docs_df(spread_spark, enumerate(texts))
    expected = reference_similarity_clusters(list(enumerate(texts)))
    assert_same_rows(collect_rows(similarity_clusters(docs_df)), expected)
    assert_same_rows(
        collect_rows(drop_near_duplicates(docs_df), "doc_id"),
        {row[2:3] for row in expected},
    )


def test_supports_custom_shingle_size_and_threshold(spark):
    rng = random.Random(1)
    docs = [(n, " ".join(rng.choices("abcde", k=rng.randrange(9)))) for n in range(150)]
    assert_same_rows(
        collect_rows(similarity_clusters(create_docs_df(spark, docs), 2, 55)),
        reference_similarity_clusters(docs, 2, 55),
    )


def test_keeps_one_row_per_cluster(spark):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    docs = [
        (5, text),
        (3, replace_words(text, [7])),
        (3, replace_words(text, [7])),
        (None, text),
        (5, other_text),
        (8, None),
        (9, None),
    ]
    result = drop_near_duplicates(with_clashing_columns(create_docs_df(spark, docs)))
    assert_same_rows(collect_rows(result, "doc_id", "text"), [docs[1], *docs[4:]])
    assert_extra_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(similarity_clusters(create_docs_df(spark, []))) == []


def test_sample_corpus_matches_reference(spark, sample_dir, sample_docs):
    result = jobs.near_duplicate_classes(spark, sample_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,n_links:bigint>"
    )
    assert_same_rows(collect_rows(result), reference_similarity_clusters(sample_docs))
