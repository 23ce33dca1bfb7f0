import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpus import (
    replace_words,
    create_docs_df,
    random_text,
    sha256,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows, collect_rows
from tillroll.sources.scratch import materialize

PASSAGE = random_text("passage", 60)
ITEM = random_text("item", 30)
DOCS = [
    (1, f"{random_text(1, 200)}\n{PASSAGE}"),
    (1, f"{random_text(1, 200)}\n{PASSAGE}"),
    (2, "too short"),
    (3, "over and over " * 40),
    (4, None),
    (5, replace_words(f"{random_text(1, 200)}\n{PASSAGE}", [9])),
    (6, f"{random_text(6, 100)}.{PASSAGE}"),
    (7, f"{random_text(7, 100)} {replace_words(ITEM, [5, 15, 25])}"),
    (8, random_text(8, 30_000)),
    (None, random_text(9, 100)),
]


def write_tables(spark, data_dir, docs):
    columns = {
        "lang": lit(None).cast("string"),
        "source": lit("web"),
        "n_chars": length("text").cast("long"),
    }
    with_clashing_columns(
        create_docs_df(spark, docs).withColumns(columns)
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_docs_df(spark, [(1, ITEM)]).toDF("item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.mark.usefixtures("tokenizer_dir")
def test_each_stage_receives_previous_stage_output(spark, tmp_path, monkeypatch):
    data_dir = write_tables(spark, tmp_path, DOCS)
    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(
                (docs.dtypes, collect_rows(docs, "doc_id", "text", "n_chars"))
            )
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    result = corpus_pipeline.run(spark, data_dir)
    assert all(dtypes == stage_inputs[0][0] for dtypes, _ in stage_inputs)
    assert [sorted(row[0] or 0 for row in rows) for _, rows in stage_inputs[1:]] == [
        [0, 1, 1, 5, 6, 7, 8],
        [0, 1, 6, 7, 8],
        [0, 1, 6, 7, 8],
        [0, 1, 6, 8],
    ]
    expected_docs = [DOCS[0], (6, f"{random_text(6, 100)}."), *DOCS[-2:]]
    assert_same_rows(
        stage_inputs[-1][1],
        [(doc_id, text, len(text)) for doc_id, text in expected_docs],
    )
    assert_same_rows(
        collect_rows(result, "doc_id", "decoded_sha256"),
        [(doc_id, sha256(text)) for doc_id, text in expected_docs],
    )


@pytest.mark.usefixtures("tokenizer_dir")
def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_rows(
            materialize(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])))
        )
        == []
    )
