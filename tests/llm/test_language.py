import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_docs_df,
    edge_case_docs,
    with_clashing_columns,
)
from tests.support.tables import collect_rows
from tillroll.llm import jobs, language
from tillroll.llm.language import HypervectorSpace, train, with_language

LABELLED = [
    ("the weather is rather fine there and then", "en"),
    ("это очень хорошая погода сегодня", "ru"),
    ("今天的天气很好我们去公园", "zh"),
    ("12345", "digits"),
    (None, "en"),
    ("no label here", None),
]


def encode_text(text: str, space: HypervectorSpace) -> np.ndarray:
    return space.bundle([text], np.zeros(1, int), 1)[0]


def test_text_vector_is_sum_of_products_of_rotated_letter_vectors():
    unigram_space = HypervectorSpace(256, gram_letters=1)
    separator_vector = (
        2 * encode_text("a", unigram_space) - encode_text("aa", unigram_space)
    ) // 2
    vectors = {" ": separator_vector} | {
        letter: encode_text(letter, unigram_space) - 2 * separator_vector
        for letter in "abé"
    }
    assert all(set(vector) == {-1, 1} for vector in vectors.values())
    text = " ab éab "
    expected = sum(
        np.prod([np.roll(vectors[text[start + n]], 64 * n) for n in range(3)], axis=0)
        for start in range(6)
    )
    assert encode_text("AB,  Éab1", HypervectorSpace(256)).tolist() == expected.tolist()


def test_batch_encoding_matches_individual_encoding():
    texts = ["one text", "", "?!", "a", "другой текст"]
    assert HypervectorSpace().bundle(texts, np.arange(5), 5).tolist() == [
        encode_text(text, HypervectorSpace()).tolist() for text in texts
    ]


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    result = jobs.language_predictions(spark, sample_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,lang_pred:string,score:double>"
    )
    labels = dict(
        collect_rows(jobs.read_table(spark, sample_dir, "documents"), "doc_id", "lang")
    )
    rows = result.collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, "some text", "leaked" if zlib.crc32(str(n).encode()) % 3 == 1 else "seen")
        for n in range(12)
    ]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert set(
        collect_rows(
            jobs.language_predictions(spark, str(tmp_path)), "lang_pred", "score"
        )
    ) == {("seen", 1.0)}


def test_handles_non_latin_scripts_and_edge_cases(spark):
    train_df = spark.createDataFrame(LABELLED, "text string, lang string")
    model = train(with_clashing_columns(train_df))
    assert model.languages == ("en", "ru", "zh")
    assert model.prototypes.tolist() == train(train_df.coalesce(1)).prototypes.tolist()
    docs = [
        (20, "Хорошая ПОГОДА!"),
        (21, "天气很好"),
        (22, "the fine weather"),
        (23, "42 + 1"),
        *edge_case_docs(),
    ]
    result = with_language(with_clashing_columns(create_docs_df(spark, docs)), model)
    rows = collect_rows(result, "text", "lang_pred", "score")
    assert [row[1] for row in rows[:4]] == ["ru", "zh", "en", "und"] and len(
        rows
    ) == len(docs)
    for text, predicted, score in rows:
        assert (
            predicted in model.languages
            if any(map(str.isalpha, text or ""))
            else (predicted, score) == ("und", 0)
        )
    assert_extra_columns_preserved(result, replaced=["score"])


def test_handles_empty_training_and_prediction_inputs(spark):
    model = train(spark.createDataFrame([], "text string, lang string"))
    assert collect_rows(
        with_language(create_docs_df(spark, [(1, "text")]), model), "lang_pred", "score"
    ) == [("und", 0)]
    assert collect_rows(with_language(create_docs_df(spark, []), model)) == []


def test_rejects_too_many_distinct_labels(spark):
    with pytest.raises(ValueError, match="more than"):
        train(
            spark.range(language.MAX_LANGUAGES + 1).select(
                col("id").alias("lang"), lit("a").alias("text")
            )
        )
