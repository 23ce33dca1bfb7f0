"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory. Every stage
except the last preserves its input schema. The first stage drops null, empty and short texts, and the second
drops duplicate rows. Nulls in other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from tillroll.llm import bpe
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.jobs import MULTILINGUAL_RANKS, read_table, tokenizer_file
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.repetition import drop_low_quality
from tillroll.llm.substring_dedup import remove_repeats
from tillroll.llm.support.documents import workspace
from tillroll.sources.scratch import release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return drop_low_quality(docs)


def merge_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings seen in earlier documents, drop documents left blank, and recompute ``n_chars``."""
    deduped_df = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, token ``ids``, ``n_tokens`` and the SHA-256 of its decoded text."""
    ranks_path = tokenizer_file(MULTILINGUAL_RANKS)
    return bpe.decode(bpe.encode(docs, ranks_path), ranks_path).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", merge_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with workspace(spark) as materialize:
            previous_docs, docs = docs, materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
