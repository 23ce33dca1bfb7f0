"""Permissive load: store valid records and quarantine invalid ones with a rejection reason."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from tillroll.functions.terms import has_valid_rating
from tillroll.model import CORE_TABLES, REVIEWS, Table
from tillroll.operators.joins import lookup_join, union_all
from tillroll.plans.ingest.load import to_stored_tables, open_storefront_store
from tillroll.plans.ingest.validation import with_orphan_flag, wrong_totals
from tillroll.session import run_concurrently
from tillroll.sources.csv_exports import CsvSource, open_exports
from tillroll.sources.csv_files import RECORD_KEY
from tillroll.sources.scratch import materialize, scratch_path, short_lived_scratch


def ingest_with_quarantine(
    spark: SparkSession, source: CsvSource, out_dir: str | None = None
) -> DataFrame:
    """Load the valid records from every export and return the rejected records with their ``reason``.

    The stored tables satisfy all constraints: duplicate keys keep their first record, and rejections
    cascade to child records. The five core tables and the ``quarantine`` table are replaced together.
    They are written to ``permissive_load_dir(out_dir)``, separate from the output of a strict load.
    """
    store = open_storefront_store(
        spark, permissive_load_dir(out_dir or scratch_path(spark, "quarantine"))
    )
    with short_lived_scratch(spark):
        store.publish(
            _quarantine_invalid_records(
                spark, open_exports(spark, source).scan_all(keep_text=True)
            )
        )
    return store.read("quarantine")


def permissive_load_dir(out_dir: str) -> str:
    """Return the permissive load's table directory under ``out_dir``, readable with ``open_loaded_shop``."""
    return f"{out_dir}/forgiving"


def _quarantine_invalid_records(
    spark: SparkSession, scans: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return the five core tables and ``quarantine``. Parent tables are validated before their children."""
    validated: dict[str, DataFrame] = {}
    while pending := [table for table in CORE_TABLES if table.name not in validated]:
        ready = [
            table
            for table in pending
            if all(parent in validated for parent in table.parents.values())
        ]
        results = run_concurrently(
            spark,
            lambda table: materialize(
                _check_constraints(table, scans[table.name], validated)
            ),
            ready,
        )
        validated |= {table.name: df for table, df in zip(ready, results)}

    rejected = union_all(
        df.filter(~_is_valid()).select(
            *RECORD_KEY, col("problem").alias("reason"), "record_text"
        )
        for df in validated.values()
    )
    valid_dfs = {name: df.filter(_is_valid()) for name, df in validated.items()}
    mismatched_totals = materialize(
        wrong_totals(valid_dfs["orders"], valid_dfs["order_items"])
    )
    return to_stored_tables(valid_dfs, mismatched_totals) | {"quarantine": rejected}


def _check_constraints(
    table: Table, scan: DataFrame, validated: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply the constraint checks in order. Each applies only to records that passed the previous checks."""
    df = _reject(scan, ~has_valid_rating(), "bad_rating") if table is REVIEWS else scan
    df = _reject_duplicates(df, table.key, "duplicate_key")
    for column in table.unique:
        df = _reject_duplicates(df, column, f"duplicate_{column}")
    parent_keys = {
        parent: validated[parent].filter(_is_valid()).select("storefront", key)
        for key, parent in table.parents.items()
    }
    df = _reject(
        with_orphan_flag(df, scan, table, parent_keys), col("is_orphan"), "orphan"
    ).drop("is_orphan")
    return df.withColumn("record_text", when(~_is_valid(), col("record_text")))


def _reject_duplicates(df: DataFrame, column: str, reason: str) -> DataFrame:
    """Reject duplicates after the first valid record. Only duplicated values, usually few, are joined back."""
    position = struct("file_name", "record_no")
    duplicates = (
        df.filter(_is_valid())
        .groupBy("storefront", column)
        .agg(when(count("*") > 1, F.min(position)).alias("first_place"))
        .filter(col("first_place").isNotNull())
    )
    joined = lookup_join(df, duplicates, [column, "storefront"], "left", hot_in=df)
    return _reject(joined, position != col("first_place"), reason).drop("first_place")


def _reject(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    return df.withColumn("problem", coalesce("problem", when(condition, reason)))


def _is_valid() -> Column:
    return col("problem").isNull()
