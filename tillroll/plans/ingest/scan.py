"""Inspect CSV exports without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, size, when

from tillroll.model import TABLES
from tillroll.sources.csv_exports import CsvSource, open_exports
from tillroll.sources.csv_files import FILE_KEY


def csv_header_check(spark: SparkSession, source: CsvSource) -> DataFrame:
    """Validate each file's header against its table's schema and report tables with no file.

    No data records are parsed, so the sender can get immediate feedback. Column names must match exactly,
    in any order. The ``verdict`` is ``missing_file``, ``missing_columns``, ``extra_columns`` or ``ok``.
    """
    exports = open_exports(spark, source)
    verdict = (
        when(col("file_name").isNull(), "missing_file")
        .when(size("missing_columns") > 0, "missing_columns")
        .when(size("extra_columns") > 0, "extra_columns")
        .otherwise("ok")
    )
    column_diffs = (
        coalesce(name, array()).alias(name)
        for name in ("missing_columns", "extra_columns")
    )
    files = exports.expected_tables().join(
        exports.files, ["storefront", "table_name"], "left"
    )
    return files.select(*FILE_KEY, verdict.alias("verdict"), *column_diffs)


def csv_scan_typed(
    spark: SparkSession, source: CsvSource, *, table: str = "reviews"
) -> DataFrame:
    """Return one table's records as typed rows, with ``problem`` set on malformed records.

    Files with an invalid header are skipped. Keys and the rating range are not checked.
    """
    df = open_exports(spark, source).scan(TABLES[table], skip_bad_headers=True)
    return df.select("storefront", "file_name", *TABLES[table].columns, "problem")
