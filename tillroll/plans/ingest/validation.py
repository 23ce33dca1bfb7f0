"""Validate that each storefront's export can be loaded. All storefronts are validated together."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, greatest, lit

from tillroll.functions.money import or_zero
from tillroll.functions.terms import (
    any_null,
    has_valid_rating,
    has_wrong_total,
    line_revenue,
)
from tillroll.model import CORE_TABLES, ORDERS, REVIEWS, Table
from tillroll.operators.joins import lookup_join, union_all
from tillroll.session import run_concurrently
from tillroll.sources.csv_exports import CsvExports
from tillroll.sources.scratch import materialize

# Any of these errors rejects an export. Mismatched totals don't, because the load corrects them.
ERROR_COLUMNS = ("bad_headers", "malformed", "duplicate_keys", "bad_ratings", "orphans")
COUNT_COLUMNS = (
    "files",
    "bad_headers",
    "records",
    "malformed",
    "null_keys",
    "duplicate_keys",
    "bad_ratings",
    "orphans",
    "wrong_totals",
)

_GROUP_KEYS = ["storefront", "table_name"]


class ValidationResult(NamedTuple):
    """``COUNT_COLUMNS`` and ``loadable`` per storefront and table, plus the materialized mismatched totals."""

    counts: DataFrame
    wrong_totals: DataFrame


def validate(exports: CsvExports, scans: Mapping[str, DataFrame]) -> ValidationResult:
    """Validate the exports. Line totals and parent keys are computed once and reused.

    Records in files with an invalid header are ignored. Keys, ratings and totals are checked for
    well-formed records only.
    """
    spark = exports.files.sparkSession
    well_formed = {
        name: df.filter(col("problem").isNull()) for name, df in scans.items()
    }
    key_counts = {
        table.name: _count_duplicate_keys(well_formed[table.name], table.key)
        for table in CORE_TABLES
    }
    parents = sorted(
        {parent for table in CORE_TABLES for parent in table.parents.values()}
    )
    shared_dfs = [
        wrong_totals(well_formed["orders"], well_formed["order_items"]),
        *(key_counts[parent] for parent in parents),
    ]
    mismatched_totals, *parent_keys = run_concurrently(spark, materialize, shared_dfs)
    key_counts |= dict(zip(parents, parent_keys))
    flag_dfs = [
        exports.expected_tables(),
        exports.files.select(
            *_GROUP_KEYS,
            lit(True).alias("files"),
            (~col("header_ok")).alias("bad_headers"),
        ),
        mismatched_totals.select(
            "storefront",
            lit(ORDERS.name).alias("table_name"),
            lit(True).alias("wrong_totals"),
        ),
        *run_concurrently(
            spark,
            lambda table: _build_validation_flags(table, scans[table.name], key_counts),
            CORE_TABLES,
        ),
    ]
    sums = (
        or_zero(F.sum(col(name).cast("bigint"))).alias(name) for name in COUNT_COLUMNS
    )
    is_valid = (col("files") > 0) & (greatest(*ERROR_COLUMNS) == 0)
    counts = union_all(flag_dfs).groupBy(*_GROUP_KEYS).agg(*sums)
    return ValidationResult(
        counts.withColumn(
            "loadable", bool_and(is_valid).over(Window.partitionBy("storefront"))
        ),
        mismatched_totals,
    )


def with_orphan_flag(
    df: DataFrame, scan: DataFrame, table: Table, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``is_orphan``, which is true if any foreign key has no parent in the same storefront.

    ``df`` is derived from the materialized ``scan``. ``parent_keys`` maps each parent table to its
    distinct (``storefront``, primary key) pairs.
    """
    flagged = df.withColumn("is_orphan", lit(False))
    for key, parent in table.parents.items():
        parent_df = parent_keys[parent].select(
            "storefront", key, lit(True).alias("found")
        )
        flagged = lookup_join(
            flagged, parent_df, [key, "storefront"], "left", hot_in=scan
        )
        flagged = flagged.withColumn(
            "is_orphan", col("is_orphan") | col("found").isNull()
        ).drop("found")
    return flagged


def wrong_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders whose total differs from the sum of their lines (``worth``) in the same storefront."""
    line_totals = lines.groupBy("storefront", "order_id").agg(
        F.sum(line_revenue()).alias("line_total")
    )
    joined = lookup_join(
        orders, line_totals, ["order_id", "storefront"], "left", hot_in=orders
    )
    return joined.filter(has_wrong_total()).select(
        "storefront", "order_id", or_zero("line_total").alias("worth")
    )


def _count_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return one row per storefront and key, counting records beyond the first as ``duplicate_keys``."""
    return df.groupBy("storefront", key).agg((count("*") - 1).alias("duplicate_keys"))


def _build_validation_flags(
    table: Table, scan: DataFrame, key_counts: Mapping[str, DataFrame]
) -> DataFrame:
    """Build the rows to aggregate: one per record with its validation flags, and one per key with its duplicate count."""
    violations = {"orphans": col("is_orphan")}
    if table is REVIEWS:
        violations["bad_ratings"] = ~has_valid_rating()
    problem = col("problem")
    record_flags = with_orphan_flag(
        scan.filter(~problem.eqNullSafe("bad_header")), scan, table, key_counts
    ).select(
        "storefront",
        lit(True).alias("records"),
        problem.isNotNull().alias("malformed"),
        (any_null(table.parents) & (problem == "bad_value")).alias("null_keys"),
        *(
            (problem.isNull() & condition).alias(name)
            for name, condition in violations.items()
        ),
    )
    duplicate_counts = [
        key_counts[table.name],
        *(
            _count_duplicate_keys(scan.filter(problem.isNull()), column)
            for column in table.unique
        ),
    ]
    flags = union_all(
        [
            record_flags,
            *(
                counts.select("storefront", "duplicate_keys")
                for counts in duplicate_counts
            ),
        ]
    )
    return flags.withColumn("table_name", lit(table.name))
