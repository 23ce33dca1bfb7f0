"""Atomic ingestion: each export is either loaded in full, with corrected totals, or rejected."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, when

from tillroll.functions.dates import month_label
from tillroll.functions.terms import premium_flag
from tillroll.model import AMOUNT, CORE_TABLES
from tillroll.operators.joins import lookup_join
from tillroll.plans.ingest.validation import ERROR_COLUMNS, validate
from tillroll.session import shuffle_partitions
from tillroll.sources.csv_exports import CsvSource, open_exports
from tillroll.sources.parquet import write_table
from tillroll.sources.scratch import (
    materialize_inline,
    scratch_path,
    short_lived_scratch,
)
from tillroll.sources.shop import Shop
from tillroll.sources.store import TableStore

log = logging.getLogger(__name__)


def ingest_csv_exports(
    spark: SparkSession, source: CsvSource, out_dir: str | None = None
) -> DataFrame:
    """Load valid exports, reject the rest, and return the stored orders of the accepted storefronts.

    ``was_fixed`` flags totals corrected during the load. See ``load_exports`` for what is written.
    """
    out_dir = out_dir or scratch_path(spark, "ingest")
    report = load_exports(spark, source, out_dir)
    store = open_storefront_store(spark, out_dir)
    return store.read("orders", store.partitions_of(report.filter("loadable"))).drop(
        "order_month"
    )


def ingest_dry_run(spark: SparkSession, source: CsvSource) -> DataFrame:
    """Report each export's validation errors and mismatched totals without loading anything.

    Runs the same checks as a real load, with counts per storefront and table. An export is ``loadable``
    if every table has a file and no invalid headers, malformed records, duplicate keys or SKUs,
    out-of-range ratings or orphaned rows.
    """
    return load_exports(spark, source, None, dry_run=True).drop(
        "null_keys", "fixed_totals", "faults"
    )


def load_exports(
    spark: SparkSession,
    source: CsvSource,
    out_dir: str | None,
    *,
    dry_run: bool = False,
) -> DataFrame:
    """Validate each storefront's five tables, store the loadable exports, and return the integrity report.

    An accepted export atomically replaces its storefront's five tables under ``<out_dir>/tables``.
    A rejected export leaves them unchanged, with the reasons listed in ``faults``. The report has one row
    per storefront and table and is written to ``<out_dir>/integrity_report``. A dry run writes neither.
    """
    if out_dir is None and not dry_run:
        raise ValueError("Only a dry run can do without an output folder")
    with short_lived_scratch(spark):
        exports = open_exports(spark, source)
        scans = exports.scan_all()
        counts, mismatched_totals = validate(exports, scans)
        report = materialize_inline(
            _with_outcome(counts, dry_run)
        )  # five rows per storefront
        if dry_run:
            return report

        accepted = set()
        for row in report.collect():
            if row.loadable:
                accepted.add(row.storefront)
            elif row.faults:
                log.warning(
                    "Refused %s: %s has %s",
                    row.storefront,
                    row.table_name,
                    ", ".join(row.faults),
                )
        accepted_scans = {
            name: scan.filter(col("storefront").isin(accepted))
            for name, scan in scans.items()
        }
        open_storefront_store(spark, out_dir).publish(
            to_stored_tables(accepted_scans, mismatched_totals), accepted
        )
    return write_table(report.coalesce(1), f"{out_dir}/integrity_report")


def to_stored_tables(
    source_tables: Mapping[str, DataFrame], mismatched_totals: DataFrame
) -> dict[str, DataFrame]:
    """Prepare the five tables for storage by storefront: boolean ``is_premium``, corrected totals, ``order_month``."""
    tables = {
        table.name: source_tables[table.name].select("storefront", *table.columns)
        for table in CORE_TABLES
    }
    # Keep the original total if the line sum overflows AMOUNT, so one order can't fail the other exports.
    corrected_total = col("worth").try_cast(AMOUNT)
    correction_cols = {
        "total_amount": coalesce(corrected_total, "total_amount"),
        "was_fixed": corrected_total.isNotNull(),
    }
    orders = (
        lookup_join(
            tables["orders"], mismatched_totals, ["order_id", "storefront"], "left"
        )
        .withColumns({**correction_cols, "order_month": month_label("order_date")})
        .drop("worth")
    )
    # Range partitioning writes a small month to one file and splits a large month across tasks.
    num_partitions = shuffle_partitions(orders.sparkSession)
    partitioned_orders = orders.repartitionByRange(
        num_partitions, "storefront", "order_month", "order_id"
    )
    return tables | {
        "customers": tables["customers"].withColumn("is_premium", premium_flag()),
        "orders": partitioned_orders,
    }


def open_storefront_store(spark: SparkSession, out_dir: str) -> TableStore:
    """Open the tables loaded into ``out_dir``. All are partitioned by storefront, and orders also by month."""
    return TableStore(
        spark,
        f"{out_dir}/tables",
        col("storefront"),
        rebalance=False,
        subfolders="order_month",
    )


def open_loaded_shop(spark: SparkSession, out_dir: str, storefront: str) -> Shop:
    """Open one storefront's stored tables as a source for downstream jobs."""
    store = open_storefront_store(spark, out_dir)
    if not any(
        store.has(table.name) and storefront in store.folders(table.name)
        for table in CORE_TABLES
    ):
        raise LookupError(
            f"{out_dir} holds no loaded rows of the storefront {storefront!r}"
        )
    return Shop(lambda table: store.read(table, [storefront]), has_copies=False)


def open_loaded_shops(
    spark: SparkSession, out_dir: str, storefronts: Collection[str] | None = None
) -> Shop:
    """Open the stored tables of the given storefronts (all by default) as a source for the standard reports."""
    store = open_storefront_store(spark, out_dir)
    return Shop(
        lambda table: store.read(table, storefronts),
        scope=["storefront"],
        has_copies=False,
    )


def _with_outcome(counts: DataFrame, dry_run: bool) -> DataFrame:
    errors = [
        when(col("files") == 0, "no_file"),
        *(when(col(name) > 0, name) for name in ERROR_COLUMNS),
    ]
    fixed_count = when(
        col("loadable") & lit(not dry_run), col("wrong_totals")
    ).otherwise(0)
    return counts.withColumns(
        {"fixed_totals": fixed_count, "faults": array_compact(array(*errors))}
    )
