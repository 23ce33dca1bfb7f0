"""Nightly job: load the exports, then write the ten standard reports for each accepted storefront."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.model import DEFAULT_AS_OF
from tillroll.plans.ingest.load import load_exports, open_loaded_shops
from tillroll.plans.reports.standard import standard_reports
from tillroll.session import run_concurrently
from tillroll.sources.csv_exports import CsvSource
from tillroll.sources.scratch import scratch_path
from tillroll.sources.store import TableStore


def ingest_and_report(
    spark: SparkSession,
    source: CsvSource,
    out_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the exports, write the ten reports from the stored tables, and return the segment report.

    Each report runs as a single plan across storefronts and is written under ``<out_dir>/reports``,
    partitioned by storefront. A rejected storefront keeps its existing tables and reports. Both steps
    overwrite their output atomically, so an interrupted run is safe to retry.
    """
    out_dir = out_dir or scratch_path(spark, "nightly")
    store = TableStore(spark, f"{out_dir}/reports", col("storefront"), rebalance=False)
    accepted = store.partitions_of(
        load_exports(spark, source, out_dir).filter("loadable")
    )
    shops = open_loaded_shops(spark, out_dir, accepted)
    reports = standard_reports(as_of)
    results = run_concurrently(
        spark, lambda report: report(spark, shops), reports.values()
    )
    store.publish(
        {name: _move_storefront_first(df) for name, df in zip(reports, results)},
        accepted,
    )
    return store.read("aov_by_segment", accepted)


def _move_storefront_first(df: DataFrame) -> DataFrame:
    return df.select("storefront", *df.drop("storefront").columns)
