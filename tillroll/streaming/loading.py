"""Exactly-once streaming ingestion that routes each record to its target table or to quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from tillroll.functions.money import total
from tillroll.functions.terms import any_null, line_revenue
from tillroll.model import ORDER_ITEMS, ORDERS
from tillroll.operators.joins import lookup_join, union_all
from tillroll.sources.csv_exports import CsvExports
from tillroll.sources.csv_files import (
    RECORD_KEY,
    RECORD_SCHEMA,
    read_lines,
    build_file_records,
)
from tillroll.sources.csv_records import trace_runs
from tillroll.sources.scratch import materialize, scratch_path
from tillroll.sources.shop import Shop
from tillroll.streaming.runner import (
    CATCH_UP_TRIGGER,
    Pace,
    get_batch_files,
    first_deliveries,
    run_stream,
    read_table_stream,
)
from tillroll.streaming.sinks import AppendSink

_LEDGER_SCHEMA = (
    "storefront string, file_name string, header_ok boolean, loaded bigint, rejected bigint, "
    "loaded_revenue decimal(18,2)"
)


def stream_csv_files_load(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Ingest order-line CSV files as they arrive in an export directory, and return the per-file load ledger.

    Valid records go to ``<out_dir>/order_items`` and malformed ones, with a rejection reason, to
    ``<out_dir>/quarantine``. Keys are not validated. Files must be fully written when they appear; an empty
    file is reported as having no valid header.
    """
    out_dir = out_dir or scratch_path(spark, "csv-stream")
    item_sink = AppendSink(
        spark, f"{out_dir}/order_items", f"storefront string, {ORDER_ITEMS.schema}"
    )
    quarantine_sink = AppendSink(
        spark, f"{out_dir}/quarantine", f"{RECORD_SCHEMA}, reason string"
    )
    ledger_sink = AppendSink(spark, f"{out_dir}/ledger", _LEDGER_SCHEMA)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        exports = CsvExports(
            build_file_records(
                batch_df, get_batch_files(spark, out_dir, batch_id), source
            )
        )
        lines = materialize(
            exports.scan(ORDER_ITEMS).withColumn("is_sound", col("problem").isNull())
        )
        rejected = lines.filter(~col("is_sound")).withColumnRenamed("problem", "reason")
        item_sink.append(
            lines.filter("is_sound").select("storefront", *ORDER_ITEMS.columns),
            batch_id,
        )
        quarantine_sink.append(
            rejected.select(*RECORD_KEY, "record_text", "reason"), batch_id
        )
        ledger_sink.append(
            _build_ledger_entries(
                exports.files.filter(col("table_name") == ORDER_ITEMS.name), lines
            ),
            batch_id,
        )

    # Filter on the path so Spark does not open files that belong to other tables.
    raw_lines = read_lines(pace.reader(spark), source).filter(
        col("path").contains(f"/{ORDER_ITEMS.name}")
    )
    run_stream(raw_lines, out_dir, pace, load_batch, prepare=trace_runs)
    return ledger_sink.read()


def stream_orders_ingest(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Deduplicate, validate and store incoming orders, and return all of them with their ``outcome``.

    Orders with no nulls and a known customer go to ``<out_dir>/orders``. Those with a ``missing_value`` or
    an ``unknown_customer`` go to ``<out_dir>/quarantine``.
    """
    out_dir = out_dir or scratch_path(spark, "order-stream")
    order_sink = AppendSink(spark, f"{out_dir}/orders", ORDERS.schema)
    quarantine_sink = AppendSink(
        spark, f"{out_dir}/quarantine", f"{ORDERS.schema}, outcome string"
    )

    def load_batch(orders: DataFrame, batch_id: int) -> None:
        customers = Shop.landed(spark, source).customers.select(
            "customer_id", lit(True).alias("is_known")
        )
        reject_reason = when(any_null(ORDERS.columns), "missing_value").when(
            isnull("is_known"), "unknown_customer"
        )
        joined = lookup_join(orders, customers, "customer_id", "left", hot_in=orders)
        validated = joined.select(*ORDERS.columns, reject_reason.alias("outcome"))
        order_sink.append(
            validated.filter(col("outcome").isNull()).drop("outcome"), batch_id
        )
        quarantine_sink.append(validated.filter(col("outcome").isNotNull()), batch_id)

    run_stream(
        first_deliveries(read_table_stream(spark, source, ORDERS, pace), "order_id"),
        out_dir,
        pace,
        load_batch,
    )
    return (
        order_sink.read()
        .withColumn("outcome", lit("loaded"))
        .unionByName(quarantine_sink.read())
    )


def _build_ledger_entries(files: DataFrame, lines: DataFrame) -> DataFrame:
    return (
        union_all([files, lines])
        .groupBy("storefront", "file_name")
        .agg(
            F.max("header_ok").alias("header_ok"),
            count_if("is_sound").alias("loaded"),
            count("problem").alias("rejected"),
            total(when(col("is_sound"), line_revenue())).alias("loaded_revenue"),
        )
    )
