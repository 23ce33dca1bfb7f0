"""Streaming jobs must produce the same final result regardless of batch boundaries, arrival order and restarts."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.support.awkward_shop import edge_case_tables
from tests.support.csv_rules import (
    ReferenceExportReader,
    exports_to_records,
    build_validation_exports,
    write_files,
)
from tests.support.faults import stop_after_batch, stop_at_publish
from tests.support.tables import (
    add_file,
    assert_same_rows,
    make_change,
    line,
    make_order,
    query,
    collect_rows,
)
from tillroll import streaming
from tillroll.catalog import plain_sql
from tillroll.sources.store import TableStore
from tillroll.streaming import sinks
from tillroll.streaming.runner import Pace

FILE_BY_FILE = Pace(batch_bytes=1)

STREAMED_TABLES = {
    streaming.stream_category_revenue: ["order_items"],
    streaming.stream_order_book: ["order_changes"],
    streaming.stream_order_bursts: ["orders"],
    streaming.stream_order_reconciliation: ["orders", "order_items"],
    streaming.stream_orders_ingest: ["orders"],
    streaming.stream_overdue_shipments: ["order_changes"],
    streaming.stream_product_ratings: ["reviews"],
    streaming.stream_sliding_sales: ["orders"],
}


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_out_of_order_and_replayed_micro_batches_match_batch_result(
    spark, land, awkward_dir, out_dir, job
):
    tables = edge_case_tables()
    source_names = STREAMED_TABLES[job]
    input_dir = land(
        **{
            name: rows[::4] if name in source_names else rows
            for name, rows in tables.items()
        }
    )

    def add_input_files(*offsets):
        for name in source_names:
            for offset in offsets:
                add_file(input_dir, name, tables[name][offset::4])

    assert_same_rows(
        collect_rows(job(spark, input_dir, out_dir)), query(input_dir, plain_sql(job))
    )
    add_input_files(1)
    with stop_after_batch():
        job(spark, input_dir, out_dir)
    add_input_files(2, 3)
    assert_same_rows(
        collect_rows(job(spark, input_dir, out_dir, pace=FILE_BY_FILE)),
        query(awkward_dir, plain_sql(job)),
    )


def test_each_csv_file_is_loaded_once(spark, tmp_path, out_dir):
    exports = build_validation_exports()
    header = exports["sound"]["order_items-a.csv"][0]
    # Synthetic data: one valid record, one with an invalid value and one with too few fields.
    mixed_records = [header, "1,1,1,3,0.5", "2,1,1,x,1", '3,"1\n",1']
    exports["late"] = {
        "order_items-1.csv": mixed_records,
        "order_items-2.csv": [header],
    }
    inbox = write_files(
        tmp_path / "inbox", {name: exports[name] for name in ("sound", "blank-header")}
    )

    with stop_after_batch():
        streaming.stream_csv_files_load(spark, inbox, out_dir)
    write_files(
        tmp_path / "inbox",
        {name: exports[name] for name in exports.keys() - {"sound", "blank-header"}},
    )
    ledger_df = streaming.stream_csv_files_load(spark, inbox, out_dir)

    expected = ReferenceExportReader(exports_to_records(exports)).ledger()
    assert_same_rows(collect_rows(ledger_df), expected)
    assert spark.read.parquet(f"{out_dir}/order_items").count() == sum(
        row[3] for row in expected
    )
    reasons = collect_rows(spark.read.parquet(f"{out_dir}/quarantine"), "reason")
    assert_same_rows(reasons, [("bad_header",), ("bad_value",), ("field_count",)])


def test_upsert_sink_compaction_preserves_rows(spark, out_dir, monkeypatch):
    monkeypatch.setattr(sinks, "MAX_OPEN_BATCHES", 2)
    updates = [
        [("a", 1), ("b", 1), (None, 1)],
        [("a", 2), ("b", 0)],
        [(None, 3)],
        [("c", 4)],
        [("b", 5), ("a", 0)],
    ]
    batch_dfs = [
        spark.createDataFrame(rows, "key string, value int") for rows in updates
    ]
    sink = sinks.UpsertSink(
        spark, out_dir, batch_dfs[0].schema, ["key"], keep=col("value") > 0
    )
    expected = {}
    for batch_id in (0, 1, 2, 2, 3, 4):
        sink.upsert(batch_dfs[batch_id], batch_id)
        expected.update(updates[batch_id])
        assert_same_rows(
            collect_rows(sink.read()),
            [(key, value) for key, value in expected.items() if value],
        )


def test_late_order_merges_two_bursts(spark, land, out_dir):
    timestamps = [
        "2025-09-30 23:00",
        "2025-09-30 23:30",
        "2025-10-01 00:30",
        "2025-10-01 00:40",
    ]
    input_dir = land(
        orders=[
            make_order(order_id, 1, date=timestamp)
            for order_id, timestamp in enumerate(timestamps)
        ]
    )
    assert collect_rows(
        streaming.stream_order_bursts(spark, input_dir, out_dir), "order_count"
    ) == [(2,), (2,)]

    add_file(input_dir, "orders", [make_order(9, None, date="2025-10-01 00:00")])
    merged_burst = (
        "ann",
        datetime(2025, 9, 30, 23),
        datetime(2025, 10, 1, 0, 40),
        5,
        4,
    )
    assert collect_rows(streaming.stream_order_bursts(spark, input_dir, out_dir)) == [
        merged_burst
    ]


def test_overdue_alert_fires_on_event_time_and_is_retracted_by_late_arriving_shipment(
    spark, land, out_dir
):
    input_dir = land()

    def get_alerts_after(*changes):
        add_file(input_dir, "order_changes", changes)
        return collect_rows(
            streaming.stream_overdue_shipments(spark, input_dir, out_dir), "order_id"
        )

    pending_order = make_order(2, status="pending")
    assert get_alerts_after() == []
    assert (
        get_alerts_after(
            make_change("2025-12-01", make_order(1)),
            make_change("2025-12-03", pending_order),
        )
        == []
    )
    assert get_alerts_after(
        make_change("2025-12-03 00:00:00.000001", pending_order)
    ) == [(1,)]
    assert (
        get_alerts_after(make_change("2025-12-03", make_order(1, status="shipped")))
        == []
    )


def test_reconciliation_problem_is_resolved_when_matching_record_arrives(
    spark, land, out_dir
):
    input_dir = land(orders=[make_order(1, 10)], order_items=[line(2, 1)])
    problems_df = streaming.stream_order_reconciliation(spark, input_dir, out_dir)
    assert_same_rows(
        collect_rows(problems_df, "order_id", "problem"),
        [(1, "no_lines"), (2, "no_order")],
    )

    add_file(input_dir, "orders", [make_order(2, "10.01")])
    add_file(input_dir, "order_items", [line(1, 1)])
    assert (
        collect_rows(streaming.stream_order_reconciliation(spark, input_dir, out_dir))
        == []
    )


def test_zero_byte_file_gets_one_ledger_row_across_restarts(spark, tmp_path, out_dir):
    session = spark.newSession()
    inbox = tmp_path / "in box" / "north"
    session.conf.set("spark.sql.streaming.fileSource.log.compactInterval", "2")
    inbox.mkdir(parents=True)
    (inbox / "order_items-1.csv").touch()
    with stop_after_batch():
        streaming.stream_csv_files_load(session, str(inbox.parent), out_dir)
    (inbox / "order_items-2.csv").touch()
    for _ in range(2):
        ledger_df = streaming.stream_csv_files_load(session, str(inbox.parent), out_dir)
        assert_same_rows(
            collect_rows(ledger_df),
            [("north", f"order_items-{n}.csv", False, 0, 0, 0) for n in (1, 2)],
        )


@pytest.mark.parametrize(
    "job",
    [
        streaming.stream_order_book,
        streaming.stream_order_bursts,
        streaming.stream_overdue_shipments,
    ],
)
def test_small_update_to_large_store_has_low_write_amplification(
    spark, land, out_dir, job
):
    orders = [make_order(n, 1, customer=f"c{n // 2}") for n in range(5000)]
    input_dir = land(
        orders=orders,
        order_changes=[
            make_change(f"2025-12-0{1 + n % 9}", row) for n, row in enumerate(orders)
        ],
    )
    job(spark, input_dir, out_dir)
    initial_files = set(Path(out_dir).rglob("*.parquet"))

    new_records = {
        "orders": [make_order(-n, 1, customer=f"c{n}") for n in range(1, 2500, 250)],
        "order_changes": [
            make_change("2025-12-09", make_order(n, 2, "shipped"))
            for n in range(0, 5000, 500)
        ],
    }
    (source_name,) = STREAMED_TABLES[job]
    add_file(input_dir, source_name, new_records[source_name])

    assert_same_rows(
        collect_rows(job(spark, input_dir, out_dir)), query(input_dir, plain_sql(job))
    )
    assert (
        0
        < sum(
            pq.read_metadata(file).num_rows
            for file in set(Path(out_dir).rglob("*.parquet")) - initial_files
        )
        <= 40
    )


@pytest.mark.parametrize(
    "job", [streaming.stream_order_book, streaming.stream_order_bursts]
)
def test_crash_between_table_commits_does_not_double_count(spark, land, out_dir, job):
    input_dir = land(orders=[make_order(2, 5), make_order(3, 7)])
    job(spark, input_dir, out_dir)
    add_file(
        input_dir,
        "order_changes",
        [
            make_change("2025-12-01", make_order(2, 6, "shipped")),
            make_change("2025-12-01", make_order(1, 9)),
        ],
    )
    add_file(input_dir, "orders", [make_order(1, 9)])
    with stop_at_publish(2):
        job(spark, input_dir, out_dir)
    assert_same_rows(
        collect_rows(job(spark, input_dir, out_dir)), query(input_dir, plain_sql(job))
    )


def test_compaction_skips_large_old_batch_and_retains_tombstones(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_OPEN_BATCHES", 3)
    large_batch_df = spark.range(100).withColumn("value", lit(1))
    sink = sinks.UpsertSink(
        spark, out_dir, large_batch_df.schema, ["id"], keep=col("value") > 0
    )
    sink.upsert(large_batch_df, 0)
    for batch_id in range(1, 5):
        sink.upsert(
            spark.range(batch_id, batch_id + 1).withColumn("value", lit(0)), batch_id
        )
    assert sink.read().count() == 96
    assert {"0", "4"} <= set(TableStore(spark, out_dir).folders("rows")) < set("01234")
