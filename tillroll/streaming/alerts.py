"""Streaming alert tables for orders, stored under ``<out_dir>/tables``. Late-arriving data can retract an alert."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when
from pyspark.sql.types import StructType

from tillroll.functions.money import to_amount, total
from tillroll.functions.terms import (
    has_customer,
    has_wrong_total,
    is_dated,
    is_delete,
    line_revenue,
)
from tillroll.model import ORDER_CHANGES, ORDER_ITEMS, ORDERS, TIMESTAMP
from tillroll.operators.joins import lookup_join, filter_by_keys, union_all
from tillroll.operators.running import running_max, with_running_aggregates
from tillroll.sources.scratch import materialize, scratch_path
from tillroll.streaming.runner import (
    CATCH_UP_TRIGGER,
    Pace,
    first_deliveries,
    run_stream,
    read_table_stream,
)
from tillroll.streaming.sinks import AppendSink, UpsertSink

# Maximum gap (inclusive) between a customer's consecutive orders in the same burst.
BURST_GAP = timedelta(minutes=30)

# A paid order must reach one of these statuses, or be deleted, within the deadline.
SHIPPING_DEADLINE = timedelta(hours=48)
CLOSING_STATUSES = ("shipped", "cancelled", "returned")


def stream_order_reconciliation(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Reconcile the order and order line streams, and maintain a table of orders with discrepancies.

    Both streams feed one stateful aggregation keyed by order, so either side can arrive first and
    the state size per order is constant regardless of its line count.
    """
    out_dir = out_dir or scratch_path(spark, "reconciliation")
    orders = read_table_stream(spark, source, ORDERS, pace).select(
        "order_id", "total_amount", lit(True).alias("is_order")
    )
    lines = (
        read_table_stream(spark, source, ORDER_ITEMS, pace)
        .filter(col("order_id").isNotNull())
        .drop("product_id")
    )
    discrepancy = (
        when(col("has_order").isNull(), "no_order")
        .when(col("line_count") == 0, "no_lines")
        .when(col("total_amount").isNull(), "no_total")
        .when(has_wrong_total(), "mismatch")
    )
    reconciliation = (
        union_all([orders, first_deliveries(lines, "order_item_id")])
        .groupBy("order_id")
        .agg(
            F.max("is_order").alias("has_order"),
            F.max("total_amount").alias("total_amount"),
            total(line_revenue()).alias("line_total"),
            count("order_item_id").alias("line_count"),
        )
        .select(
            "order_id",
            discrepancy.alias("problem"),
            col("total_amount").alias("order_total"),
            "line_total",
            "line_count",
        )
    )
    sink = UpsertSink(
        spark,
        f"{out_dir}/tables",
        reconciliation.schema,
        ["order_id"],
        keep=col("problem").isNotNull(),
    )
    run_stream(reconciliation, out_dir, pace, sink.upsert)
    return sink.read()


def stream_order_bursts(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain a table of bursts (customer sessions with two or more orders) to detect duplicate submissions.

    Single-order sessions are also stored, at ``<out_dir>/spells``, because a late order can extend a session
    or merge two. Spark's session windows would need a watermark for that and would sort each customer in
    one task. A batch writes only the sessions that it creates, extends or deletes.
    """
    out_dir = out_dir or scratch_path(spark, "bursts")
    orders = (
        read_table_stream(spark, source, ORDERS, pace)
        .filter(is_dated() & has_customer())
        .select(
            "customer_id",
            col("order_date").alias("first_order_at"),
            col("order_date").alias("last_order_at"),
            lit(1).cast("bigint").alias("order_count"),
            to_amount("total_amount").alias("burst_value"),
            "order_id",
        )
        .transform(first_deliveries, "order_id")
    )
    order_count = col("order_count")
    session_sink = UpsertSink(
        spark, f"{out_dir}/spells", orders.schema, ["order_id"], keep=order_count > 0
    )
    burst_sink = UpsertSink(
        spark, f"{out_dir}/tables", orders.schema, ["order_id"], keep=order_count > 1
    )
    run_stream(
        orders,
        out_dir,
        pace,
        lambda df, batch_id: _upsert_sessions(session_sink, burst_sink, df, batch_id),
    )
    return burst_sink.read().drop("order_id")


def stream_overdue_shipments(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain an alert for each paid order that was not shipped or closed within the deadline.

    Deadlines are checked against the maximum event time in the change feed, so an order can become overdue
    without a new event of its own. Payment and closing events are stored at ``<out_dir>/events``, because a
    late-arriving payment with an earlier timestamp changes which closing event applies. A batch re-evaluates
    only the orders that it changes or whose deadline it passes.
    """
    out_dir = out_dir or scratch_path(spark, "overdue")
    event_sink = AppendSink(
        spark,
        f"{out_dir}/events",
        f"order_id bigint, changed_at {TIMESTAMP}, closes boolean",
    )
    schema = f"order_id bigint, paid_at {TIMESTAMP}, due_at {TIMESTAMP}, closed_at {TIMESTAMP}, is_overdue boolean"
    alert_sink = UpsertSink(
        spark,
        f"{out_dir}/tables",
        StructType.fromDDL(schema),
        ["order_id"],
        col("is_overdue"),
    )
    changes = read_table_stream(spark, source, ORDER_CHANGES, pace).select(
        "order_id", "changed_at", "op", "status"
    )
    run_stream(
        changes,
        out_dir,
        pace,
        lambda df, batch_id: _update_alerts(alert_sink, event_sink, df, batch_id),
    )
    return alert_sink.read().drop("is_overdue")


def _upsert_sessions(
    session_sink: UpsertSink,
    burst_sink: UpsertSink,
    new_sessions: DataFrame,
    batch_id: int,
) -> None:
    """Merge new single-order sessions with stored sessions within ``BURST_GAP`` and upsert the result.

    A session is keyed by its lowest order ID. A session merged into another gets a tombstone with an order
    count of zero. Bursts are written first, so a retried batch sees the stored sessions unchanged.
    """
    if session_sink.has_batch(batch_id):
        return
    time_bounds = new_sessions.groupBy("customer_id").agg(
        (F.min("first_order_at") - BURST_GAP).alias("from"),
        (F.max("last_order_at") + BURST_GAP).alias("until"),
    )
    overlaps = (col("last_order_at") >= col("from")) & (
        col("first_order_at") <= col("until")
    )
    min_order_time = lit(
        new_sessions.select(F.min("first_order_at").cast("string")).first()[0]
    ).cast(TIMESTAMP)
    is_recent = col("last_order_at") >= min_order_time - BURST_GAP
    candidates = session_sink.read(
        lambda df: lookup_join(
            df.filter(is_recent),
            time_bounds,
            "customer_id",
            "left_semi",
            where=overlaps,
        )
    )
    affected = materialize(
        union_all(
            [candidates.withColumn("held_count", col("order_count")), new_sessions]
        )
    )
    merged = materialize(_merge_sessions(affected))
    superseded = lookup_join(
        affected.filter("held_count > 0"),
        merged.select("order_id"),
        "order_id",
        "left_anti",
    )
    updates = union_all([merged, superseded.withColumn("order_count", lit(0))])
    burst_sink.upsert(
        updates.filter(greatest("order_count", "held_count") > 1), batch_id
    )
    session_sink.upsert(updates, batch_id)


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each customer's sessions that overlap or are within ``BURST_GAP`` of each other."""
    keys = ["customer_id"]
    order_by = ["first_order_at", "order_id"]
    start = col("first_order_at")
    with_prev_end = with_running_aggregates(
        sessions,
        keys,
        order_by,
        hot_in=sessions,
        busy_until=running_max(col("last_order_at")),
    )
    new_session_start = when(
        col("busy_until").isNull() | (start > col("busy_until") + BURST_GAP), start
    )
    return (
        with_running_aggregates(
            with_prev_end,
            keys,
            order_by,
            hot_in=sessions,
            opened=running_max(new_session_start),
        )
        .groupBy(
            "customer_id", coalesce(new_session_start, "opened").alias("first_order_at")
        )
        .agg(
            F.max("last_order_at").alias("last_order_at"),
            F.sum("order_count").alias("order_count"),
            total("burst_value").alias("burst_value"),
            F.min("order_id").alias("order_id"),
        )
    )


def _update_alerts(
    alert_sink: UpsertSink, event_sink: AppendSink, changes: DataFrame, batch_id: int
) -> None:
    """Advance the maximum event time and re-evaluate orders that changed or whose deadline has just passed."""
    if alert_sink.has_batch(batch_id):
        return
    is_closing = when(is_delete() | col("status").isin(*CLOSING_STATUSES), True).when(
        col("status") == "paid", False
    )
    new_events = changes.select(
        "order_id", "changed_at", is_closing.alias("closes")
    ).dropna()
    event_sink.append(new_events.distinct().orderBy("order_id"), batch_id)

    prev_time = lit(alert_sink.note("clock")).cast(TIMESTAMP)
    max_event_time = changes.select(
        greatest(F.max("changed_at"), prev_time).cast("string")
    ).first()[0]
    current_time = lit(max_event_time).cast(TIMESTAMP)
    events = event_sink.read()
    is_newly_due = (col("changed_at") >= prev_time - SHIPPING_DEADLINE) & (
        col("changed_at") < current_time - SHIPPING_DEADLINE
    )
    affected_ids = materialize(
        new_events.union(events.filter(~col("closes") & is_newly_due)).select(
            "order_id"
        )
    )
    is_late = col("closed_at").isNull() | (col("closed_at") > col("due_at"))
    deadlines = _compute_deadlines(filter_by_keys(events, affected_ids, "order_id"))
    alert_sink.upsert(
        deadlines.withColumn("is_overdue", is_late & (col("due_at") < current_time)),
        batch_id,
        clock=max_event_time,
    )


def _compute_deadlines(events: DataFrame) -> DataFrame:
    """Return the payment, due and closing timestamps for each paid order in ``events``."""
    payments = (
        events.filter(~col("closes"))
        .groupBy("order_id")
        .agg(F.min("changed_at").alias("paid_at"))
    )
    closing_time = when(
        col("closes") & (col("changed_at") >= col("paid_at")), col("changed_at")
    )
    return (
        lookup_join(events, payments, "order_id")
        .groupBy(
            "order_id", "paid_at", (col("paid_at") + SHIPPING_DEADLINE).alias("due_at")
        )
        .agg(F.min(closing_time).alias("closed_at"))
    )
