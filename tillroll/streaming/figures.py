"""Aggregate tables updated incrementally by each micro-batch, stored under ``<out_dir>/tables``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, to_date, when, window

from tillroll.functions.dates import month_label
from tillroll.functions.money import to_amount, or_zero, total
from tillroll.functions.terms import (
    has_valid_rating,
    is_completed,
    is_dated,
    is_returned,
    line_revenue,
    mean_rating,
)
from tillroll.model import ORDER_CHANGES, ORDER_ITEMS, ORDERS, REVIEWS
from tillroll.operators.joins import lookup_join, filter_by_keys
from tillroll.plans import sales
from tillroll.plans.changes.merge import (
    version_sort_key,
    change_versions,
    filter_live_orders,
    snapshot_versions,
)
from tillroll.sources.scratch import materialize, scratch_path
from tillroll.sources.shop import Shop, open_shop
from tillroll.sources.store import TableStore
from tillroll.streaming.runner import (
    CATCH_UP_TRIGGER,
    Pace,
    first_deliveries,
    run_stream,
    read_table_stream,
)
from tillroll.streaming.sinks import UpsertSink

_ORDER_BOOK_KEYS = ["status", "shipping_country"]

# Streaming batch IDs start at 0, so the initial snapshot precedes them.
_SNAPSHOT_BATCH = -1


def stream_category_revenue(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain line count, units and revenue of completed orders by month and category as order lines arrive.

    Each batch is added to the affected month partitions. The batch ID is committed with them, so
    a retried batch is not double-counted.
    """
    out_dir = out_dir or scratch_path(spark, "category-revenue")
    store = TableStore(spark, f"{out_dir}/tables", col("month"))
    store.declare(
        "revenue",
        "month string, category string, line_count bigint, units bigint, revenue decimal(18,2)",
    )

    def merge_batch(lines: DataFrame, batch_id: int) -> None:
        if batch_id <= store.note("batch", -1):
            return
        deltas = _aggregate_monthly_metrics(Shop.landed(spark, source), lines)
        months = store.partitions_of(deltas)
        totals = (
            store.read("revenue", months)
            .unionByName(deltas)
            .groupBy("month", "category")
            .agg(
                *(F.sum(name).alias(name) for name in ("line_count", "units")),
                total("revenue").alias("revenue"),
            )
        )
        store.publish({"revenue": totals}, months, batch=batch_id)

    run_stream(
        first_deliveries(
            read_table_stream(spark, source, ORDER_ITEMS, pace), "order_item_id"
        ),
        out_dir,
        pace,
        merge_batch,
    )
    return store.read("revenue")


def stream_order_book(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Apply the change feed to the stored orders, and maintain their count and value by status and country.

    A batch upserts only the changed orders, to ``<out_dir>/orders``, and their old and new groups.
    Deltas are applied to the order book first, so a retried batch computes the same deltas.
    """
    out_dir = out_dir or scratch_path(spark, "order-book")
    snapshot = snapshot_versions(open_shop(spark, source).orders)
    order_sink = UpsertSink(spark, f"{out_dir}/orders", snapshot.schema, ["order_id"])
    book_schema = _order_book_deltas(snapshot, 1).schema
    book_sink = UpsertSink(
        spark,
        f"{out_dir}/tables",
        book_schema,
        _ORDER_BOOK_KEYS,
        keep=col("order_count") > 0,
    )

    def apply_changes(changes: DataFrame, batch_id: int) -> None:
        incoming = materialize(change_versions(changes))
        existing = order_sink.read(lambda df: filter_by_keys(df, incoming, "order_id"))
        existing = existing.select(
            "order_id", version_sort_key().alias("held_age"), struct("*").alias("held")
        )
        joined = incoming.join(existing, "order_id", "left")
        updates = materialize(
            joined.filter(col("held").isNull() | (version_sort_key() > col("held_age")))
        )
        deltas = _sum_deltas(
            _order_book_deltas(updates, 1).union(
                _order_book_deltas(updates.select("held.*"), -1)
            )
        )
        affected_groups = lookup_join(
            book_sink.read(), deltas, _ORDER_BOOK_KEYS, "left_semi", match_nulls=True
        )
        book_sink.upsert(_sum_deltas(affected_groups.union(deltas)), batch_id)
        order_sink.upsert(updates, batch_id)

    if not book_sink.has_batch(_SNAPSHOT_BATCH):
        order_sink.upsert(snapshot.orderBy("order_id"), _SNAPSHOT_BATCH)
        book_sink.upsert(
            _sum_deltas(_order_book_deltas(order_sink.read(), 1)), _SNAPSHOT_BATCH
        )
    run_stream(
        read_table_stream(spark, source, ORDER_CHANGES, pace),
        out_dir,
        pace,
        apply_changes,
    )
    return book_sink.read()


def stream_product_ratings(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each product's valid review count, mean rating and latest review as reviews arrive.

    Reviews are deduplicated by ID, and the latest is chosen by event time rather than arrival order.
    """
    out_dir = out_dir or scratch_path(spark, "ratings")
    latest_review = F.max(struct("created_at", "review_id", "rating"))
    ratings = (
        read_table_stream(spark, source, REVIEWS, pace)
        .filter(has_valid_rating() & col("product_id").isNotNull())
        .select("review_id", "product_id", "rating", "created_at")
        .transform(first_deliveries, "review_id")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("review_count"),
            mean_rating().alias("avg_rating"),
            latest_review["review_id"].alias("latest_review_id"),
            latest_review["rating"].alias("latest_rating"),
        )
    )
    sink = UpsertSink(spark, f"{out_dir}/tables", ratings.schema, ["product_id"])
    run_stream(ratings, out_dir, pace, sink.upsert)
    return sink.read()


def stream_sliding_sales(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain order count, returns and revenue per shipping country over seven-day sliding windows.

    A window starts every midnight, so each order falls in seven and counts once in each, even if it arrives
    late or is duplicated. Revenue covers completed orders only; the order count covers every status.
    """
    out_dir = out_dir or scratch_path(spark, "sliding-sales")
    sliding_window = window("order_date", "7 days", "1 day")
    windowed_sales = (
        read_table_stream(spark, source, ORDERS, pace)
        .filter(is_dated())
        .drop("customer_id")
        .transform(first_deliveries, "order_id")
        .groupBy(
            to_date(sliding_window["start"]).alias("period_start"), "shipping_country"
        )
        .agg(
            F.count("*").alias("order_count"),
            count_if(is_returned()).alias("returned_orders"),
            total(when(is_completed(), col("total_amount"))).alias("revenue"),
        )
    )
    sink = UpsertSink(
        spark,
        f"{out_dir}/tables",
        windowed_sales.schema,
        ["period_start", "shipping_country"],
    )
    run_stream(windowed_sales, out_dir, pace, sink.upsert)
    return sink.read()


def _order_book_deltas(versions: DataFrame, sign: int) -> DataFrame:
    """Return count and value deltas for each live order: ``sign`` is 1 to add it to its group, -1 to retract it."""
    count = lit(sign).cast("bigint")
    value = to_amount(col("total_amount") * sign)
    return filter_live_orders(versions).select(
        *_ORDER_BOOK_KEYS, count.alias("order_count"), value.alias("order_value")
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    grouped = deltas.groupBy(*_ORDER_BOOK_KEYS)
    return grouped.agg(
        F.sum("order_count").alias("order_count"),
        total("order_value").alias("order_value"),
    )


def _aggregate_monthly_metrics(shop: Shop, lines: DataFrame) -> DataFrame:
    """Aggregate lines by month and category, prefiltering orders by key so a small batch never shuffles them all."""
    batch_shop = Shop.of(
        order_items=lines,
        orders=filter_by_keys(shop.orders, lines, "order_id"),
        products=shop.products,
    )
    orders = sales.completed_orders(
        batch_shop, month_label("order_date").alias("month"), where=is_dated()
    )
    return materialize(
        sales.with_product(
            batch_shop, sales.join_raw_order_lines(batch_shop, orders), "category"
        )
        .groupBy("month", "category")
        .agg(
            F.count("*").alias("line_count"),
            or_zero(F.sum("quantity")).alias("units"),
            total(line_revenue()).alias("revenue"),
        )
    )
