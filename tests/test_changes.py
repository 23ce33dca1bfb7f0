"""Tests for applying the change feed incrementally, out of order, on replay and after a failure."""

from datetime import date

import pytest

from tests.support.awkward_shop import edge_case_tables
from tests.support.faults import stop_at_publish
from tests.support.tables import (
    assert_same_rows,
    make_change,
    make_order,
    query,
    collect_rows,
)
from tillroll.catalog import plain_sql
from tillroll.plans.changes import (
    daily_revenue_refresh,
    order_status_history,
    orders_merge_changes,
)
from tillroll.sources.store import TableStore


@pytest.fixture
def feeds(land):
    """Split the edge-case change feed into three batches that overlap in time and share some rows."""
    tables = edge_case_tables()
    return [
        land(
            orders=tables["orders"],
            order_changes=tables["order_changes"][batch_index::3],
        )
        for batch_index in range(3)
    ]


def test_incremental_merge_matches_full_merge(spark, awkward_dir, feeds, out_dir):
    with stop_at_publish(2):
        orders_merge_changes(spark, feeds[2], out_dir)
    for feed in [*feeds[::-1], feeds[2]]:
        merged_df = orders_merge_changes(spark, feed, out_dir)
    assert_same_rows(
        collect_rows(merged_df), query(awkward_dir, plain_sql(orders_merge_changes))
    )


def test_incremental_refresh_matches_full_rebuild(spark, awkward_dir, feeds, out_dir):
    with stop_at_publish(2):
        daily_revenue_refresh(spark, feeds[0], out_dir)
    for feed in [*feeds, feeds[0]]:
        daily_revenue_df = daily_revenue_refresh(spark, feed, out_dir)
    rebuilt_rows = query(awkward_dir, plain_sql(daily_revenue_refresh))
    assert_same_rows(
        collect_rows(daily_revenue_df),
        [(*row[:3], 0, 0) for row in rebuilt_rows if row[1]],
    )


def test_late_arriving_stale_update_does_not_restore_deleted_order(
    spark, land, out_dir
):
    for change in (
        make_change("2025-12-02", {"order_id": 1}, "delete"),
        make_change("2025-12-01", make_order(1, 5)),
    ):
        assert (
            collect_rows(
                orders_merge_changes(
                    spark, land(orders=[make_order(1)], order_changes=[change]), out_dir
                )
            )
            == []
        )


def test_order_date_change_restates_both_days_and_skips_unaffected_partitions(
    spark, land, out_dir
):
    orders = [make_order(1, 5, date="2025-01-10"), make_order(2, 7, date="2025-02-10")]
    date_change = make_change("2025-12-01", make_order(2, 9, date="2025-03-10"))

    daily_revenue_df = daily_revenue_refresh(
        spark, land(orders=orders, order_changes=[date_change]), out_dir
    )

    january, february, march = (date(2025, month, 10) for month in (1, 2, 3))
    assert_same_rows(
        collect_rows(daily_revenue_df),
        [(january, 1, 5, 0, 0), (february, 0, 0, -1, -7), (march, 1, 9, 1, 9)],
    )
    assert "/v00000001-" in TableStore(spark, out_dir).folders("daily")["2025-01"]


def test_status_history_is_idempotent_on_replay(spark, land, out_dir):
    shipped_changes = [make_change("2025-12-01", make_order(1, status="shipped"))]
    for feed in (shipped_changes, shipped_changes * 2):
        history_df = order_status_history(
            spark, land(orders=[make_order(1)], order_changes=feed), out_dir
        )
        periods = collect_rows(history_df, "version", "status", "is_current")
        assert_same_rows(periods, [(1, "paid", False), (2, "shipped", True)])
