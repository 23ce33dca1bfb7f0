from decimal import Decimal

import pytest

from tests.support.faults import stop_at_publish
from tests.support.tables import assert_same_rows, line, make_order, collect_rows
from tillroll.functions.dates import month_partition
from tillroll.plans import quality
from tillroll.plans.quality.totals import RepairResult, repair_stored_totals
from tillroll.plans.reports import order_total_mismatches
from tillroll.sources.shop import Shop
from tillroll.sources.store import TableStore

REPAIRED = [
    (1, Decimal("100.01"), False),
    (2, 100, True),
    (3, 0, True),
    (4, None, False),
]


@pytest.fixture
def folder(land):
    """Write orders covering four cases: one cent off, two cents off, no order lines, and a null total."""
    orders = [
        make_order(1, "100.01", date="2025-01-01"),
        make_order(2, "100.02"),
        make_order(3, 50, date=None),
        make_order(4, None),
    ]
    return land(
        orders=orders * 2,
        order_items=[line(order_id, 1, 4, 25) for order_id in (1, 2, 4)] * 2,
    )


def test_checks_handle_orders_without_lines_differently(spark, folder):
    assert collect_rows(order_total_mismatches(spark, folder), "order_id") == [(2,)]
    assert_same_rows(
        collect_rows(quality.dq_order_totals(spark, folder), "order_id"), [(2,), (3,)]
    )
    derived = collect_rows(quality.derive_order_totals(spark, folder))
    assert_same_rows(derived, [(1, 1, 100), (2, 1, 100), (3, 0, 50), (4, 1, 100)])


def test_repair_rewrites_only_affected_partitions_and_is_idempotent(
    spark, folder, out_dir, caplog
):
    caplog.set_level("INFO", "tillroll")
    repaired = quality.repair_order_totals(spark, folder, out_dir)

    assert_same_rows(
        collect_rows(repaired, "order_id", "total_amount", "was_fixed"), REPAIRED
    )
    assert "2 found wrong, 2 fixed" in caplog.text
    store = TableStore(spark, out_dir, month_partition("order_date"))
    assert [
        month
        for month, path in store.folders("orders").items()
        if "/v00000001-" in path
    ] == ["2025-01"]
    assert repair_stored_totals(
        store, Shop.landed(spark, folder).order_items
    ) == RepairResult(found=0, fixed=0)


def test_interrupted_repair_preserves_all_orders(spark, folder, out_dir):
    with stop_at_publish(2):
        quality.repair_order_totals(spark, folder, out_dir)
    assert TableStore(spark, out_dir).read("orders").count() == 4

    repaired = quality.repair_order_totals(spark, folder, out_dir)
    assert_same_rows(
        collect_rows(repaired, "order_id", "total_amount", "was_fixed"), REPAIRED
    )
