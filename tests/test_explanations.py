"""Tests for the root-cause and anomaly analysis jobs, using hand-calculated expected values."""

from datetime import date, timedelta
from decimal import Decimal

from tests.support.tables import assert_same_rows, line, make_order, collect_rows
from tillroll.plans.products import product_excess_returns
from tillroll.plans.quality import dq_daily_volume, order_total_causes
from tillroll.plans.revenue import category_revenue_bridge

TOYS = [{"product_id": product, "category": "toys"} for product in (1, 2, 3)]


def test_classifies_order_total_mismatches_by_cause(spark, land):
    totals_by_cause = {
        "placeholder": 0,
        "wrong_sign": -17,
        "in_cents": 1700,
        "line_left_out": 10,
        "line_counted_twice": 24,
        "small_change": "17.05",
        "unexplained": 99,
    }
    orders = [
        make_order(order_id, total)
        for order_id, total in enumerate([*totals_by_cause.values(), "17.01"])
    ]
    lines = [
        line(order["order_id"], 1, price=price) for order in orders for price in (10, 7)
    ]
    causes_df = order_total_causes(
        spark, land(orders=[*orders, make_order(50, 5)], order_items=lines * 2)
    )
    assert_same_rows(
        collect_rows(causes_df, "order_id", "cause"),
        [*enumerate(totals_by_cause), (50, "no_priced_lines")],
    )


def test_daily_volume_flags_missing_and_duplicated_days(spark, land):
    as_of = date(2025, 3, 1)
    missing_day = date(2025, 2, 20)
    duplicated_day = date(2025, 2, 25)
    days = [as_of - timedelta(days=offset) for offset in range(1, 80)] + [
        duplicated_day
    ]
    orders = [
        make_order(day.toordinal() * 100 + n, date=str(day))
        for day in days
        if day != missing_day
        for n in range(30)
    ]
    anomalies_df = dq_daily_volume(
        spark, land(orders=orders), as_of=as_of, days=14
    ).filter("verdict != 'usual'")
    assert_same_rows(
        collect_rows(anomalies_df),
        [
            ("orders", missing_day, 0, 30, "low"),
            ("orders", duplicated_day, 60, 30, "high"),
        ],
    )


def test_revenue_bridge_reconciles_year_over_year_change(spark, land):
    orders = [
        make_order(1, date="2024-11-14"),
        make_order(2, date="2024-11-15"),
        make_order(3, date="2025-11-15"),
    ]
    prior_lines = [line(1, 1, 2, 3), line(1, 1, 1, 4), line(1, 2, 1, 50)]
    later_lines = [line(2, 1, 5, 4), line(2, 3, 2, 8), line(3, 3)]
    bridge_df = category_revenue_bridge(
        spark, land(products=TOYS, orders=orders, order_items=prior_lines + later_lines)
    )
    assert collect_rows(bridge_df) == [
        ("toys", 60, 16, -50, Decimal("6.67"), Decimal("3.33"), 36)
    ]


def test_excess_returns_z_score_accounts_for_sample_size(spark, land):
    outcomes = {
        1: ["returned"],
        2: ["returned", "paid"] * 20,
        3: ["returned"] * 5 + ["paid"] * 95,
    }
    sales = list(
        enumerate(
            (product, status)
            for product, statuses in outcomes.items()
            for status in statuses
        )
    )
    orders = [make_order(order_id, status=status) for order_id, (_, status) in sales]
    lines = [line(order_id, product) for order_id, (product, _) in sales]
    excess_df = product_excess_returns(
        spark, land(products=TOYS, orders=orders, order_items=lines)
    )
    assert collect_rows(
        excess_df.orderBy("z_score"), "product_id", "returned_orders"
    ) == [(1, 1), (2, 20)]
