"""Check the standard reports against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support.tables import line, make_order, review, collect_rows
from tillroll.plans import reports
from tillroll.plans.reports.standard import SHORTLIST_FACTOR

ANN = {"customer_id": "ann", "is_premium": "True", "signup_date": "2025-01-31"}
BOB = {"customer_id": "bob", "is_premium": "True", "signup_date": "2025-01-01"}
EVE = {"customer_id": "eve", "is_premium": "true", "signup_date": "2025-01-15"}
PRODUCTS = [
    {"product_id": key, "name": name, "category": name.lower()}
    for key, name in enumerate("ABCA", 1)
]


def test_spend_period_starts_at_midnight_and_has_no_upper_bound(spark, land):
    totals = {"2024-06-14 23:59:59": 1, "2024-06-15": 10, "2025-07-01": 100}
    orders = [
        make_order(total, total, date=order_date)
        for order_date, total in totals.items()
    ]
    top_customers_df = reports.top_customers_by_spend(
        spark, land(customers=[ANN], orders=orders * 2), as_of=date(2025, 6, 15)
    )
    assert collect_rows(top_customers_df, "total_spend", "order_count") == [(110, 2)]


def test_six_month_lookback_from_end_of_august_starts_in_early_march(spark, land):
    orders = [make_order(1, date="2025-03-02"), make_order(2, date="2025-03-03")]
    input_dir = land(
        products=PRODUCTS,
        orders=orders,
        order_items=[line(1, 1, price=5), line(2, 1, price=7)],
    )
    assert collect_rows(
        reports.monthly_category_revenue(spark, input_dir, as_of=date(2025, 8, 31))
    ) == [("2025-03", "a", 7)]


def test_product_pairs_are_keyed_by_id_and_counted_once_per_completed_order(
    spark, land
):
    orders = [make_order(1), make_order(2, status="cancelled"), make_order(3)]
    lines = [
        line(1, 1),
        line(1, 1),
        line(1, 2),
        line(2, 1),
        line(2, 2),
        line(3, 4),
        line(3, 2),
        line(3, 99),
    ]
    pairs_df = reports.product_pairs(
        spark, land(products=PRODUCTS, orders=orders, order_items=lines)
    )
    assert collect_rows(pairs_df) == [("A", "B", 1), ("B", "A", 1)]


def test_min_reviews_is_inclusive_and_zero_includes_unreviewed_products(spark, land):
    reviews = (
        [review(1, 5) for _ in range(9)]
        + [review(2, 4) for _ in range(10)]
        + [review(1, 6), review(1, None)]
    )
    input_dir = land(products=PRODUCTS[:3], reviews=reviews)
    columns = ("product_id", "review_count", "avg_rating")
    assert collect_rows(reports.top_rated_products(spark, input_dir), *columns) == [
        (2, 10, 4)
    ]
    all_products_df = reports.top_rated_products(spark, input_dir, min_reviews=0)
    assert collect_rows(all_products_df, *columns) == [
        (1, 9, 5),
        (2, 10, 4),
        (3, 0, None),
    ]


def test_cohort_includes_customers_without_orders(spark, land):
    orders = [
        make_order(1),
        make_order(2),
        make_order(3, customer="bob"),
        make_order(4, status="cancelled", customer="bob"),
    ]
    cohorts_df = reports.cohort_repeat_rate(
        spark, land(customers=[ANN, BOB, EVE], orders=orders * 2)
    )
    assert collect_rows(cohorts_df) == [("2025-01", 3, 1, Decimal("33.33"))]


def test_return_rate_counts_distinct_orders_of_any_status(spark, land):
    orders = [
        make_order(1, status="returned"),
        make_order(2, status="pending"),
        make_order(3),
    ]
    lines = [line(1, 1), line(1, 1), line(2, 1), line(3, 1), line(3, 2)]
    rates_df = reports.product_return_rate(
        spark, land(products=PRODUCTS, orders=orders, order_items=lines)
    )
    assert collect_rows(rates_df) == [(1, "A", "a", 3, 1, Decimal("33.33"))]


def test_aov_is_per_order_and_premium_flag_requires_exact_match(spark, land):
    orders = [
        make_order(1, 10),
        make_order(2, 20),
        make_order(3, 60, customer="bob"),
        make_order(4, None),
        make_order(5, None, customer="eve"),
    ]
    segments_df = reports.aov_by_segment(
        spark, land(customers=[ANN, BOB, EVE], orders=orders)
    )
    assert collect_rows(segments_df) == [
        ("Premium", 4, 2, 30, 90),
        ("Regular", 1, 1, None, None),
    ]


def test_yoy_growth_ranks_inactive_categories_last_and_excludes_new_ones(spark, land):
    orders = [make_order(1, date="2024-01-01"), make_order(2, date="2025-12-31 23:59")]
    lines = [line(1, 1, price=200), line(2, 1, price=250), line(1, 2), line(2, 3)]
    growth_df = reports.category_yoy_growth(
        spark, land(products=PRODUCTS, orders=orders, order_items=lines)
    )
    assert collect_rows(growth_df) == [("a", 250, 200, 25), ("b", None, 10, None)]


@pytest.mark.parametrize("empty_orders", [1, 2 * SHORTLIST_FACTOR])
def test_orders_without_lines_or_customer_are_filtered_before_limit(
    spark, land, empty_orders
):
    orders = [
        make_order(1, 30),
        make_order(3, 900, customer="nobody"),
        *(make_order(10 + n, 500) for n in range(empty_orders)),
    ]
    lines = [line(1, 1), line(1, 2), line(1, 1), line(3, 1)]
    input_dir = land(
        customers=[ANN], products=PRODUCTS, orders=orders, order_items=lines[::-1] * 2
    )
    top_orders_df = reports.top_orders_detail(spark, input_dir, k=1)
    assert collect_rows(
        top_orders_df, "order_id", "product_names", "product_count"
    ) == [(1, "A, B, A", 2)]
