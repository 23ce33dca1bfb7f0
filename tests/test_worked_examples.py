"""Edge-case tests for each job's rules, using small datasets with hand-calculated results."""

from datetime import date
from decimal import Decimal

from pyspark.sql.types import StructType

from tests.support.tables import (
    assert_same_rows,
    make_change,
    line,
    make_order,
    review,
    collect_rows,
)
from tillroll.plans import baskets, changes, customers, products, quality, revenue

MONEY = "decimal(18,2)"


def assert_result(result, schema: str, rows: list[tuple]) -> None:
    assert result.schema.simpleString() == StructType.fromDDL(schema).simpleString()
    assert_same_rows(collect_rows(result), rows)


def make_products(*categories: str | None) -> list[dict]:
    return [
        {"product_id": product_id, "category": category}
        for product_id, category in enumerate(categories, 1)
    ]


def test_equal_values_get_equal_rfm_scores(spark, land):
    orders = [
        make_order(1, 10, date="2025-11-14 23:59:59", customer="a"),
        *[make_order(2, 10, date="2025-11-14", customer="b")] * 2,
        make_order(3, 5, date="2025-11-05", customer="c"),
        make_order(4, None, date="2025-01-01", customer="c"),
        make_order(5, 50, date="2025-10-16", customer="d"),
        make_order(6, None, date="2025-10-16", customer="e"),
        make_order(7, 99, date="2025-11-15", customer="e"),
        make_order(8, 99, "pending", customer="f"),
        make_order(9, 99, customer="unknown"),
    ]
    assert_result(
        customers.customer_rfm_scores(
            spark,
            land(customers=[{"customer_id": key} for key in "abcdef"], orders=orders),
        ),
        f"customer_id string, recency_days int, frequency long, monetary {MONEY}, "
        "r_score int, f_score int, m_score int",
        [
            ("a", 1, 1, 10, 4, 1, 3),
            ("b", 1, 1, 10, 4, 1, 3),
            ("c", 10, 2, 5, 3, 5, 2),
            ("d", 30, 1, 50, 1, 1, 5),
            ("e", 30, 1, 0, 1, 1, 1),
        ],
    )


def test_shared_email_links_ten_accounts_but_not_eleven(spark, land):
    accounts = [
        *(
            {
                "customer_id": f"t{n}",
                "email": " TEN@example.org" if n % 2 else "ten@example.org",
            }
            for n in range(10)
        ),
        *({"customer_id": f"e{n}", "email": "eleven@example.org"} for n in range(11)),
        {
            "customer_id": "x",
            "email": "x@example.org",
            "name": "Émile",
            "country": "FR",
        },
        {
            "customer_id": "y",
            "email": "y@example.org",
            "name": "émile ",
            "country": "fr",
        },
        {"customer_id": "Z", "email": "y@example.org"},
        *({"customer_id": key, "email": "", "name": "Émile"} for key in "pq"),
    ]
    orders = [
        make_order(1, 3, customer="t9"),
        *[make_order(2, 4, customer="t1")] * 2,
        make_order(3, 8, "returned", customer="x"),
    ]
    assert_result(
        customers.customer_identity_clusters(
            spark, land(customers=accounts, orders=orders)
        ),
        f"customer_id string, person_id string, account_count long, person_spend {MONEY}",
        [
            *((f"t{n}", "t0", 10, 7) for n in range(10)),
            *((key, key, 1, 0) for key in ["p", "q", *(f"e{n}" for n in range(11))]),
            *((key, "Z", 3, 0) for key in "xyZ"),
        ],
    )


def test_orders_with_equal_timestamps_do_not_form_a_sequence(spark, land):
    purchases = [
        ("a", "01", 1),
        ("a", "01", 2),
        ("a", "02", 1),
        ("b", "01", 2),
        ("b", "02", 1),
        ("b", "03", 1),
    ]
    source_dir = land(
        products=make_products("books", "toys"),
        orders=[
            make_order(n, date=f"2025-10-{day}", customer=customer)
            for n, (customer, day, _) in enumerate(purchases)
        ],
        order_items=[line(n, product) for n, (_, _, product) in enumerate(purchases)],
    )
    assert_result(
        customers.category_purchase_sequences(spark, source_dir),
        "first_category string, second_category string, third_category string, customer_count long",
        [
            ("books", "books", None, 2),
            ("toys", "books", None, 2),
            ("toys", "books", "books", 1),
        ],
    )


def test_rolling_windows_drop_buyers_after_7_and_30_days(spark, land):
    purchases = [
        ("a", "01 23:59:59"),
        ("b", "07"),
        ("c", "08"),
        ("c", "08 12:00"),
        ("b", "30"),
        ("d", "31"),
        (None, "15"),
    ]
    source_dir = land(
        orders=[
            make_order(n, date=f"2025-03-{day}", customer=key)
            for n, (key, day) in enumerate(purchases)
        ]
    )
    expected = {1: (1, 1, 1), 7: (1, 2, 2), 8: (1, 2, 3), 30: (1, 1, 3), 31: (1, 2, 3)}
    assert_result(
        customers.rolling_active_customers(spark, source_dir),
        "order_day date, buyers_1d long, buyers_7d long, buyers_30d long",
        [(date(2025, 3, day), *buyer_counts) for day, buyer_counts in expected.items()],
    )


def test_growth_accounting_handles_year_boundary_and_empty_month(spark, land):
    buyers_by_month = {"2024-12": "ab", "2025-01": "ac", "2025-03": "ad"}
    purchases = [
        (key, month) for month, keys in buyers_by_month.items() for key in keys
    ]
    source_dir = land(
        orders=[
            make_order(n, date=f"{month}-31", customer=key)
            for n, (key, month) in enumerate(purchases)
        ]
        * 2
    )
    segments = ("active", "new", "retained", "reactivated", "lapsed")
    assert_result(
        customers.customer_growth_accounting(spark, source_dir),
        ", ".join(
            ["month string", *(f"{segment}_customers long" for segment in segments)]
        ),
        [
            ("2024-12", 2, 2, 0, 0, 0),
            ("2025-01", 2, 1, 1, 0, 1),
            ("2025-02", 0, 0, 0, 0, 2),
            ("2025-03", 2, 1, 0, 1, 0),
        ],
    )


def test_cube_distinguishes_null_values_from_subtotals(spark, land):
    source_dir = land(
        products=make_products("toys", None),
        orders=[make_order(1, date=None)],
        order_items=[line(1, 1, 2, 5), *[line(1, 2, 3, None)] * 2, line(1, 99)],
    )
    categories = [(None, "toys", None, 10, 2, 1), (None, None, None, 0, 3, 1)]
    by_category = [
        (grouping_id, *row) for grouping_id in (0, 1, 4, 5) for row in categories
    ]
    assert_result(
        revenue.revenue_cube(spark, source_dir),
        f"rolled_up int, month string, category string, shipping_country string, revenue {MONEY}, units long, "
        "order_count long",
        [
            *by_category,
            *(
                (grouping_id, None, None, None, 10, 5, 1)
                for grouping_id in (2, 3, 6, 7)
            ),
        ],
    )


def test_product_is_class_b_when_preceding_revenue_share_is_exactly_80_percent(
    spark, land
):
    prices = [40, 40, "14.99", "2.50", "2.50", "0.01", 0]
    lines = [line(1, product, 1, price) for product, price in enumerate(prices, 1)]
    expected = zip(prices, ["40", "80", "94.99", "97.49", "99.99", "100"], "AABBCC")
    assert_result(
        products.product_abc_classes(
            spark,
            land(
                products=make_products(*"x" * 7),
                orders=[make_order(1)],
                order_items=lines,
            ),
        ),
        f"product_id long, revenue {MONEY}, sales_rank long, cumulative_revenue {MONEY}, abc_class string",
        [
            (rank, Decimal(price), rank, Decimal(total), abc_class)
            for rank, (price, total, abc_class) in enumerate(expected, 1)
        ],
    )


def test_previous_rank_can_exceed_five_and_requires_prior_month_sales(spark, land):
    source_dir = land(
        products=make_products(*[None] * 7),
        orders=[
            make_order(1, date="2024-12-31"),
            make_order(2, date="2025-01-01"),
            make_order(3, date="2025-03-01"),
        ],
        order_items=[
            *(line(1, product) for product in range(1, 7)),
            line(2, 6, 2),
            line(2, 7),
            line(3, 6),
        ],
    )
    assert_result(
        products.top_products_per_category(spark, source_dir),
        f"month string, category string, sales_rank int, product_id long, revenue {MONEY}, previous_rank int",
        [
            *(("2024-12", None, rank, rank, 10, None) for rank in range(1, 6)),
            ("2025-01", None, 1, 6, 20, 6),
            ("2025-01", None, 2, 7, 10, None),
            ("2025-03", None, 1, 6, 10, None),
        ],
    )


def test_transitions_skip_repeated_and_null_statuses(spark, land):
    events = [
        (1, "00", "pending"),
        (1, "05", "pending"),
        (1, "07", None),
        (1, "10.999999", "paid"),
        (1, "10.999999", "pending"),
        (1, "50", "paid"),
        (2, "00", "pending"),
        (2, "20", "paid"),
    ]
    feed = [
        make_change(f"2025-12-01 00:00:{second}", make_order(key, status=status))
        for key, second, status in events
    ]
    feed.append(
        make_change("2025-12-01 00:01:20", make_order(2, status=None), "delete")
    )
    assert_result(
        changes.order_status_transitions(spark, land(order_changes=feed * 2)),
        "from_status string, to_status string, moves long, order_count long, median_seconds long, p90_seconds long",
        [
            ("pending", "paid", 3, 2, 20, 39),
            ("paid", "pending", 1, 1, 0, 0),
            ("paid", "deleted", 1, 1, 60, 60),
        ],
    )


def test_cross_sell_rules_exclude_lift_of_exactly_one(spark, land):
    # Product 1 is in all six baskets, so its lift with any other product is 1.
    basket_items = [
        [1, 2, 3],
        [1, 2, 3, 3],
        [1, 2, 3],
        [1, 2],
        [1, 4, 5],
        [1, 4, 5],
        [99],
    ]
    source_dir = land(
        products=make_products(*"x" * 5),
        orders=[make_order(n) for n in range(8)],
        order_items=[
            line(n, product)
            for n, basket in enumerate(basket_items)
            for product in basket
        ],
    )
    assert_result(
        baskets.cross_sell_rules(spark, source_dir),
        "product_id long, rule_rank int, other_product_id long, together long, confidence double, lift double",
        [(2, 1, 3, 3, 0.75, 1.5), (3, 1, 2, 3, 1.0, 1.5)],
    )


def test_integrity_report_counts_duplicates_except_in_totals(spark, land):
    source_dir = land(
        customers=[{"customer_id": "ann"}],
        products=make_products("x"),
        orders=[
            make_order(1, "20.01"),
            *[make_order(2, "10.02", customer="Ann")] * 2,
            make_order(3, 1, customer=None),
            make_order(4),
        ],
        order_items=[
            *[line(1, 1)] * 2,
            line(1, 1),
            line(2, 1),
            line(2, 1, None),
            line(None, None),
            line(9, 1),
        ],
        reviews=[review(1, 5), review(None, 5)],
    )
    assert_result(
        quality.dq_integrity_report(spark, source_dir),
        "check_name string, subject string, value long",
        [
            *(
                ("row_count", *row)
                for row in dict(
                    customers=1, products=1, orders=5, order_items=7, reviews=2
                ).items()
            ),
            *(
                ("null_keys", table, 1)
                for table in ("orders", "order_items", "reviews")
            ),
            ("orphans", "orders.customer_id", 3),
            ("orphans", "order_items.order_id", 2),
            ("orphans", "order_items.product_id", 1),
            ("orphans", "reviews.product_id", 1),
            ("wrong_totals", "orders", 2),
        ],
    )
