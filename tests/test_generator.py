import math
import uuid
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support.tables import assert_same_rows, collect_rows
from tillroll.model import CORE_TABLES
from tillroll.plans.ingest.load import load_exports, open_loaded_shop
from tillroll.plans.synthetic import generate_shop_dataset, vocabulary
from tillroll.plans.synthetic.dataset import write_dataset
from tillroll.plans.synthetic.generator import ShopGenerator, ShopSize


@pytest.fixture(scope="module")
def tables(spark):
    shop = ShopGenerator(spark, ShopSize.for_customers(5001)).shop()
    return {
        table.name: shop.table(table.name).toArrow().to_pydict()
        for table in CORE_TABLES
    }


def assert_shares(values, weights):
    """Assert that each value's relative frequency is within five standard errors of its normalised weight."""
    counts = Counter(values)
    weights = Counter(weights)
    assert set(counts) == set(weights)
    for value, weight in weights.items():
        share = weight / weights.total()
        assert abs(counts[value] / counts.total() - share) < 5 * math.sqrt(
            share * (1 - share) / counts.total()
        )


def test_row_counts_and_keys(tables):
    assert {uuid.UUID(key).version for key in tables["customers"]["customer_id"]} == {4}
    assert len(set(tables["customers"]["customer_id"])) == 5001
    assert len(set(tables["products"]["sku"])) == 2001
    assert tables["products"]["product_id"] == list(range(1, 2002))
    assert tables["orders"]["order_id"] == list(range(1, 15_004))
    assert tables["reviews"]["review_id"] == list(range(1, 8003))


def test_value_distributions_match_sampling_weights(tables):
    assert_shares(tables["customers"]["is_premium"], {True: 1, False: 3})
    assert_shares(tables["customers"]["country"], vocabulary.COUNTRIES)
    assert_shares(
        tables["products"]["category"], list(vocabulary.NAME_PREFIXES_BY_CATEGORY)
    )
    assert_shares(
        tables["orders"]["status"],
        {"pending": 5, "paid": 60, "shipped": 25, "cancelled": 5, "returned": 5},
    )
    assert_shares(Counter(tables["order_items"]["order_id"]).values(), range(1, 7))
    assert_shares(tables["order_items"]["quantity"], range(1, 6))
    assert_shares(
        [(key - 1) // 87 for key in tables["order_items"]["product_id"]], range(23)
    )
    assert_shares(tables["reviews"]["rating"], {5: 40, 4: 30, 3: 15, 2: 10, 1: 5})
    assert_shares(
        [len(text.split()) for text in tables["reviews"]["review_text"]], range(5, 21)
    )


def test_values_are_within_expected_ranges(tables):
    for price, cost in zip(tables["products"]["price"], tables["products"]["cost"]):
        assert (
            Decimal("9.99") <= price <= Decimal("999.99")
            and 3 * price <= 10 * cost <= 7 * price
        )
    max_age_days = {
        ("customers", "signup_date"): 1095,
        ("orders", "order_date"): 730,
        ("reviews", "created_at"): 600,
    }
    for (table, column), limit in (
        max_age_days | {("products", "created_at"): 730}
    ).items():
        ages = [
            (datetime(2025, 11, 15) - timestamp).days
            for timestamp in tables[table][column]
        ]
        assert 0 <= min(ages) <= 5 and limit - 5 <= max(ages) <= limit


def test_reviews_sample_from_subset_of_customers_and_products(spark):
    reviews_df = ShopGenerator(
        spark, ShopSize(customers=50, products=20, orders=0, reviews=2000)
    ).reviews()
    assert collect_rows(
        reviews_df.selectExpr(
            "count(DISTINCT customer_id)", "count(DISTINCT product_id)"
        )
    ) == [(40, 15)]


def test_output_depends_on_seed_not_partitioning(spark):
    def generate_rows(num_partitions, seed):
        session = spark.newSession()
        session.conf.set("spark.sql.leafNodeDefaultParallelism", num_partitions)
        shop = ShopGenerator(session, ShopSize.for_customers(40), seed).shop()
        return [collect_rows(shop.table(table.name)) for table in CORE_TABLES]

    assert (
        generate_rows(1, seed=42)
        == generate_rows(7, seed=42)
        != generate_rows(7, seed=43)
    )


def test_dataset_round_trips_through_csv(spark, tmp_path, out_dir, caplog):
    summary_df = write_dataset(spark, str(tmp_path / "csv"), customers=200)
    report_df = load_exports(spark, str(tmp_path / "csv"), out_dir)

    expected_counts = {
        "row_count": 5,
        "null_keys": 3,
        "wrong_totals": 1,
        "top_category": 3,
    }
    assert Counter(row.check_name for row in summary_df.collect()) == expected_counts
    assert "WARNING" not in caplog.text
    assert set(collect_rows(report_df, "loadable", "wrong_totals")) == {(True, 0)}
    generated = ShopGenerator(spark, ShopSize.for_customers(200)).shop()
    loaded = open_loaded_shop(spark, out_dir, "default")
    for table in CORE_TABLES:
        assert_same_rows(
            collect_rows(loaded.typed(table.name)),
            collect_rows(generated.typed(table.name)),
        )


@pytest.mark.parametrize("customers", [0, 1, 9, 120])
def test_dataset_scales_with_source_and_order_totals_reconcile(spark, land, customers):
    source = land(customers=[{"customer_id": str(i)} for i in range(customers)])
    lines = generate_shop_dataset(spark, source).collect()

    order_totals = Counter()
    for row in lines:
        order_totals[row.order_id] += row.quantity * row.unit_price
    assert sorted(order_totals) == list(range(1, 3 * customers + 1))
    assert len({(row.order_id, row.product_id) for row in lines}) == len(lines)
    assert len({row.order_item_id for row in lines}) == len(lines)
    for row in lines:
        assert (row.total_amount, row.unit_price, row.shipping_country) == (
            order_totals[row.order_id],
            row.price,
            row.country,
        )
