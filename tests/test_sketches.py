"""Check sketch-based estimates against exact results."""

import math
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import collect_set, xxhash64

from tests.support.tables import assert_same_rows, query, collect_rows
from tillroll.plans import sketches
from tillroll.plans.sketches.audiences import estimate_buyers_by_period
from tillroll.plans.synthetic.generator import ShopGenerator, ShopSize

PURCHASES = """
    SELECT DISTINCT customer_id, product_id, category, strftime(order_date, '%Y-%m')
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE status IN ('paid', 'shipped') AND customer_id IS NOT NULL
"""


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def buyers_by_group(input_dir, get_group_keys):
    buyers = defaultdict(set)
    for customer, *purchase in query(input_dir, PURCHASES):
        for group in get_group_keys(*purchase):
            buyers[group].add(customer)
    return buyers


def assert_overlaps(rows, buyers):
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(buyers), 2))
    for first, second, approx_union, approx_overlap in rows:
        union_size = len(buyers[first] | buyers[second])
        assert (approx_union, approx_overlap) == pytest.approx(
            (union_size, len(buyers[first] & buyers[second])),
            abs=max(2, 0.03 * union_size),
        )


def test_distinct_buyers_are_within_tolerance_and_reproducible_from_stored_sketches(
    spark, folder, out_dir
):
    def get_period_keys(_, category, month):
        return (
            []
            if None in (category, month)
            else [(category, period) for period in (month, month[:4], "all")]
        )

    rows = collect_rows(sketches.approx_distinct_buyers(spark, folder, out_dir))
    exact_counts = {
        group: len(buyers)
        for group, buyers in buyers_by_group(folder, get_period_keys).items()
    }
    assert {row[:2]: row[2] for row in rows} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )
    assert_same_rows(
        collect_rows(
            estimate_buyers_by_period(spark.read.parquet(f"{out_dir}/buyer_sketches"))
        ),
        rows,
    )


def test_category_overlap(spark, folder):
    buyers = buyers_by_group(
        folder, lambda _, category, __: [] if category is None else [category]
    )
    assert_overlaps(
        collect_rows(sketches.approx_category_overlap(spark, folder)), buyers
    )


def test_estimates_are_within_tolerance_when_buyers_exceed_sketch_capacity(spark):
    shop = ShopGenerator(
        spark, ShopSize(customers=150_000, products=40, orders=400_000, reviews=0)
    ).shop()
    purchases_df = shop.order_items.join(
        shop.orders.filter("status IN ('paid', 'shipped')"), "order_id"
    )
    category_buyers_df = (
        purchases_df.join(shop.products, "product_id")
        .groupBy("category")
        .agg(collect_set(xxhash64("customer_id")))
    )
    buyers = {
        category: set(customers) for category, customers in category_buyers_df.collect()
    }

    assert_overlaps(collect_rows(sketches.approx_category_overlap(spark, shop)), buyers)
    all_time_df = (
        sketches.approx_distinct_buyers(spark, shop)
        .filter("period = 'all'")
        .drop("period")
    )
    assert dict(all_time_df.collect()) == pytest.approx(
        {key: len(group) for key, group in buyers.items()}, rel=0.05
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    totals_by_period = dict(
        query(
            folder,
            """SELECT period, list(total_amount ORDER BY total_amount)
               FROM (SELECT DISTINCT *, unnest([strftime(order_date, '%Y-%m'), 'all']) AS period FROM shop_orders)
               WHERE status IN ('paid', 'shipped') AND order_date IS NOT NULL AND total_amount IS NOT NULL
               GROUP BY ALL""",
        )
    )
    rows = collect_rows(sketches.approx_order_value_quantiles(spark, folder))
    assert_same_rows(
        [row[:2] for row in rows],
        [(period, len(totals)) for period, totals in totals_by_period.items()],
    )
    for period, n, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * n))
            max_rank = min(n, math.ceil((quantile + 0.005) * n))
            assert (
                totals_by_period[period][min_rank - 1]
                <= estimate
                <= totals_by_period[period][max_rank - 1]
            )


def test_similar_products_have_exact_scores_and_high_recall(spark, folder):
    buyers = {
        key: group
        for key, group in buyers_by_group(folder, lambda product, *_: [product]).items()
        if len(group) >= 10
    }
    overlaps = (
        (a, b, len(buyers[a] & buyers[b])) for a, b in combinations(sorted(buyers), 2)
    )
    jaccard_scores = {
        (a, b, overlap): overlap / (len(buyers[a]) + len(buyers[b]) - overlap)
        for a, b, overlap in overlaps
    }
    expected = {pair: score for pair, score in jaccard_scores.items() if score >= 0.25}

    rows = collect_rows(sketches.approx_similar_products(spark, folder))
    assert len(set(rows)) == len(rows) >= int(0.9 * len(expected))
    assert [row[3] for row in rows] == pytest.approx(
        [expected[row[:3]] for row in rows]
    )
