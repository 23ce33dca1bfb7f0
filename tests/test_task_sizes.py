"""Task count, not task size, must scale with table size, even if the session sets few shuffle partitions."""

from collections import Counter
from functools import cache
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.plans import final_plan, planned_shuffles
from tests.support.tables import (
    add_file,
    assert_same_rows,
    line,
    make_order,
    query,
    collect_rows,
)
from tillroll.catalog import jobs, plain_sql
from tillroll.operators.pairs import PairCounter
from tillroll.plans import sales
from tillroll.session import (
    ROWS_PER_PARTITION,
    tune_partitions_for,
    shuffle_partitions,
    tasks_for_rows,
)
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop, landed_path

PARTITIONS_FOR_LINES = 6

JOBS_ON_DELIVERED_LINES = [
    "top_products_per_category",
    "category_price_elasticity",
    "category_revenue_bridge",
    "product_abc_classes",
    "product_scorecard",
    "line_price_audit",
    "category_demand_forecast",
    "category_yoy_growth",
    "product_excess_returns",
    "product_return_rate",
    "category_margin_monthly",
    "approx_frequent_pairs",
    "copurchase_components",
    "frequent_itemsets",
    "daily_revenue_trend",
]

JOBS_ON_ALL_LINES = ["sql_report_batch", *JOBS_ON_DELIVERED_LINES]

# Columns that distinguish the shuffle for each job's product join from its other shuffles.
JOINED_BY_PRODUCT = {
    "category_price_elasticity": {"xy", "xx"},
    "category_revenue_bridge": {"previous_units", "current_units"},
    "product_abc_classes": {"revenue"},
    "product_scorecard": {"category", "cost"},
    "category_demand_forecast": {"day", "quantity"},
    "category_yoy_growth": {"current_year_revenue"},
    "product_excess_returns": {"total_orders", "returned_orders"},
    "product_return_rate": {"total_orders", "returned_orders"},
    "category_margin_monthly": {"quantity", "cost"},
    "daily_revenue_trend": {"sales_day", "unit_price"},
}


@pytest.fixture
def cramped(spark, awkward_dir, monkeypatch):
    """Return a session with two shuffle partitions, too few for the edge-case dataset's order lines."""
    total_bytes = sum(
        path.stat().st_size
        for path in Path(landed_path(awkward_dir, "order_items")).iterdir()
    )
    monkeypatch.setattr(
        "tillroll.session.BYTES_PER_PARTITION", total_bytes // PARTITIONS_FOR_LINES
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("name", JOBS_ON_ALL_LINES)
def test_shuffle_partitions_scale_with_order_items_size(cramped, awkward_dir, name):
    shuffles = planned_shuffles(jobs()[name], cramped, awkward_dir)
    assert (
        min(shuffle.partitions for shuffle in shuffles if "order_id" in shuffle.columns)
        >= PARTITIONS_FOR_LINES
    )


@pytest.mark.parametrize("name", JOBS_ON_DELIVERED_LINES)
def test_order_line_join_uses_fixed_partitions_and_preserves_results(
    spark, cramped, awkward_dir, name
):
    job = cache(jobs()[name])
    fixed = [
        shuffle
        for shuffle in planned_shuffles(job, cramped, awkward_dir)
        if shuffle.is_fixed
    ]
    assert any(
        "order_id" in shuffle.columns and shuffle.partitions >= PARTITIONS_FOR_LINES
        for shuffle in fixed
    )
    assert_same_rows(
        collect_rows(job(cramped, awkward_dir)),
        collect_rows(job(spark.newSession(), awkward_dir)),
    )


@pytest.mark.parametrize(
    ("setting", "value"),
    [
        ("advisoryPartitionSizeInBytes", "1g"),
        ("coalescePartitions.enabled", "false"),
        ("enabled", "false"),
    ],
)
def test_order_line_join_keeps_min_partitions_regardless_of_aqe_settings(
    cramped, awkward_dir, setting, value
):
    cramped.conf.set(f"spark.sql.adaptive.{setting}", value)
    shop = Shop.landed(cramped, awkward_dir)
    assert (
        sales.join_raw_order_lines(
            shop, sales.completed_orders(shop)
        ).rdd.getNumPartitions()
        >= PARTITIONS_FOR_LINES
    )


def test_skewed_order_is_split_across_fixed_partitions(cramped, tmp_path, monkeypatch):
    path = tmp_path / "lines"
    cramped.range(9000).selectExpr(
        "id AS order_item_id", "if(id % 3 = 0, 0, id) AS order_id"
    ).write.parquet(str(path))
    total_bytes = sum(part.stat().st_size for part in path.glob("*.parquet"))
    monkeypatch.setattr("tillroll.session.BYTES_PER_PARTITION", total_bytes // 20)
    cramped.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = cramped.read.parquet(str(path)).selectExpr(
        "*", "1 AS product_id", "1 AS quantity", "1.00 AS unit_price"
    )

    joined = sales.join_raw_order_lines(
        Shop.of(order_items=lines), cramped.range(9000).toDF("order_id")
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 1500


def test_order_line_join_builds_hash_table_on_orders_without_sorting(
    cramped, awkward_dir
):
    shop = Shop.landed(cramped, awkward_dir)
    plan = final_plan(sales.join_raw_order_lines(shop, sales.completed_orders(shop)))
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan and "Sort" not in plan


def test_orders_of_unknown_size_use_spillable_sort_merge_join(cramped, awkward_dir):
    orders = cramped.range(100).toDF("order_id")
    assert "SortMergeJoin" in final_plan(
        sales.join_raw_order_lines(Shop.landed(cramped, awkward_dir), orders)
    )


@pytest.mark.parametrize("name", JOINED_BY_PRODUCT)
def test_product_join_uses_fixed_partitions(cramped, awkward_dir, name):
    columns = {"product_id", *JOINED_BY_PRODUCT[name]}
    fixed = [
        shuffle
        for shuffle in planned_shuffles(jobs()[name], cramped, awkward_dir)
        if shuffle.is_fixed
    ]
    assert any(
        shuffle.columns >= columns and shuffle.partitions >= PARTITIONS_FOR_LINES
        for shuffle in fixed
    )


@pytest.mark.parametrize(("copies", "is_fixed"), [(3, True), (1000, False)])
def test_order_deduplication_uses_fixed_partitions_unless_skewed(
    cramped, land, copies, is_fixed
):
    orders = [make_order(n, date=f"2025-10-{1 + n % 10 * 3:02d}") for n in range(2000)]
    source_dir = land(
        orders=orders + orders[::7] + orders[:1] * copies,
        order_items=[line(n % 2000, 1, price=n) for n in range(4000)],
        products=[{"product_id": 1, "category": "toys"}],
    )
    job = jobs()["daily_revenue_trend"]
    fixed = [
        shuffle
        for shuffle in planned_shuffles(job, cramped, source_dir)
        if shuffle.is_fixed
    ]
    assert (
        any(
            shuffle.columns == {"order_id", "sales_day"} and shuffle.partitions > 2
            for shuffle in fixed
        )
        == is_fixed
    )
    assert_same_rows(
        collect_rows(job(cramped, source_dir)), query(source_dir, plain_sql(job))
    )


def test_completed_orders_does_not_require_order_items(cramped, tmp_path):
    add_file(
        tmp_path,
        "orders",
        [make_order(1), make_order(1), make_order(2, status="pending")],
    )
    landed = Shop.landed(cramped, str(tmp_path))
    for shop in (landed, Shop.of(orders=landed.orders)):
        assert collect_rows(sales.completed_orders(shop)) == [(1,)]


def test_price_join_uses_fixed_partitions(cramped, awkward_dir):
    shuffles = planned_shuffles(jobs()["line_price_audit"], cramped, awkward_dir)
    join_shuffles = [
        shuffle
        for shuffle in shuffles
        if shuffle.columns >= {"product_id", "order_date"}
    ]
    assert any(
        shuffle.is_fixed and shuffle.partitions >= PARTITIONS_FOR_LINES
        for shuffle in join_shuffles
    )


@pytest.mark.parametrize(("width", "tasks"), [(5, 6), (25, 26)])
def test_pair_generation_partitions_scale_with_basket_size(
    cramped, monkeypatch, width, tasks
):
    monkeypatch.setattr("tillroll.session.ROWS_PER_PARTITION", 500)
    basket_items = cramped.range(1000).selectExpr(
        f"id div {width} AS basket", "id % 50 AS item"
    )
    shuffles = planned_shuffles(
        lambda _: PairCounter(basket_items, 2).frequent_pairs(), cramped
    )
    assert [
        shuffle.partitions
        for shuffle in shuffles
        if shuffle.is_fixed and "basket" in shuffle.columns
    ] == [tasks]


@pytest.mark.parametrize(
    "name", ["approx_frequent_pairs", "copurchase_components", "frequent_itemsets"]
)
def test_pair_generation_uses_fixed_partitions_and_preserves_results(
    spark, cramped, sample_dir, monkeypatch, name
):
    job = cache(jobs()[name])
    monkeypatch.setattr("tillroll.session.BYTES_PER_PARTITION", 2**30)
    expected = collect_rows(job(spark.newSession(), sample_dir))
    monkeypatch.setattr("tillroll.session.ROWS_PER_PARTITION", 5000)
    monkeypatch.setattr("tillroll.operators.pairs.FEW_PAIRS", 5000)
    fixed = [
        shuffle
        for shuffle in planned_shuffles(job, cramped, sample_dir)
        if shuffle.is_fixed
    ]
    assert any(
        "basket" in shuffle.columns and shuffle.partitions > 2 for shuffle in fixed
    )
    assert_same_rows(collect_rows(job(cramped, sample_dir)), expected)


@pytest.mark.parametrize("best_sellers", [(), (-2, -1)])
def test_pair_counting_is_exact_and_uses_fixed_partitions(
    cramped, monkeypatch, best_sellers
):
    monkeypatch.setattr("tillroll.session.ROWS_PER_PARTITION", 100)
    monkeypatch.setattr("tillroll.operators.pairs.FEW_PAIRS", 100)
    baskets = [(*best_sellers, n % 17, 20 + n % 17, 40 + n % 19) for n in range(200)]
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    pairs = PairCounter(
        cramped.createDataFrame(rows, "basket bigint, item bigint"), 10
    ).frequent_pairs()

    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    assert sorted(pairs.collect()) == sorted(
        (*pair, count) for pair, count in counts.items() if count >= 10
    )
    fixed = [
        shuffle
        for shuffle in planned_shuffles(lambda _: pairs.select("*"), cramped)
        if shuffle.is_fixed
    ]
    assert any(
        shuffle.columns >= {"item1", "item2"} and shuffle.partitions >= 12
        for shuffle in fixed
    )


def test_itemset_expansion_is_exact_and_uses_fixed_partitions(
    cramped, land, monkeypatch
):
    monkeypatch.setattr("tillroll.session.BYTES_PER_PARTITION", 500)
    monkeypatch.setattr("tillroll.session.ROWS_PER_PARTITION", 200)
    baskets = [
        (1, 10 + n % 17, 30 + n % 17, 50 + n % 19, 99, 100 + n) for n in range(200)
    ]
    source_dir = land(
        order_items=[
            line(n, item) for n, items in enumerate(baskets) for item in items
        ],
        orders=[make_order(n) for n in range(200)],
        products=[{"product_id": n} for n in range(300)],
    )
    job = cache(jobs()["frequent_itemsets"])

    fixed_column_sets = [
        shuffle.columns
        for shuffle in planned_shuffles(job, cramped, source_dir)
        if shuffle.is_fixed
    ]
    for columns in (
        {"item", "share"},
        {"basket", "item", "share"},
        {"basket", "item1", "item2", "share"},
    ):
        assert (
            columns in fixed_column_sets and columns | {"product1"} in fixed_column_sets
        )
    counts = Counter(
        itemset
        for items in baskets
        for size in (2, 3, 4)
        for itemset in combinations(items, size)
    )
    expected = [
        (list(itemset), len(itemset), count)
        for itemset, count in counts.items()
        if count >= 10
    ]
    assert sorted(job(cramped, source_dir).collect()) == sorted(expected)


@pytest.mark.parametrize(
    ("basket", "is_fixed"),
    [("id div 40", True), ("if(id < 2000, 0, id div 40)", False)],
)
def test_basket_size_aggregation_uses_fixed_partitions_unless_skewed(
    cramped, monkeypatch, basket, is_fixed
):
    monkeypatch.setattr("tillroll.session.BYTES_PER_PARTITION", 3000)
    basket_items = materialize(
        cramped.range(4000).selectExpr(f"{basket} AS basket", "id AS item")
    )
    shuffles = planned_shuffles(
        lambda _: PairCounter(basket_items, 1).frequent_pairs(), cramped
    )
    assert (
        any(shuffle.is_fixed and shuffle.columns == {"basket"} for shuffle in shuffles)
        == is_fixed
    )


def test_hot_pair_baskets_are_split_across_partitions_without_sorting(
    cramped, monkeypatch
):
    monkeypatch.setattr("tillroll.session.ROWS_PER_PARTITION", 900)
    items = "if(id % 2 = 0, array(-2, -1), array(-2, id % 1000))"
    counter = PairCounter(
        cramped.range(6000).selectExpr("id AS basket", f"explode({items}) AS item"), 1
    )
    pair_baskets = counter.baskets_of(materialize(counter.frequent_pairs()))

    partition_sizes = [
        row["count"]
        for row in pair_baskets.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000
    assert len(partition_sizes) == 20 and max(partition_sizes) < 750
    assert "Sort" not in final_plan(pair_baskets)


@pytest.mark.parametrize(
    ("partitions", "tasks"), [(0.4, None), (10, 40), (500, 1000), (1500, 1500)]
)
def test_task_count_scales_with_rows_despite_high_initial_partition_count(
    cramped, partitions, tasks
):
    cramped.conf.set(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1000"
    )
    assert tasks_for_rows(cramped, partitions * ROWS_PER_PARTITION) == tasks


def test_small_order_line_join_is_still_coalesced(cramped, awkward_dir):
    cramped.conf.set("spark.sql.shuffle.partitions", "100")
    shop = Shop.landed(cramped, awkward_dir)
    assert (
        sales.join_raw_order_lines(
            shop, sales.completed_orders(shop)
        ).rdd.getNumPartitions()
        == 1
    )


def test_tuning_never_reduces_partitions_or_overrides_user_partition_sizes(
    cramped, awkward_dir
):
    lines = cramped.read.parquet(landed_path(awkward_dir, "order_items"))
    cramped.conf.set("spark.sql.files.maxPartitionBytes", "99m")
    tune_partitions_for(lines)
    assert shuffle_partitions(cramped) >= PARTITIONS_FOR_LINES

    cramped.conf.set("spark.sql.shuffle.partitions", "50")
    tune_partitions_for(lines)
    assert shuffle_partitions(cramped) == 50
    assert cramped.conf.get("spark.sql.files.maxPartitionBytes") == "99m"
    assert cramped.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"


@pytest.mark.parametrize(("asked", "tasks"), [(2, 10), (30, 30)])
def test_scan_parallelism_scales_with_table_size_and_never_decreases(
    cramped, awkward_dir, monkeypatch, asked, tasks
):
    path = landed_path(awkward_dir, "order_items")
    total_bytes = sum(part.stat().st_size for part in Path(path).iterdir())
    monkeypatch.setattr("tillroll.session.BYTES_PER_PARTITION", total_bytes // 40)
    cramped.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    cramped.conf.set("spark.sql.files.openCostInBytes", "0")
    cramped.conf.set("spark.sql.leafNodeDefaultParallelism", asked)
    assert (
        tune_partitions_for(cramped.read.parquet(path)).rdd.getNumPartitions() >= tasks
    )


def test_table_of_unknown_size_adds_no_partitions(cramped):
    tune_partitions_for(
        cramped.createDataFrame(
            cramped.sparkContext.parallelize([(1,)]), "order_id bigint"
        )
    )
    assert shuffle_partitions(cramped) == 2
