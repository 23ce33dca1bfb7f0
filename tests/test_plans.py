"""Check the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from tests.support.plans import final_plan
from tillroll.operators.joins import lookup_join, filter_by_keys
from tillroll.operators.ranking import top_per_group
from tillroll.operators.running import running_sum, with_running_aggregates
from tillroll.operators.skew import deduplicate_for_keys
from tillroll.plans.quality import dq_integrity_report
from tillroll.plans.reports import monthly_category_revenue, top_orders_detail
from tillroll.plans.synthetic.generator import ShopGenerator, ShopSize
from tillroll.session import apply_defaults
from tillroll.sources.shop import Shop

ROWS = 200_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with size thresholds scaled down to the test data."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.maxMetadataStringLength": "1000",
    }.items():
        session.conf.set(key, value)
    return apply_defaults(session)


@pytest.fixture
def skewed(cluster):
    """Return a DataFrame in which half of the rows have key 0."""
    return cluster.range(ROWS, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


def largest_task_share(df) -> float:
    """Return the largest partition's row count as a fraction of ROWS.

    The checksum forces Spark to compute every column; a plain count would let it prune the work under test.
    """
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.sum(F.hash(*df.columns))
    )
    return max(partition.rows for partition in partition_stats_df.collect()) / ROWS


def test_lookup_join_splits_hot_key_unlike_plain_join(skewed):
    counts_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(counts_df, "key")) >= 0.5
    assert largest_task_share(lookup_join(skewed, counts_df, "key")) < 0.1


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_salts_hot_key_below_aqe_skew_byte_threshold(cluster, hot_key):
    facts_df = cluster.range(ROWS, numPartitions=32).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = cluster.range(ROWS).selectExpr("id AS key", "string(id) AS name")
    salted_df = lookup_join(facts_df, lookup_df, "key", "left", hot_in=facts_df)

    assert largest_task_share(lookup_join(facts_df, lookup_df, "key", "left")) >= 0.5
    assert largest_task_share(salted_df) < 0.1
    assert salted_df.filter("name <=> string(key)").count() == salted_df.count() == ROWS


def test_running_sum_distributes_hot_key_across_partitions(skewed):
    assert (
        largest_task_share(
            with_running_aggregates(
                skewed, ["key"], ["value"], earlier=running_sum(lit(1))
            )
        )
        < 0.03
    )
    assert (
        largest_task_share(
            with_running_aggregates(
                skewed, ["key"], ["value"], hot_in=skewed, n=running_sum(lit(1))
            )
        )
        < 0.03
    )


def test_deduplication_shares_shuffle_with_next_aggregate_unless_skewed(
    cluster, skewed
):
    uniform_df = cluster.range(ROWS, numPartitions=8).selectExpr(
        "id % 1000 AS key", "id % 3000 AS value"
    )
    counts_df = (
        deduplicate_for_keys(uniform_df, ["key"], hot_in=uniform_df)
        .groupBy("key")
        .count()
    )

    assert final_plan(counts_df).count("Exchange") == 1
    assert {row["count"] for row in counts_df.collect()} == {3}
    assert (
        largest_task_share(deduplicate_for_keys(skewed, ["key"], hot_in=skewed)) < 0.03
    )


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = final_plan(top_per_group(skewed.filter("key < 9"), ["key"], ["value"], 3))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


def test_revenue_report_pushes_down_filters_and_deduplicates_without_extra_shuffle(
    cluster, sample_dir
):
    plan = final_plan(monthly_category_revenue(cluster, sample_dir))
    assert "GreaterThanOrEqual(order_date,2025-05-15T00:00)" in plan
    assert "In(status, [paid,shipped])" in plan
    assert "ReadSchema: struct<product_id:bigint,category:string>" in plan
    assert "hashpartitioning(order_item_id" not in plan


def test_filter_by_keys_pushes_down_key_range(cluster, sample_dir):
    keys_df = cluster.range(40, 50).toDF("order_id")
    plan = final_plan(
        filter_by_keys(Shop.landed(cluster, sample_dir).orders, keys_df, "order_id")
    )
    assert "GreaterThanOrEqual(order_id,40), LessThanOrEqual(order_id,49)" in plan


def test_shop_generator_does_not_shuffle(cluster):
    generator = ShopGenerator(cluster, ShopSize.for_customers(10))
    assert not any(
        "Exchange" in final_plan(df)
        for df in (generator.orders(), generator.order_items())
    )


def test_filter_by_keys_pushes_down_separate_range_for_outlier_key(cluster, sample_dir):
    keys_df = cluster.range(9000, 9010).union(cluster.range(3, 4)).toDF("order_id")
    plan = final_plan(
        filter_by_keys(Shop.landed(cluster, sample_dir).orders, keys_df, "order_id")
    )
    assert (
        "LessThanOrEqual(order_id,3)" in plan
        and "GreaterThanOrEqual(order_id,9000)" in plan
    )


def test_lookup_join_salts_hot_key_from_single_partition(cluster):
    facts_df = cluster.range(ROWS, numPartitions=1).selectExpr(
        "if(id % 2 = 0, 7, id) AS key", "id"
    )
    assert (
        largest_task_share(
            lookup_join(
                facts_df, cluster.range(ROWS).toDF("key"), "key", hot_in=facts_df
            )
        )
        < 0.1
    )


def test_integrity_report_scans_order_items_twice(cluster, sample_dir):
    assert (
        final_plan(dq_integrity_report(cluster, sample_dir)).count("shop_order_items")
        == 2
    )


def test_top_orders_detail_scans_order_items_once(spark, sample_dir):
    shop = Shop.landed(spark, sample_dir)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    order_items_df = shop.order_items.mapInArrow(
        count_scanned_rows, shop.order_items.schema
    )
    instrumented_shop = Shop.of(
        orders=shop.orders,
        customers=shop.customers,
        products=shop.products,
        order_items=order_items_df,
    )
    assert len(top_orders_detail(spark, instrumented_shop).collect()) == 10
    assert rows_scanned.value == shop.order_items.count()
