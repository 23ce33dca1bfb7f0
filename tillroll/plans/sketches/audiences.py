"""Buyer audience size and overlap. The sketches ignore duplicates, so order lines need no deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from tillroll.functions.dates import month_label, month_start
from tillroll.functions.terms import has_customer, is_dated
from tillroll.operators.joins import lookup_join
from tillroll.operators.running import running_sum, with_running_aggregates
from tillroll.operators.similarity import find_similar_pairs
from tillroll.plans import sales
from tillroll.sources.parquet import write_table
from tillroll.sources.scratch import materialize, scratch_path
from tillroll.sources.shop import Source, open_shop

# 2**14 HyperLogLog registers take 16 KB and have a standard error of 0.8%.
HLL_BITS = 14

# 2**15 theta sketch entries take 256 KB and have a standard error of 0.55%.
THETA_BITS = 15


def approx_distinct_buyers(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Estimate each category's distinct buyers per month, per year and over all time.

    One sketch per category and month is written to ``<out_dir>/buyer_sketches``, and all estimates are
    derived from those sketches alone.
    """
    shop = open_shop(spark, source)
    month = month_start("order_date").alias("month")
    orders = sales.completed_orders(
        shop, month, _buyer_hash(), where=is_dated() & has_customer()
    )
    sketches = (
        sales.filter_categorised_lines(shop, sales.join_raw_order_lines(shop, orders))
        .groupBy("category", "month")
        .agg(hll_sketch_agg("buyer", HLL_BITS).alias("sketch"))
    )
    return estimate_buyers_by_period(
        write_table(
            sketches, f"{out_dir or scratch_path(spark, 'sketches')}/buyer_sketches"
        )
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge stored monthly sketches into estimates for ``YYYY-MM``, ``YYYY`` and ``all``."""
    periods = array(month_label("month"), date_format("month", "yyyy"), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_buyers"))
    )


def approx_category_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate, for each pair of categories, how many customers bought from either and from both.

    Avoids a self-join of customer-category rows by building one theta sketch per category and joining
    each sketch to those of the categories that sort before it.
    """
    shop = open_shop(spark, source)
    orders = sales.completed_orders(shop, _buyer_hash(), where=has_customer())
    sketches = materialize(
        sales.filter_categorised_lines(shop, sales.join_raw_order_lines(shop, orders))
        .groupBy("category")
        .agg(theta_sketch_agg("buyer", THETA_BITS).alias("sketch"))
    )
    indexed = with_running_aggregates(
        sketches, [], ["category"], place=running_sum(lit(1))
    )
    first_df = indexed.toDF("category1", "sketch1", "earlier")
    second_df = indexed.toDF("category2", "sketch2", "place")
    second_df = second_df.filter("place > 0").withColumn(
        "earlier", explode(sequence(lit(0), col("place") - 1))
    )
    return lookup_join(second_df, first_df, "earlier").select(
        "category1",
        "category2",
        theta_sketch_estimate(theta_union("sketch1", "sketch2", THETA_BITS)).alias(
            "approx_either"
        ),
        theta_sketch_estimate(theta_intersection("sketch1", "sketch2")).alias(
            "approx_both"
        ),
    )


def approx_similar_products(
    spark: SparkSession,
    source: Source,
    *,
    min_buyers: int = 10,
    min_similarity: float = 0.25,
) -> DataFrame:
    """Find product pairs bought by largely the same customers, not necessarily in the same order.

    ``similarity`` is the Jaccard similarity of the two buyer sets. There are no false negatives, and the
    values are exact. Accounts that bought nearly every product are treated like any other.
    """
    shop = open_shop(spark, source)
    orders, _ = sales.assign_buyer_ids(shop)
    product_buyers = sales.with_product(
        shop,
        sales.join_raw_order_lines(shop, orders)
        .select("product_id", "buyer")
        .distinct(),
    )
    pairs = find_similar_pairs(
        materialize(product_buyers.toDF("item", "member")), min_buyers, min_similarity
    )
    return pairs.toDF("product1_id", "product2_id", "shared_buyers", "similarity")


def _buyer_hash() -> Column:
    """Hash ``customer_id`` to 64 bits, which is sufficient for a sketch and cheaper to carry through joins."""
    return xxhash64("customer_id").alias("buyer")
