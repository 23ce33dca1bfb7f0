"""Frequent product pairs and itemsets for cross-selling and bundling."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, lit

from tillroll.operators.components import symmetrize_edges
from tillroll.operators.joins import lookup_join, union_all
from tillroll.operators.pairs import PairCounter
from tillroll.operators.ranking import top_per_group
from tillroll.plans import sales
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Source, open_shop


def cross_sell_rules(
    spark: SparkSession, source: Source, *, min_baskets: int = 3, k: int = 5
) -> DataFrame:
    """Return each product's top ``k`` association rules with lift above 1, ranked by co-occurrence count.

    ``confidence`` is the fraction of the product's baskets that also contain the other product. ``lift``
    is the ratio of observed co-occurrences to those expected if the products were independent.
    """
    baskets = sales.baskets(open_shop(spark, source))
    pairs = symmetrize_edges(PairCounter(baskets, min_baskets).frequent_pairs())
    pairs = with_basket_counts(pairs, baskets, "node", "neighbour")
    observed = col("together").cast("decimal(18,0)") * _count_baskets(baskets)
    expected = col("node_baskets").cast("decimal(18,0)") * col("neighbour_baskets")
    rules = top_per_group(
        pairs.filter(observed > expected), ["node"], [desc("together"), "neighbour"], k
    )
    return rules.select(
        col("node").alias("product_id"),
        col("rank").alias("rule_rank"),
        col("neighbour").alias("other_product_id"),
        "together",
        (col("together") / col("node_baskets")).alias("confidence"),
        (observed.cast("double") / expected.cast("double")).alias("lift"),
    )


def approx_frequent_pairs(
    spark: SparkSession, source: Source, *, min_share: Decimal = Decimal("0.001")
) -> DataFrame:
    """Return product pairs that occur in at least ``min_share`` of baskets, without counting every pair.

    Products below the support threshold are pruned before pairing. The number of remaining products
    does not grow with the data, so their pairs can be counted exactly.
    """
    baskets = sales.baskets(open_shop(spark, source))
    min_baskets = max(1, math.ceil(min_share * _count_baskets(baskets)))
    return (
        PairCounter(baskets, min_baskets)
        .frequent_pairs()
        .toDF("product1_id", "product2_id", "approx_count")
    )


def frequent_itemsets(
    spark: SparkSession, source: Source, *, min_baskets: int = 10, max_size: int = 4
) -> DataFrame:
    """Return bundle candidates: itemsets of 2 to ``max_size`` products in at least ``min_baskets`` baskets.

    As in Apriori, each larger itemset combines two frequent itemsets that differ only in their last
    product. Every size therefore uses the same pair counting, grouped by the shared prefix.
    """
    basket_items = sales.baskets(open_shop(spark, source))
    itemsets, prefix_cols = [], []
    for size in range(2, max_size + 1):
        counter = PairCounter(basket_items, min_baskets, scope=prefix_cols)
        pairs = materialize(counter.frequent_pairs())
        products = array(*prefix_cols, "item1", "item2")
        itemsets.append(
            pairs.select(products, lit(size), "together").toDF(
                "product_ids", "set_size", "basket_count"
            )
        )
        if size < max_size:
            prefix_cols = [*prefix_cols, f"product{size - 1}"]
            pair_baskets = counter.baskets_of(pairs)
            basket_items = materialize(
                pair_baskets.withColumnsRenamed(
                    {"item1": prefix_cols[-1], "item2": "item"}
                )
            )
    return union_all(itemsets)


def with_basket_counts(
    pairs: DataFrame, baskets: DataFrame, *product_cols: str
) -> DataFrame:
    """Add ``<column>_baskets`` for each product column: the number of baskets containing that product."""
    counts = baskets.groupBy("item").count()
    for column in product_cols:
        pairs = lookup_join(pairs, counts.toDF(column, f"{column}_baskets"), column)
    return pairs


def _count_baskets(baskets: DataFrame) -> int:
    return baskets.select("basket").distinct().count()
