"""Co-purchase graph analysis: products are nodes, connected by the baskets they share."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, struct

from tillroll.operators.communities import modularity_communities
from tillroll.operators.components import connected_components
from tillroll.operators.joins import lookup_join
from tillroll.operators.pagerank import weighted_pagerank
from tillroll.operators.pairs import PairCounter
from tillroll.plans import sales
from tillroll.plans.baskets.rules import with_basket_counts
from tillroll.sources.scratch import materialize, short_lived_scratch
from tillroll.sources.shop import Source, open_shop


def copurchase_components(
    spark: SparkSession,
    source: Source,
    *,
    min_baskets: int = 3,
    min_confidence: Decimal = Decimal("0.1"),
) -> DataFrame:
    """Find product families: connected components over strong edges, each identified by its lowest product id.

    An edge is strong if the shared baskets make up at least ``min_confidence`` of each product's baskets.
    """
    with short_lived_scratch(spark) as persist_result:
        baskets = sales.baskets(open_shop(spark, source))
        pairs = with_basket_counts(
            PairCounter(baskets, min_baskets).frequent_pairs(),
            baskets,
            "item1",
            "item2",
        )
        strong_edges = pairs.filter(
            col("together")
            >= greatest("item1_baskets", "item2_baskets") * min_confidence
        )
        return persist_result(
            _with_group_size(
                connected_components(strong_edges.select("item1", "item2")), "family"
            )
        )


def copurchase_pagerank(
    spark: SparkSession,
    source: Source,
    *,
    min_baskets: int = 2,
    damping: float = 0.85,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute the PageRank of each linked product, weighting edges by the number of shared baskets.

    Central products lead shoppers to many others, which makes them good entry points. Products are
    linked if they share at least ``min_baskets`` baskets. Scores average 1 and are within ``tolerance``
    of the exact solution.
    """
    with short_lived_scratch(spark) as persist_result:
        pairs = PairCounter(
            sales.baskets(open_shop(spark, source)), min_baskets
        ).frequent_pairs()
        return persist_result(
            weighted_pagerank(pairs, damping, tolerance).withColumnRenamed(
                "node", "product_id"
            )
        )


def product_communities(
    spark: SparkSession,
    source: Source,
    *,
    min_baskets: int = 2,
    resolution: float = 1.0,
    tolerance: float = 0.001,
) -> DataFrame:
    """Cluster all co-purchased products into communities, for store navigation and bundles.

    Communities are densely connected parts of the graph of products that share at least ``min_baskets``
    baskets; lower counts are mostly noise. A product without such an edge is assigned by a plurality vote of its
    baskets. Each community is identified by its lowest product id, and a higher ``resolution`` gives smaller
    communities. The search stops when modularity improves by no more than ``tolerance``.
    """
    with short_lived_scratch(spark) as persist_result:
        baskets = sales.baskets(open_shop(spark, source))
        pairs = PairCounter(baskets, min_baskets).frequent_pairs()
        assignments = modularity_communities(
            pairs, resolution=resolution, tolerance=tolerance
        ).toDF("item", "community")
        return persist_result(
            _with_group_size(
                materialize(
                    assignments.union(_assign_unlinked_products(baskets, assignments))
                ),
                "community",
            )
        )


def _assign_unlinked_products(baskets: DataFrame, assignments: DataFrame) -> DataFrame:
    """Assign each product missing from ``assignments`` to the community that most often dominates its baskets.

    A basket's dominant community is the one with the most products in it, so no pairs are generated. A basket
    with no linked products uses its highest product id as the label of a new community.
    """
    unlinked = materialize(
        lookup_join(baskets, assignments, "item", "left_anti", hot_in=baskets)
    )
    affected_baskets = lookup_join(
        baskets,
        unlinked.select("basket").distinct(),
        "basket",
        "left_semi",
        hot_in=baskets,
    )
    label_cols = [
        col("community").isNotNull().alias("is_linked"),
        coalesce("community", "item").alias("community"),
    ]
    top_label = F.max(struct("is_linked", "count", "community"))
    basket_labels = (
        lookup_join(affected_baskets, assignments, "item", "left", hot_in=baskets)
        .groupBy("basket", *label_cols)
        .count()
        .groupBy("basket")
        .agg(top_label.alias("leader"), F.sum("count").alias("width"))
        .filter(col("width") > 1)
    )
    return (
        lookup_join(
            unlinked,
            basket_labels.select("basket", "leader.is_linked", "leader.community"),
            "basket",
            hot_in=unlinked,
        )
        .groupBy("item", "is_linked", "community")
        .count()
        .groupBy("item")
        .agg(top_label["community"].alias("community"))
    )


def _with_group_size(assignments: DataFrame, prefix: str) -> DataFrame:
    """Return each product of a materialized table with its group's ``<prefix>_id`` (lowest product id) and ``<prefix>_size``."""
    assignments = assignments.toDF("product_id", "group")
    groups = assignments.groupBy("group").agg(
        F.min("product_id").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    return lookup_join(assignments, groups, "group", hot_in=assignments).drop("group")
