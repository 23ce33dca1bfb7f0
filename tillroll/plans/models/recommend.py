"""Recommend products that are frequently bought together with a customer's previous purchases."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    when,
)

from tillroll.functions.dates import start_of_day
from tillroll.functions.money import or_zero
from tillroll.functions.terms import is_dated
from tillroll.model import DEFAULT_CUTOFF
from tillroll.operators.components import symmetrize_edges
from tillroll.operators.joins import lookup_join, union_all
from tillroll.operators.pairs import PairCounter
from tillroll.operators.ranking import top_per_group
from tillroll.operators.running import running_sum, with_running_aggregates
from tillroll.operators.skew import find_hot_keys
from tillroll.plans import sales
from tillroll.session import shuffle_partitions
from tillroll.sources.parquet import write_table
from tillroll.sources.scratch import materialize, scratch_path
from tillroll.sources.shop import Source, open_shop

log = logging.getLogger(__name__)

# A product's affinity to another is their basket co-occurrence count, minus one to discount chance,
# divided by its buyer count plus this pseudocount.
SHRINKAGE_BUYERS = 5

# Popularity adds POPULARITY_WEIGHT / (1 + popularity rank) to a product's score.
POPULARITY_WEIGHT = 0.03

# Affinities are summed as integer multiples of this step, which is fast and independent of row order.
AFFINITY_STEP = 1e-6

# Popularity ranks covered by each row before the rows are repartitioned and exploded.
RANKS_PER_ROW = 1000

_RECOMMENDATION_KEY = ["buyer", "place"]


def recommend_products(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    k: int = 10,
    bestsellers: int = 10,
) -> DataFrame:
    """Recommend ``k`` products that each buyer has not yet purchased, excluding the bestsellers.

    A product's score sums its affinities to the customer's earlier purchases; popularity breaks ties
    and backfills the list. Results are written to ``<out_dir>/recommendations``. ``<out_dir>/evaluation``
    records how many were purchased on or after the cutoff date, compared with a popularity baseline.
    """
    shop = open_shop(spark, source)
    out_dir = out_dir or scratch_path(spark, "recommendations")
    before_cutoff = (col("order_date") < start_of_day(cutoff)).alias("is_past")
    orders, buyers = sales.assign_buyer_ids(shop, before_cutoff, where=is_dated())
    lines = materialize(
        sales.join_raw_order_lines(shop, orders)
        .select(*orders.columns, "product_id")
        .distinct()
    )

    # Intermediate results key customers by numeric ID (``buyer``) and products by popularity rank (``place``).
    purchases = materialize(
        lines.filter("is_past").select("buyer", "product_id").distinct()
    )
    ranked = materialize(_rank_by_popularity(purchases, shop.products, bestsellers))
    candidates = ranked.filter("place > 0")
    product_ranks = candidates.select("product_id", "place")
    owned = materialize(
        lookup_join(purchases, ranked, "product_id", hot_in=purchases).select(
            *_RECOMMENDATION_KEY
        )
    )
    train_df, test_df = (
        lookup_join(lines.filter(condition), product_ranks, "product_id", hot_in=lines)
        for condition in ("is_past", "NOT is_past")
    )

    affinities = _compute_affinities(train_df, candidates)
    affinity_candidates = lookup_join(
        owned.filter("place > 0").toDF("buyer", "owned"), affinities, "owned"
    ).drop("owned")
    baseline = materialize(_get_popular_unowned(owned, candidates.count(), k))
    score = or_zero("affinity") * AFFINITY_STEP + POPULARITY_WEIGHT / (1 + col("place"))
    scored = _score_unowned_candidates(
        union_all([affinity_candidates, baseline]), owned
    )
    top_k = materialize(
        top_per_group(scored, ["buyer"], [score.desc(), "place"], k, "pick_rank")
    )
    with_ids = lookup_join(
        lookup_join(top_k, product_ranks, "place", hot_in=top_k), buyers, "buyer"
    )
    recommendations = with_ids.select(
        "customer_id", "pick_rank", "product_id", score.alias("score")
    )
    recommendations = write_table(recommendations, f"{out_dir}/recommendations")

    hits = _count_hits({"hits": top_k, "baseline_hits": baseline}, test_df)
    log.info(
        "Recommendations: %s",
        write_table(hits, f"{out_dir}/evaluation").first().asDict(),
    )
    return recommendations


def _rank_by_popularity(
    purchases: DataFrame, products: DataFrame, num_bestsellers: int
) -> DataFrame:
    """Rank known products by their ``buyers`` count. ``place`` is 1 for the first product after the bestsellers."""
    buyer_counts = purchases.groupBy("product_id").agg(
        count("*").alias("buyers"), (-count("*")).alias("descending")
    )
    known_products = materialize(buyer_counts.join(products, "product_id", "left_semi"))
    ranked = with_running_aggregates(
        known_products, [], ["descending", "product_id"], ahead=running_sum(lit(1))
    )
    return ranked.select(
        "product_id", "buyers", (col("ahead") + 1 - num_bestsellers).alias("place")
    )


def _compute_affinities(purchases: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute the ``affinity`` from one candidate (``owned``) to another (``place``), in units of ``AFFINITY_STEP``."""
    basket_items = materialize(
        purchases.select("order_id", "place").toDF("basket", "item")
    )
    pairs = symmetrize_edges(
        PairCounter(basket_items, min_baskets=2).frequent_pairs()
    ).toDF("owned", "place", "together")
    affinity = (col("together") - 1) / (col("buyers") + SHRINKAGE_BUYERS)
    rules = lookup_join(
        pairs, candidates.select(col("place").alias("owned"), "buyers"), "owned"
    )
    return rules.select(
        "owned", "place", ceil(affinity / AFFINITY_STEP).alias("affinity")
    )


def _score_unowned_candidates(candidates: DataFrame, owned: DataFrame) -> DataFrame:
    """Sum ``affinity`` per buyer and candidate, excluding products the buyer already owns.

    Rows are partitioned by buyer, so only their top candidates are shuffled again. Hot buyers are salted by ``place``.
    """
    salt = when(col("buyer").isin(list(find_hot_keys(owned, "buyer"))), col("place"))
    return (
        union_all(
            [candidates, owned.filter("place > 0").withColumn("is_owned", lit(True))]
        )
        .withColumn("spread", salt)
        .repartition("buyer", "spread")
        .groupBy(*_RECOMMENDATION_KEY, "spread")
        .agg(F.sum("affinity").alias("affinity"), F.max("is_owned").alias("is_owned"))
        .filter(col("is_owned").isNull())
        .select(*_RECOMMENDATION_KEY, "affinity")
    )


def _get_popular_unowned(owned: DataFrame, num_candidates: int, k: int) -> DataFrame:
    """Return the ranks of each buyer's ``k`` most popular unowned products, up to rank ``num_candidates``.

    For a buyer who owns n products, these fall within the first k + n ranks. Only owned products in that
    range can displace them, which narrows the search to little more than k ranks for nearly all buyers.
    """
    owned_counts = materialize(owned.groupBy("buyer").count())
    owned_in_range = materialize(
        lookup_join(
            owned.filter("place > 0"),
            owned_counts,
            "buyer",
            where=col("place") <= col("count") + k,
        )
    )
    first_rank = col("first_place")
    last_rank = col("last_place")
    candidate_ranks = (
        union_all([owned_counts, owned_in_range])
        .groupBy("buyer")
        .agg((count("place") + k).alias("last_place"))
        .withColumn(
            "first_place", explode(sequence(lit(1), last_rank, lit(RANKS_PER_ROW)))
        )
        .repartition(shuffle_partitions(owned.sparkSession), "buyer", "first_place")
        .select(
            "buyer",
            explode(
                sequence(first_rank, least(first_rank + RANKS_PER_ROW - 1, last_rank))
            ).alias("place"),
        )
    )
    unowned = candidate_ranks.filter(col("place") <= num_candidates).join(
        owned_in_range, _RECOMMENDATION_KEY, "left_anti"
    )
    return top_per_group(unowned, ["buyer"], ["place"], k).drop("rank")


def _count_hits(
    recs_by_method: dict[str, DataFrame], test_purchases: DataFrame
) -> DataFrame:
    recommendations = union_all(
        df.select(*_RECOMMENDATION_KEY, lit(name).alias("method"))
        for name, df in recs_by_method.items()
    )
    hits = recommendations.join(
        test_purchases.select(*_RECOMMENDATION_KEY).distinct(),
        _RECOMMENDATION_KEY,
        "left_semi",
    )
    return hits.agg(
        *(count_if(col("method") == name).alias(name) for name in recs_by_method)
    )
