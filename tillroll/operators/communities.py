"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain. Each community is then collapsed
into one node, and the process repeats on the smaller graph until modularity stops improving. Subtracting the
expected edge weight stops a hub from merging everything into one community, as plain label propagation would.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from tillroll.functions.draws import RowRandom
from tillroll.functions.money import or_zero
from tillroll.operators.components import symmetrize_edges
from tillroll.operators.joins import lookup_join, union_all
from tillroll.sources.scratch import (
    materialize,
    materialize_and_measure,
    release,
    short_lived_scratch,
)

# Initial fraction of nodes allowed to move per iteration. If all moved at once, neighbours would oscillate.
MOVE_FRACTION = 0.7


def modularity_communities(
    edges: DataFrame,
    *,
    resolution: float = 1.0,
    tolerance: float = 0.001,
    seed: int = 42,
) -> DataFrame:
    """Return a materialized mapping of ``node`` to ``community``, labelled by the community's smallest node id.

    ``edges`` lists each edge once, as two endpoints and a positive weight. A higher ``resolution`` gives
    smaller communities. The algorithm stops when a whole level improves modularity by at most
    ``tolerance``. The result is deterministic for the same edges and seed.
    """
    if tolerance <= 0:
        raise ValueError("The tolerance must be positive")
    with short_lived_scratch(edges.sparkSession) as keep:
        graph, total_weight = materialize_and_measure(
            symmetrize_edges(edges.toDF("one", "other", "weight")), F.sum("weight")
        )
        members = graph.select("node", col("node").alias("community")).distinct()
        for level in count():
            rng = RowRandom(seed, (col("node"), lit(level)))
            assignments, modularity_gain = _move_nodes(
                graph, total_weight or 1, resolution, tolerance, rng
            )
            intermediates = (members, graph, assignments)
            communities = assignments.select(
                col("node").alias("merged"), col("home").alias("community")
            )
            members = materialize(
                lookup_join(members.toDF("node", "merged"), communities, "merged").drop(
                    "merged"
                )
            )
            if modularity_gain <= tolerance:
                break
            graph = materialize(_merge_communities(graph, communities))
            release(*intermediates)
        labels = members.groupBy("community").agg(F.min("node").alias("lowest"))
        return keep(
            lookup_join(members, labels, "community").select(
                "node", col("lowest").alias("community")
            )
        )


def _move_nodes(
    edges: DataFrame,
    total_weight: float,
    resolution: float,
    tolerance: float,
    rng: RowRandom,
) -> tuple[DataFrame, float]:
    """Run the local moving phase. Return each node's community (``home``) and the modularity gain over singletons.

    Simultaneous moves can cancel out. An iteration that lowers modularity is rolled back, and one that gains
    little halves the fraction of nodes allowed to move, until their potential gain is within the tolerance.
    """
    non_loop_edges = edges.filter(col("node") != col("neighbour"))
    metrics = struct(
        *(
            F.round(or_zero(F.sum(name)) / total_weight, 10).alias(name)
            for name in ("at_home", "at_best")
        )
    )

    def evaluate(nodes: DataFrame) -> tuple[DataFrame, Row]:
        return materialize_and_measure(
            _best_communities(non_loop_edges, nodes, resolution / total_weight), metrics
        )

    singletons = edges.groupBy("node").agg(
        F.sum("weight").alias("strength"), col("node").alias("community")
    )
    nodes, scores = evaluate(singletons)
    move_fraction, iterations = MOVE_FRACTION, count()
    while move_fraction * (scores.at_best - scores.at_home) > tolerance:
        community = when(
            rng.chance(f"pass {next(iterations)}", move_fraction), col("best")
        ).otherwise(col("home"))
        candidate, new_scores = evaluate(
            nodes.select("node", "strength", community.alias("community"))
        )
        if new_scores.at_home - scores.at_home <= tolerance:
            move_fraction /= 2
        if new_scores.at_home > scores.at_home:
            nodes, scores, candidate = candidate, new_scores, nodes
        release(candidate)
    return nodes, scores.at_home


def _best_communities(
    edges: DataFrame, nodes: DataFrame, null_model_scale: float
) -> DataFrame:
    """Return each node's current (``home``) and highest-gain (``best``) community. Ties keep the current one.

    ``at_home`` and ``at_best`` are the node's edge weights to those communities minus the expected weights.
    Up to a constant, modularity is the sum of ``at_home`` divided by the total weight.
    """
    labelled_edges = lookup_join(
        edges, nodes.select(col("node").alias("neighbour"), "community"), "neighbour"
    )
    community_weights = (
        union_all(
            [labelled_edges, nodes.select("node", "community", lit(0).alias("weight"))]
        )
        .groupBy("node", "community")
        .agg(F.sum("weight").alias("weight"))
    )
    volumes = nodes.groupBy("community").agg(F.sum("strength").alias("volume"))
    assignments = nodes.select("node", "strength", col("community").alias("home"))
    is_current = col("community") == col("home")
    strength = col("strength")
    gain = col("weight") - null_model_scale * strength * (
        col("volume") - when(is_current, strength).otherwise(0)
    )
    return (
        lookup_join(
            lookup_join(community_weights, volumes, "community"), assignments, "node"
        )
        .groupBy("node", "strength", "home")
        .agg(
            max_by("community", struct(gain, is_current, "community")).alias("best"),
            F.max(when(is_current, gain)).alias("at_home"),
            F.max(gain).alias("at_best"),
        )
    )


def _merge_communities(edges: DataFrame, communities: DataFrame) -> DataFrame:
    """Collapse each community into one node. Internal edges become a self-loop, preserving its weighted degree."""
    for endpoint in ("node", "neighbour"):
        edges = lookup_join(
            edges, communities.toDF(endpoint, "community"), endpoint
        ).withColumn(endpoint, col("community"))
        edges = edges.drop("community")
    return edges.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
