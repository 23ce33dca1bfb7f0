"""Weighted PageRank for undirected graphs, with a guaranteed relative error bound."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, lit, when

from tillroll.operators.components import symmetrize_edges
from tillroll.operators.joins import lookup_join, union_all
from tillroll.sources.scratch import materialize, materialize_and_measure, release

# Maximum number of iterations per query plan. Iterations in the same plan reuse one shuffle of the edges.
ITERATIONS_PER_PLAN = 6


def weighted_pagerank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Return each ``node`` with its number of ``neighbours`` and its PageRank ``score``. Scores average 1.

    ``edges`` holds each edge once, as two endpoints and a positive weight. Because the graph is undirected,
    Chebyshev acceleration applies, which needs about a third as many iterations as power iteration.
    Iteration stops once every score is provably within ``tolerance`` of the exact solution.
    """
    if not 0 <= damping < 1 or tolerance < 1e-9:
        raise ValueError(
            "PageRank needs a damping from 0 to below 1 and a tolerance of at least 1e-9"
        )
    adjacency = materialize(symmetrize_edges(edges.toDF("one", "other", "weight")))
    nodes, mean_strength = materialize_and_measure(
        adjacency.groupBy("node").agg(F.sum("weight").alias("strength")),
        coalesce(avg("strength"), lit(1.0)),
    )
    # Null-weight self-loops carry each node's state forward, so an iteration reads the previous one only once.
    adjacency = union_all([adjacency, nodes.selectExpr("node", "node AS neighbour")])
    initial_guess = 1 - damping + damping * col("strength") / mean_strength
    nodes = nodes.withColumns({"guess": initial_guess, "last_guess": initial_guess})

    relaxation_factors = _chebyshev_weights(damping)
    num_iterations = ITERATIONS_PER_PLAN
    while True:
        previous_nodes = nodes
        for relaxation in islice(relaxation_factors, num_iterations):
            nodes = _run_iteration(adjacency, nodes, damping, relaxation)
        nodes, error = materialize_and_measure(
            nodes, _error_bound(tolerance, damping, 0.25 / mean_strength)
        )
        release(previous_nodes)
        if error is None or error <= tolerance:
            return nodes.select("node", "neighbours", "score")
        convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
        num_iterations = min(
            ITERATIONS_PER_PLAN,
            math.ceil(math.log(tolerance / error, convergence_rate)),
        )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield the Chebyshev relaxation factor for each successive iteration."""
    yield 1.0
    relaxation = 2.0
    while True:
        relaxation = 4 / (4 - damping**2 * relaxation)
        yield relaxation


def _run_iteration(
    adjacency: DataFrame, nodes: DataFrame, damping: float, relaxation: float
) -> DataFrame:
    """Compute ``score`` with one power iteration step, then extrapolate the next guess by ``relaxation``."""
    contributions = nodes.selectExpr(
        "node AS neighbour", "guess / strength AS share", "guess", "last_guess"
    )
    weight = col("weight")
    guess, last_guess = (
        F.max(when(weight.isNull(), col(name))) for name in ("guess", "last_guess")
    )
    score = 1 - damping + damping * F.sum(weight * col("share"))
    return (
        lookup_join(adjacency, contributions, "neighbour")
        .groupBy("node")
        .agg(
            count(weight).alias("neighbours"),
            F.sum(weight).alias("strength"),
            score.alias("score"),
            (last_guess + relaxation * (score - last_guess)).alias("guess"),
            guess.alias("last_guess"),
        )
    )


def _error_bound(tolerance: float, damping: float, slack: float) -> Column:
    """Return an aggregate that is at most ``tolerance`` only if every score is within that relative error.

    If the last step changed no score by more than residual * (1 - damping) * (1 + slack * strength), then no
    node's error exceeds residual * (its exact score + slack * strength). This holds for any ``slack``;
    a positive value keeps a hub's large but harmless updates from delaying termination.
    """
    score = col("score")
    strength = col("strength")
    residual = F.max(F.abs(score - col("last_guess")) / (1 + slack * strength)) / (
        1 - damping
    )
    return residual * (
        1
        + slack * F.max(strength / greatest(score, lit(1 - damping))) * (1 + tolerance)
    )
