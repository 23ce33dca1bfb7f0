"""Exact set similarity join by recursive Voronoi partitioning (Jacox and Samet, 2008; Das Sarma et al., 2014).

Each region holds its assigned (``home``) sets and a ``window`` of all their candidate matches. Pivots split
a region into cells: each set is assigned to its nearest pivot, and sets near a boundary are replicated to
the neighbouring windows. Spark splits regions until each fits in a task, which then splits them further.

Pivots cannot separate a dense cluster of near-duplicates. Sets close to the cluster's centre form a metric
ball, whose members are never compared with each other. The rest of the cluster is joined in tiles.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.set_space import (
    NUM_PIVOTS,
    SHRINK_FACTOR,
    JaccardThreshold,
    majority_set,
    jaccard_distances,
    intersection_union_sizes,
)
from tillroll.operators.joins import lookup_join, union_all
from tillroll.operators.ranking import top_per_group
from tillroll.sources.scratch import materialize, materialize_and_measure

# Approximate number of elements a task holds at once. Each set counts as at least 1/1000 of this budget.
TASK_ELEMENTS = 1 << 20

_NO_BALL = 0
_MEMBER_COLUMNS = ("point", "copies", "elements", "earlier", "ball")
_LINK_SCHEMA = "point binary, links long, joined array<binary>"


def similarity_links(
    points: DataFrame, threshold: JaccardThreshold, count_links: bool
) -> DataFrame:
    """Self-join by similarity, returning rows of ``point``, a match count (``links``) and connected points (``joined``).

    ``points`` is a materialized table with an ID (``point``), packed ``elements``, the number of ``copies`` it
    represents, and its sorted initial ``regions``. Any two matching points must share a region.
    Pairs are not enumerated: ``joined`` has only enough edges to preserve the connected components. With
    ``count_links``, a point's ``links`` sum to the total copies of all other points that it matches.
    """
    points = _with_balls(points, threshold, count_links)
    members = points.select(
        "*", posexplode("regions").alias("number", "region")
    ).withColumns(
        {
            "earlier": F.slice("regions", 1, col("number")),
            "home": lit(True),
            "window": lit(True),
            "parent_load": lit(None).cast("long"),
        }
    )
    partitioned = _split_oversized_regions(members.drop("regions", "number"), threshold)
    region_links = partitioned.groupBy("region").applyInArrow(
        lambda region: _join_region(region, threshold), _LINK_SCHEMA
    )

    ball_members = points.filter(col("ball") != _NO_BALL).select(
        "point", "copies", "ball"
    )
    balls = ball_members.groupBy("ball").agg(
        F.sum("copies").alias("total"), array(F.min("point")).alias("joined")
    )
    ball_links = lookup_join(ball_members, balls, "ball").selectExpr(
        "point", "total - copies AS links", "joined"
    )
    return region_links.unionByName(ball_links)


def _with_balls(
    points: DataFrame, threshold: JaccardThreshold, count_links: bool
) -> DataFrame:
    """Add ``ball``: the ID of the point's largest region, if it is oversized and the point is near its centre.

    When counting links, the radius is halved so that all pairs in a ball match by the triangle inequality.
    When only connectivity is needed, a ball can include every point that matches the most central one.
    """
    members = points.withColumn("region", explode("regions"))
    loads = (
        members.groupBy("region")
        .agg(_region_load())
        .filter(col("load") > TASK_ELEMENTS)
    )
    oversized, num_oversized = materialize_and_measure(loads, count("*"))
    if not num_oversized:
        return points.withColumn("ball", lit(_NO_BALL).cast("long"))

    def find_ball_members(chunk: pa.Table, sample: pa.Array) -> pa.Table:
        sets = chunk["elements"].combine_chunks()
        in_ball = (
            threshold.near_consensus(sets, sample)
            if count_links
            else threshold.links(sets, sample)[:, 0]
        )
        return pa.table({"point": chunk["point"], "ball": chunk["region"]}).filter(
            in_ball
        )

    def find_central_point(chunk: pa.Table, sample: pa.Array) -> pa.Table:
        distances = jaccard_distances(
            chunk["elements"].combine_chunks(), majority_set(sample)
        )[:, 0]
        return (
            chunk.select(["region", "load", "point", "elements"])
            .append_column("far", [distances])
            .take([distances.argmin()])
        )

    largest_region = max_by(
        struct("region", "load", "point", "elements"), struct("load", "region")
    ).alias("seat")
    sample_pool = candidates = materialize(
        lookup_join(members, oversized, "region")
        .groupBy("point")
        .agg(largest_region)
        .select("seat.*")
    )
    if not count_links:
        central_points = _apply_with_sample(
            candidates,
            candidates,
            find_central_point,
            f"{candidates.schema.toDDL()}, far double",
        )
        sample_pool = top_per_group(central_points, ["region"], ["far", "point"], 1)
    balls = _apply_with_sample(
        candidates, sample_pool, find_ball_members, "point binary, ball long"
    )
    return materialize(
        lookup_join(points, balls, "point", "left").fillna({"ball": _NO_BALL})
    )


def _split_oversized_regions(
    members: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Split regions until each fits in one task and return their members. Prune regions that cannot yield new links."""
    strategy = when(col("load") <= TASK_ELEMENTS, "fits").when(
        col("load") > SHRINK_FACTOR * col("before"), "tile"
    )
    is_single_ball = (F.min("ball") == F.max("ball")) & (F.min("ball") != _NO_BALL)
    has_candidates = bool_or("home") & (count("*") > 1) & ~is_single_ball
    completed = []
    while True:
        regions = members.groupBy("region").agg(
            _region_load(),
            F.max("parent_load").alias("before"),
            has_candidates.alias("open"),
        )
        regions, strategies = materialize_and_measure(
            regions.filter("open").select(
                "region", "load", strategy.otherwise("split").alias("fate")
            ),
            collect_set("fate"),
        )
        by_strategy = {
            name: lookup_join(members, regions.filter(col("fate") == name), "region")
            for name in ("fits", *strategies)
        }
        completed.append(by_strategy["fits"])
        if "tile" in strategies:
            completed.append(
                _tiles(materialize(by_strategy["tile"].hint("rebalance", "point")))
            )
        if "split" not in strategies:
            return union_all(
                df.select("region", "home", "window", *_MEMBER_COLUMNS)
                for df in completed
            )
        members = materialize(
            _voronoi_cells(materialize(by_strategy["split"]), threshold)
        )


def _voronoi_cells(members: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Partition each region's members into Voronoi cells around pivots sampled from its home sets."""

    def assign_cells(chunk: pa.Table, sample: pa.Array) -> pa.Table:
        home, window = threshold.cells(
            chunk["elements"].combine_chunks(), threshold.pivots(sample)
        )
        home &= chunk["home"].to_numpy()[:, None]
        window &= chunk["window"].to_numpy()[:, None]
        rows, cells = np.nonzero(home | window)
        assignments = {
            "cell": cells,
            "home": home[rows, cells],
            "window": window[rows, cells],
        }
        return pa.table(
            {
                name: chunk[name].take(rows)
                for name in ("region", "load", *_MEMBER_COLUMNS)
            }
            | assignments
        )

    schema = f"{members.select('region', 'load', *_MEMBER_COLUMNS).schema.toDDL()}, cell long, home boolean, window boolean"
    cells = _apply_with_sample(members, members.filter("home"), assign_cells, schema)
    region = xxhash64("region", "cell").alias("region")
    return cells.select(
        region, "home", "window", *_MEMBER_COLUMNS, col("load").alias("parent_load")
    )


def _apply_with_sample(
    members: DataFrame,
    sample_pool: DataFrame,
    func: Callable[[pa.Table, pa.Array], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to task-sized chunks of each region, sharing one small per-region sample from ``sample_pool``."""
    num_chunks = ceil(col("load") / TASK_ELEMENTS)
    buckets = sample_pool.groupBy(
        "region", "load", pmod(xxhash64("region", "point"), lit(NUM_PIVOTS))
    )
    sampled_sets = buckets.agg(min_by("elements", "point").alias("elements"))
    samples = sampled_sets.select(
        "region", explode(sequence(lit(0), num_chunks - 1)).alias("chunk"), "elements"
    )
    chunked = members.withColumn("chunk", pmod(xxhash64("point"), num_chunks))

    def apply_to_chunk(chunk: pa.Table, sample: pa.Table) -> pa.Table:
        return (
            func(chunk, sample.sort_by("elements")["elements"].combine_chunks())
            if len(chunk)
            else pa.table({})
        )

    cogrouped = chunked.groupBy("region", "chunk").cogroup(
        materialize(samples).groupBy("region", "chunk")
    )
    return cogrouped.applyInArrow(apply_to_chunk, schema)


def _tiles(members: DataFrame) -> DataFrame:
    """Create one region per (home chunk, window chunk) pair, skipping pairs of chunks from the same ball."""
    num_chunks = least(ceil(2 * _region_load() / TASK_ELEMENTS), count("*"))
    chunk_counts = materialize(
        members.groupBy("region", "ball").agg(num_chunks.alias("chunks"))
    )
    chunks = chunk_counts.withColumn(
        "number", explode(sequence(lit(0), col("chunks") - 1))
    )
    other_chunks = chunks.select(
        "region",
        col("ball").alias("other_ball"),
        xxhash64("ball", "number").alias("other"),
    )
    chunk_id = xxhash64("ball", pmod(xxhash64("point"), col("chunks")))
    needs_comparison = (col("ball") == _NO_BALL) | (col("ball") != col("other_ball"))
    chunked = lookup_join(members, chunk_counts, ["region", "ball"], hot_in=members)
    paired = lookup_join(
        chunked, other_chunks, "region", where=needs_comparison, hot_in=members
    )

    def assign_tile(is_home: bool) -> Column:
        tile_id = (
            xxhash64("region", chunk_id, "other")
            if is_home
            else xxhash64("region", "other", chunk_id)
        )
        assignment = struct(
            tile_id.alias("region"),
            lit(is_home).alias("home"),
            lit(not is_home).alias("window"),
        )
        return when(col("home" if is_home else "window"), assignment)

    return paired.select(
        inline(array_compact(array(assign_tile(True), assign_tile(False)))),
        *_MEMBER_COLUMNS,
    )


def _join_region(region: pa.Table, threshold: JaccardThreshold) -> pa.Table:
    """Compare sets within each leaf partition of a region. A link is counted only in its points' first shared region."""
    sets = region["elements"].combine_chunks()
    point_ids = region["point"].combine_chunks()
    point_codes = point_ids.dictionary_encode().indices.to_numpy()
    balls, copies, is_home, in_window = (
        region[name].to_numpy() for name in ("ball", "copies", "home", "window")
    )
    earlier_regions = pa.array(
        [regions.tobytes() for regions in region["earlier"].to_numpy()], pa.binary()
    )
    link_counts = np.zeros(len(region), np.int64)
    adjacency = np.zeros((len(region), len(region)), bool)
    for home, window in threshold.leaves(
        sets, np.flatnonzero(is_home), np.flatnonzero(in_window)
    ):
        matches = threshold.links(sets.take(home), sets.take(window)) & (
            point_codes[home, None] != point_codes[window]
        )
        matches &= (balls[home, None] != balls[window]) | (balls[window] == _NO_BALL)
        if matches.any():
            matches &= (
                intersection_union_sizes(
                    earlier_regions.take(home), earlier_regions.take(window)
                )[0]
                == 0
            )
            link_counts[home] = matches @ copies[window]
            # Connect both endpoints of each link to the first home point that matches its window endpoint.
            rows, columns = np.nonzero(matches)
            hubs = home[matches.argmax(axis=0)][columns]
            adjacency[home[rows], hubs] = adjacency[window[columns], hubs] = True
    rows, hubs = np.nonzero(adjacency)
    adjacency_lists = pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(region) + 1)), point_ids.take(hubs)
    )
    return pa.table(
        {"point": point_ids, "links": link_counts, "joined": adjacency_lists}
    ).filter(adjacency.any(axis=1))


def _region_load() -> Column:
    return F.sum(
        greatest(expr("length(elements) div 8"), lit(TASK_ELEMENTS // 1000))
    ).alias("load")
