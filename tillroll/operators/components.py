"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration orders the nodes by a newly seeded hash. Every task finds the components of its own edges
and picks the first node of each as its representative. A node seen by several tasks takes the first of
their representatives. Any graph shrinks by at least a constant factor per iteration, and much faster
when a task holds whole neighbourhoods. A hub's edges can be spread across any number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import (
    materialize,
    materialize_and_measure,
    release,
    short_lived_scratch,
)

# Number of Arrow batches a task holds in memory at a time: half a million edges by default.
BATCHES_PER_CHUNK = 50

_ENDPOINT_COLUMNS = ("one", "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized mapping of ``node`` to ``component``, labelled by the component's smallest node id.

    ``edges`` describes an undirected graph and must have two columns of the same type, with no nulls.
    """
    with short_lived_scratch(edges.sparkSession) as keep:
        edges = materialize(edges.toDF(*_ENDPOINT_COLUMNS).hint("rebalance", "one"))
        # Later iterations see only the initial representatives, so compose their mappings before updating all nodes.
        initial_mapping = mapping = materialize(_assign_representatives(edges, seed=0))
        composed_mapping = None
        for seed in count(1):
            contracted, edge_count = materialize_and_measure(
                _contract_edges(edges, mapping), F.count("*")
            )
            release(edges, *({mapping} - {initial_mapping, composed_mapping}))
            if not edge_count:
                break
            edges, mapping = contracted, materialize(
                _assign_representatives(contracted, seed)
            )
            composed_mapping = (
                mapping
                if composed_mapping is None
                else _update_representatives(composed_mapping, mapping)
            )
        roots = (
            initial_mapping
            if composed_mapping is None
            else _update_representatives(initial_mapping, composed_mapping)
        )
        labels = roots.groupBy("leader").agg(F.min("node").alias("component"))
        return keep(
            lookup_join(roots, labels, "leader", hot_in=roots).select(
                "node", "component"
            )
        )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each undirected edge in both directions as ``node`` and ``neighbour``, keeping any other columns."""
    src, dst, *other_columns = map(col, edges.columns)
    directed_edges = (
        struct(a.alias("node"), b.alias("neighbour"))
        for a, b in ((src, dst), (dst, src))
    )
    return edges.select(inline(array(*directed_edges)), *other_columns)


def _assign_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``leader``: the node with the lowest seeded hash connected to it within any one task."""

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            endpoints = pa.concat_arrays(
                [batch[name] for name in _ENDPOINT_COLUMNS for batch in chunk]
            ).dictionary_encode()
            codes = endpoints.indices.to_numpy()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[codes] = np.concatenate(
                [
                    batch[f"{name}_draw"].to_numpy()
                    for name in _ENDPOINT_COLUMNS
                    for batch in chunk
                ]
            )
            order = np.argsort(hashes)
            # Union-find on nodes numbered in hash order: link each edge's higher root to its lower root,
            # compress paths, and repeat.
            parent = np.arange(len(order))
            edge_roots = np.argsort(order)[codes].reshape(2, -1)
            while (edge_roots := edge_roots[:, edge_roots[0] != edge_roots[1]]).size:
                np.minimum.at(parent, edge_roots.max(axis=0), edge_roots.min(axis=0))
                while (parent[parent] != parent).any():
                    parent = parent[parent]
                edge_roots = parent[edge_roots]
            nodes = endpoints.dictionary.take(order)
            yield pa.record_batch([nodes, nodes.take(parent)], names=["node", "leader"])

    hashed_edges = edges.withColumns(
        {f"{name}_draw": xxhash64(lit(seed), name) for name in _ENDPOINT_COLUMNS}
    )
    candidates = hashed_edges.mapInArrow(
        find_local_components, edges.toDF("node", "leader").schema
    )
    sort_key = struct(xxhash64(lit(seed), "leader"), "leader")
    return candidates.groupBy("node").agg(F.min(sort_key)["leader"].alias("leader"))


def _update_representatives(mapping: DataFrame, updates: DataFrame) -> DataFrame:
    """Remap the representatives in ``mapping`` through ``updates``, materialize the result and release ``mapping``."""
    joined = lookup_join(
        mapping, updates.toDF("leader", "root"), "leader", "left", hot_in=mapping
    )
    composed = materialize(
        joined.select("node", coalesce("root", "leader").alias("leader"))
    )
    release(mapping)
    return composed


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, then drop self-loops and duplicate edges."""
    joined = edges
    for endpoint in _ENDPOINT_COLUMNS:
        joined = lookup_join(
            joined,
            representatives.toDF(endpoint, f"{endpoint}_leader"),
            endpoint,
            hot_in=edges,
        )
    leader_columns = ("one_leader", "other_leader")
    contracted = joined.select(
        least(*leader_columns).alias("one"), greatest(*leader_columns).alias("other")
    )
    return contracted.filter(col("one") != col("other")).distinct()
