"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

Unrelated documents are all at the maximum distance from each other, so randomly sampled pivots cannot
partition a corpus. The initial pivots come from prefix filtering instead: two matching sets must share one
of their rarest shingles (Chaudhuri, Ganti and Kaushik, 2006), and the first set containing that shingle
becomes a pivot whose region includes both. ``metric_join`` then splits and joins the regions.

Shingles are compared by 64-bit hash, and documents with identical sets are collapsed to one point for the join.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tillroll.llm.metric_join import similarity_links
from tillroll.llm.set_space import JaccardThreshold
from tillroll.llm.support.arrays import (
    run_start_mask,
    to_binary_array,
    flatten,
    hash_spans,
    mix64,
    lengths_to_offsets,
    segment_ids,
    slices_by_weight,
    concat_ranges,
    segment_sums,
    word_spans,
)
from tillroll.llm.support.blocks import (
    Block,
    Features,
    id_column,
    key_column,
    text_blocks,
    with_frequencies,
)
from tillroll.llm.support.documents import (
    CHUNK_BYTES,
    doc_id,
    row_key,
    get_configured_session,
    text_bytes,
    temp_column_name,
    workspace,
)
from tillroll.operators.components import connected_components
from tillroll.operators.joins import lookup_join, union_all
from tillroll.sources.scratch import materialize, release

_PROFILE_SCHEMA = "key binary, doc_id long, n_shingles long, point binary, elements binary, rarest array<long>"


def similarity_clusters(
    docs: DataFrame, shingle_words: int = 5, threshold_percent: int = 80
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Each document is represented by its distinct shingles of ``shingle_words`` words, split on ASCII whitespace
    with A-Z lowercased. A shorter document forms a single shingle. Two rows are linked when their Jaccard
    similarity is at least ``threshold_percent`` percent. ``n_links`` counts a row's links, and ``component_id``
    is the smallest ID in its connected component, including its own. It is null only if all those IDs are null.

    Null texts and texts with no words have no shingles or links. Duplicate rows link to each other, but
    sharing an ID does not by itself create a link. Other columns are not read.
    """
    clusters = _assign_clusters(
        docs, shingle_words, threshold_percent, count_links=True
    )
    return clusters.select(
        "doc_id", "n_shingles", col("leader.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold_percent: int = 80
) -> DataFrame:
    """Keep one row with the smallest ID per cluster, unchanged. Rows with the same ID and text are deduplicated."""
    key_col = temp_column_name()
    clusters = _assign_clusters(
        docs, shingle_words, threshold_percent, count_links=False
    )
    leaders = (
        clusters.filter("key = leader.key").groupBy("key").count().toDF(key_col, "rows")
    )
    leader_docs = lookup_join(
        docs.withColumn(key_col, row_key()),
        leaders.select(key_col),
        key_col,
        "left_semi",
    )
    return (
        leader_docs
        if leaders.filter("rows > 1").isEmpty()
        else leader_docs.dropDuplicates([key_col])
    ).drop(key_col)


def _assign_clusters(
    docs: DataFrame, shingle_words: int, threshold_percent: int, count_links: bool
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``n_shingles``, cluster ``leader`` and, if counted, ``n_links``."""
    if shingle_words < 1 or not 0 < threshold_percent <= 100:
        raise ValueError("shingle_words must be at least 1, and percent from 1 to 100")
    with workspace(get_configured_session(docs)) as keep_result:
        texts = docs.select(row_key().alias("key"), doc_id(), text_bytes())
        blocks = text_blocks(texts, bytes_per_item=5)
        profiles = materialize(
            with_frequencies(
                blocks,
                lambda block: _shingles(block, shingle_words),
                lambda block, shingles, frequency_levels: _build_profiles(
                    block, shingles, frequency_levels, threshold_percent
                ),
                _PROFILE_SCHEMA,
            )
        )
        release(blocks)

        sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
        set_aggs = (first(name).alias(name) for name in ("elements", "rarest"))
        candidates = profiles.filter(col("point").isNotNull())
        distinct_sets = candidates.groupBy("point").agg(
            count("*").alias("copies"), F.min(sort_key).alias("first"), *set_aggs
        )
        points = materialize(distinct_sets)
        links = materialize(
            similarity_links(
                materialize(_with_initial_regions(points)),
                JaccardThreshold(threshold_percent),
                count_links,
            )
        )

        clustered = lookup_join(
            candidates, _summarize_points(points, links), "point", hot_in=candidates
        )
        all_docs = union_all([clustered, profiles.filter(col("point").isNull())])
        n_links = coalesce("n_links", lit(0)).alias("n_links")
        leader = coalesce("leader", sort_key).alias("leader")
        return keep_result(
            all_docs.select("key", "doc_id", "n_shingles", n_links, leader)
        )


def _with_initial_regions(points: DataFrame) -> DataFrame:
    """Return points that share a prefix shingle, with ``regions`` holding each such shingle's smallest point hash."""
    postings = points.select("point", explode("rarest").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.min(xxhash64("point")).alias("region"), count("*").alias("holders")
    )
    shared_postings = lookup_join(
        postings, shingle_stats.filter("holders > 1"), "shingle", hot_in=postings
    )
    regions = shared_postings.groupBy("point").agg(
        sort_array(collect_set("region")).alias("regions")
    )
    return lookup_join(points.select("point", "copies", "elements"), regions, "point")


def _summarize_points(points: DataFrame, links: DataFrame) -> DataFrame:
    """Compute ``n_links`` and the cluster ``leader`` for the documents that each point represents."""
    components = connected_components(links.select("point", explode("joined"))).toDF(
        "point", "component"
    )
    duplicate_links = points.select(
        "point", "first", (col("copies") - 1).alias("links")
    )
    members = materialize(
        union_all([duplicate_links, links.drop("joined"), components])
        .groupBy("point")
        .agg(
            F.min("first").alias("first"),
            F.sum("links").alias("n_links"),
            coalesce(F.min("component"), "point").alias("component"),
        )
    )
    leaders = members.groupBy("component").agg(F.min("first").alias("leader"))
    return lookup_join(members, leaders, "component", hot_in=members).select(
        "point", "n_links", "leader"
    )


def _shingles(block: Block, shingle_words: int) -> Features:
    """Return each text's distinct shingle hashes in ascending order."""
    texts = to_binary_array(block["data"], block["offsets"])
    hash_chunks = []
    sizes = []
    for rows in slices_by_weight(np.diff(block["offsets"]), CHUNK_BYTES // 4):
        hashes, bounds = _shingle_hashes(*flatten(texts[rows]), shingle_words)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        distinct_mask = run_start_mask(hashes) | run_start_mask(segment_ids(bounds))
        hash_chunks.append(hashes[distinct_mask])
        sizes.append(segment_sums(distinct_mask, bounds))
    offsets = lengths_to_offsets(np.concatenate(sizes))
    return Features(np.concatenate(hash_chunks), segment_ids(offsets), (offsets,))


def _shingle_hashes(
    data: np.ndarray, offsets: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    starts, lengths, bounds = word_spans(lowercased, offsets)

    # Zero-pad each text so that one with too few words still yields a single full-width shingle.
    word_counts = np.diff(bounds)
    text_starts = bounds[:-1] + (shingle_words - 1) * np.arange(len(bounds) - 1)
    padded = np.zeros(len(starts) + (shingle_words - 1) * len(word_counts), np.uint64)
    padded[concat_ranges(text_starts, word_counts)] = hash_spans(
        lowercased, starts, lengths
    )
    hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for position in range(shingle_words):
        hashes *= 0x9E3779B97F4A7C15
        hashes += padded[position : position + len(hashes)]
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    return mix64(
        hashes[concat_ranges(text_starts, shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def _build_profiles(
    block: Block,
    shingles: Features,
    frequency_levels: np.ndarray,
    threshold_percent: int,
) -> pa.Table:
    """Return each document's shingle set and rarest shared shingles, or nulls if it cannot match another.

    A matching set misses at most ``100 - threshold_percent`` percent of this one, so it overlaps any longer prefix.
    """
    (offsets,) = shingles.details
    sizes = np.diff(offsets)
    prefix_lengths = sizes * (100 - threshold_percent) // 100 + 1
    unshared_counts = segment_sums(frequency_levels == 0, offsets)
    points, elements, rarest = ([None] * len(sizes) for _ in range(3))
    for row in np.flatnonzero((sizes > 0) & (unshared_counts < prefix_lengths)):
        doc_slice = slice(offsets[row], offsets[row + 1])
        by_rarity = shingles.hashes[doc_slice][
            np.argsort(frequency_levels[doc_slice], kind="stable")
        ]
        elements[row] = shingles.hashes[doc_slice].tobytes()
        rarest[row] = by_rarity[unshared_counts[row] : prefix_lengths[row]].view(
            np.int64
        )
        points[row] = xxhash.xxh3_128_digest(elements[row])
    return pa.table(
        {
            "key": key_column(block["keys"]),
            "doc_id": id_column(block),
            "n_shingles": sizes,
            "point": pa.array(points, pa.binary()),
            "elements": pa.array(elements, pa.binary()),
            "rarest": pa.array(rarest, pa.list_(pa.int64())),
        }
    )
