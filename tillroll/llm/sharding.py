"""Partition ordered groups of rows into contiguous shards, minimizing the size of the largest shard.

Spark computes each group's offset with a distributed running sum. A capacity is feasible if filling the
shards greedily covers every group, and a binary search finds the smallest feasible capacity. Each greedy
step only needs the group containing one offset, so the search fetches a few small pages of boundaries
around the split points instead of collecting the whole groups table.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exists, expr, length, lit, struct

from tillroll.llm.support.documents import (
    doc_id,
    get_configured_session,
    text_bytes,
    text_digest,
    temp_column_name,
    with_struct_fields,
)
from tillroll.operators.joins import lookup_join
from tillroll.operators.running import running_sum, with_running_aggregates
from tillroll.sources.scratch import materialize, release

# Sizes are at least 1, so a page holds at most this many groups. Each fetch reads at most one page per shard.
PAGE_SIZE = 1 << 18


def shard_documents(
    docs: DataFrame, num_shards: int, columns: Sequence[Column | str] = ("*",)
) -> DataFrame:
    """Return each document's ``columns`` with its ``size``, zero-based ``shard`` and consecutive ``slot`` in that shard.

    The size is the text's UTF-8 byte length plus 1. Identical texts are grouped together, and null text is
    treated as empty. Groups are ordered by their minimum id, nulls first, and rows within a group by id.
    Duplicate rows each get their own slot. Shards are empty only if there are fewer groups than shards.
    """
    get_configured_session(docs)
    size = (length(text_bytes()).cast("long") + 1).alias("size")
    rows = materialize(
        docs.select(
            struct(*columns).alias("row"), doc_id(), size, text_digest().alias("digest")
        )
    )
    first_ids = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    sharded = minimax_shards(
        lookup_join(rows, first_ids, "digest", hot_in=rows),
        num_shards,
        ["first_id", "digest"],
        ["doc_id"],
    )
    release(rows)
    assignment_col = temp_column_name()
    return with_struct_fields(
        sharded.select("row.*", struct("size", "shard", "slot").alias(assignment_col)),
        col(assignment_col),
    ).drop(assignment_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows as Parquet to a new directory, partitioned by shard, with file names sorting in slot order."""
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def minimax_shards(
    rows: DataFrame, num_shards: int, group_by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, ordering by ``group_by`` then ``order``. ``size`` must be a positive integer."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    offset_col = temp_column_name()
    row_number_col = temp_column_name()
    with_offsets = with_running_aggregates(
        rows,
        [],
        [*group_by, *order],
        **{offset_col: running_sum(col("size")), row_number_col: running_sum(lit(1))},
    )
    groups = materialize(
        with_offsets.groupBy(struct(*group_by).alias("group"))
        .agg(
            F.min(offset_col).alias("start"),
            F.sum("size").alias("size"),
            F.min(row_number_col).alias("first_row"),
        )
        .drop("group")
    )
    starts = _Boundaries(groups).minimax_starts(num_shards)
    first_rows = sorted(
        row.first_row for row in groups.filter(col("start").isin(starts)).collect()
    )
    release(groups)

    def assign_shards(offsets: pa.Array, row_numbers: pa.Array) -> pa.Array:
        shard = (
            np.searchsorted(starts, offsets.to_numpy(), "right").astype(np.int32) - 1
        )
        return pa.StructArray.from_arrays(
            [shard, row_numbers.to_numpy() - np.take(first_rows, shard)],
            ["shard", "slot"],
        )

    return with_struct_fields(
        with_offsets,
        arrow_udf(assign_shards, "shard int, slot long")(offset_col, row_number_col),
    ).drop(offset_col, row_number_col)


class _Boundaries:
    """Paginated lookup of the ``start`` and ``size`` of materialized groups."""

    def __init__(self, groups: DataFrame):
        self._groups = groups
        self._total, self._largest = (
            value or 0 for value in groups.agg(F.sum("size"), F.max("size")).first()
        )
        self._starts = self._ends = np.empty(0, np.int64)

    def minimax_starts(self, num_shards: int) -> list[int]:
        """Return each shard's start offset. The mean shard size plus the largest group is always a feasible capacity."""
        mean_size = -(-self._total // num_shards)
        capacities = range(max(mean_size, self._largest), mean_size + self._largest + 1)

        def is_feasible(capacity: int) -> bool:
            return self._fill(capacity, num_shards)[-1] == self._total

        best_index = (
            0
            if is_feasible(capacities[0])
            else bisect_left(capacities, True, key=is_feasible)
        )
        return self._use_spare_shards(
            self._fill(capacities[best_index], num_shards), num_shards
        )[:-1]

    def _fill(self, capacity: int, num_shards: int) -> list[int]:
        """Greedily fill each shard with as many whole groups as fit and return the split points, starting at 0."""
        splits = [0]
        while len(splits) <= num_shards and splits[-1] < self._total:
            targets = range(splits[-1] + capacity, self._total, capacity)
            splits.append(
                self._group_across(targets[0], targets)[0] if targets else self._total
            )
        return splits

    def _use_spare_shards(self, splits: list[int], num_shards: int) -> list[int]:
        """Split the largest shards in two while unused shards remain, e.g. when one large group dictates the capacity."""
        previous_splits = None
        while len(splits) <= num_shards and splits != previous_splits:
            previous_splits, splits = splits, list(splits)
            shards_by_size = sorted(
                pairwise(previous_splits), key=lambda shard: shard[0] - shard[1]
            )
            midpoints = [(start + end) // 2 for start, end in shards_by_size]
            for (start, end), midpoint in zip(shards_by_size, midpoints):
                candidates = [
                    boundary
                    for boundary in self._group_across(midpoint, midpoints)
                    if start < boundary < end
                ]
                if candidates and len(splits) <= num_shards:
                    splits.append(
                        min(candidates, key=lambda boundary: abs(boundary - midpoint))
                    )
            splits.sort()
        return splits

    def _group_across(
        self, offset: int, prefetch_offsets: Iterable[int]
    ) -> tuple[int, int]:
        """Return the start and end of the group containing ``offset``. A cache miss loads the pages for all ``prefetch_offsets``."""
        index = np.searchsorted(self._ends, offset, "right")
        if index == len(self._ends) or self._starts[index] > offset:
            self._fetch(
                sorted(
                    {
                        prefetch_offset // PAGE_SIZE
                        for prefetch_offset in prefetch_offsets
                    }
                )
            )
            index = np.searchsorted(self._ends, offset, "right")
        return int(self._starts[index]), int(self._ends[index])

    def _fetch(self, pages: list[int]) -> None:
        first_page = expr(f"start div {PAGE_SIZE}")
        last_page = expr(f"(start + size - 1) div {PAGE_SIZE}")
        spans_page = (last_page - first_page > 1) & exists(
            lit(pages), lambda page: page.between(first_page, last_page)
        )
        page_groups = (
            self._groups.filter(
                first_page.isin(pages) | last_page.isin(pages) | spans_page
            )
            .toArrow()
            .sort_by("start")
        )
        self._starts = page_groups["start"].to_numpy()
        self._ends = self._starts + page_groups["size"].to_numpy()
