import random
import zlib
from collections import defaultdict
from functools import cache

import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_docs_df,
    edge_case_docs,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows, collect_rows
from tillroll.llm import jobs, sharding
from tillroll.llm.sharding import shard_documents, write_shards


def smallest_capacity(sizes: list[int], n_shards: int) -> int:
    """Return the minimum size of the largest shard over all contiguous partitions, using dynamic programming."""

    @cache
    def min_capacity(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1 or start == len(sizes):
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:split]), min_capacity(split, remaining_shards - 1))
            for split in range(start + 1, len(sizes) + 1)
        )

    return min_capacity(0, n_shards)


def assert_optimal(rows: list[tuple], n_shards: int) -> None:
    """Assert that the ``(shard, slot, doc_id, text, size)`` rows form a valid assignment that minimizes the largest shard."""
    groups = defaultdict(list)
    sizes_by_shard = defaultdict(list)
    for shard, slot, doc_id, text, size in sorted(rows, key=lambda row: row[:2]):
        assert (
            slot == len(sizes_by_shard[shard])
            and size == len((text or "").encode()) + 1
        )
        sizes_by_shard[shard].append(size)
        groups[text or ""].append(
            (shard, float("-inf") if doc_id is None else doc_id, size)
        )
    assert sorted(sizes_by_shard) == list(range(min(n_shards, len(groups))))
    assert all(
        len({shard for shard, _, _ in group}) == 1 and group == sorted(group)
        for group in groups.values()
    )
    group_sizes = [sum(size for _, _, size in group) for group in groups.values()]
    assert max(map(sum, sizes_by_shard.values())) == smallest_capacity(
        group_sizes, n_shards
    )


def collect_shard_assignments(result) -> list[tuple]:
    return collect_rows(result, "shard", "slot", "doc_id", "text", "size")


@pytest.mark.parametrize("shards", [1, 7])
def test_minimizes_largest_shard_size(spread_spark, monkeypatch, shards):
    monkeypatch.setattr(sharding, "PAGE_SIZE", 64)
    rng = random.Random(shards)
    docs = [(n, "x" * int(rng.paretovariate(1) * 30)) for n in range(90)]
    rows = collect_shard_assignments(
        shard_documents(create_docs_df(spread_spark, docs), shards)
    )
    assert_optimal(rows, shards)
    assert list(dict.fromkeys(row[3] for row in sorted(rows))) == list(
        dict.fromkeys(text for _, text in docs)
    )


def test_skewed_duplicate_group_leaves_no_empty_shards(spread_spark):
    docs = [(n, "copy" if n % 3 == 0 else f"t{n:03}") for n in range(120)]
    assert_optimal(
        collect_shard_assignments(
            shard_documents(create_docs_df(spread_spark, docs), 8)
        ),
        8,
    )


def test_handles_edge_cases_with_more_shards_than_groups(spread_spark, out_dir):
    result = shard_documents(
        with_clashing_columns(create_docs_df(spread_spark, edge_case_docs())), 20
    )
    write_shards(result, out_dir)
    written_df = spread_spark.read.parquet(out_dir)
    assert_same_rows(collect_rows(written_df, "doc_id", "text"), edge_case_docs())
    assert_optimal(collect_shard_assignments(written_df), 20)
    assert_extra_columns_preserved(written_df, replaced=("size", "shard", "slot"))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(shard_documents(create_docs_df(spark, []), 8)) == []


def test_sample_corpus_produces_eight_balanced_shards(spark, sample_dir, sample_docs):
    result = jobs.balanced_shards(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    rows = result.collect()
    shard_sizes = defaultdict(int)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in sample_docs
    ]
    assert_same_rows([tuple(row)[:4] for row in rows], expected)
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert (
        sorted(shard_sizes) == list(range(8))
        and max(shard_sizes.values()) < 1.03 * sum(shard_sizes.values()) / 8
    )
