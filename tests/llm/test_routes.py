import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    replace_words,
    create_docs_df,
    edge_case_docs,
    reference_similarity_clusters,
    reference_substring_dedup,
    random_text,
)
from tests.support.plans import executed_plan
from tests.support.tables import assert_same_rows, collect_rows
from tillroll.llm import bpe, jobs, prefix_doubling
from tillroll.llm.near_duplicates import similarity_clusters
from tillroll.llm.substring_dedup import with_repeats_removed
from tillroll.llm.support import blocks
from tillroll.llm.support.arrays import to_binary_array
from tillroll.llm.support.routes import DirectRoute, MessageBatch, RelayedRoute

DOCS = [
    *edge_case_docs(),
    *((100 + i, replace_words(random_text(i % 8, 150), [i])) for i in range(40)),
]


@pytest.fixture
def relays(monkeypatch):
    """Use small blocks and force relayed routing for all messages."""
    monkeypatch.setattr(blocks, "DIRECT_BLOCKS", 0)
    monkeypatch.setattr(blocks, "TEXT_BLOCK_BYTES", 4_000)
    monkeypatch.setattr(prefix_doubling, "BLOCK_POSITIONS", 4_000)


@pytest.mark.parametrize(
    "route",
    [DirectRoute("bucket", 4), RelayedRoute("bucket", 4, blocks=50, buckets=30)],
)
@pytest.mark.parametrize("sizes", [[], [1], [3, 0, 900, 1, 2] * 6])
def test_message_batch_round_trips(route, sizes):
    rng = np.random.default_rng(0)
    messages = pa.array([rng.bytes(4 * size) for size in sizes], pa.binary())
    sent = MessageBatch(
        rng.integers(2**62, size=len(sizes)), np.arange(len(sizes)), messages
    )
    received = route.unwrap(route.wrap(sent))
    assert pa.table(received.take(np.argsort(received.bucket))._asdict()) == pa.table(
        sent._asdict()
    )


def test_relayed_route_bounds_shuffle_rows_and_bytes_per_block_at_scale():
    rng = np.random.default_rng(0)
    route = RelayedRoute("bucket", 5, blocks=16_000_000, buckets=2_500**2)
    buckets = np.unique(rng.integers(route.buckets, size=1_200_000))
    single_item_messages = to_binary_array(
        np.frombuffer(rng.bytes(5 * len(buckets)), "V5"), np.arange(len(buckets) + 1)
    )
    rows = route.wrap(
        MessageBatch(np.full(len(buckets), 7), buckets, single_item_messages)
    )
    assert len(rows) == 2_500 and rows.nbytes < 9 * len(buckets)


@pytest.mark.usefixtures("relays")
def test_relayed_similarity_clusters_match_reference(spread_spark):
    assert_same_rows(
        collect_rows(similarity_clusters(create_docs_df(spread_spark, DOCS))),
        reference_similarity_clusters(DOCS),
    )


@pytest.mark.usefixtures("relays")
def test_relayed_substring_dedup_matches_reference(spread_spark):
    result = with_repeats_removed(create_docs_df(spread_spark, DOCS))
    columns = ("doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes")
    assert_same_rows(collect_rows(result, *columns), reference_substring_dedup(DOCS))


def test_relayed_bpe_matches_direct_with_two_extra_shuffles(
    spread_spark, tokenizer_dir, monkeypatch
):
    docs_df = create_docs_df(spread_spark, DOCS)
    ranks_path = f"{tokenizer_dir}/{jobs.MULTILINGUAL_RANKS}"
    direct_df = bpe.encode(docs_df, ranks_path, block_bytes=1)
    monkeypatch.setattr(blocks, "DIRECT_BLOCKS", 0)
    relayed_df = bpe.encode(docs_df, ranks_path, block_bytes=1)
    assert_same_rows(collect_rows(relayed_df), collect_rows(direct_df))
    assert [
        executed_plan(result).count("Exchange") for result in (direct_df, relayed_df)
    ] == [2, 4]
