import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.support.plans import staged_tables
from tests.support.tables import assert_same_rows, line, make_order, query, collect_rows
from tillroll.operators.communities import modularity_communities
from tillroll.operators.components import connected_components
from tillroll.operators.pagerank import weighted_pagerank
from tillroll.plans.baskets import copurchase_pagerank, product_communities

LINKS = """
    WITH baskets AS (
        SELECT DISTINCT order_id, product_id
        FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
        WHERE status IN ('paid', 'shipped'))
    SELECT a.product_id, b.product_id, count(*)
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL HAVING count(*) >= 2
"""


def assert_solves_pagerank(rows, edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = weight
    exact_scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(nodes), 0.15),
    )

    actual_nodes, degrees, scores = zip(*sorted(rows))
    assert list(actual_nodes) == nodes
    assert list(degrees) == list((weights > 0).sum(axis=0))
    assert list(scores) == pytest.approx(list(exact_scores), rel=0.01)


def modularity(edges, community):
    volume = Counter()
    for a, b, weight in edges:
        volume[community[a]] += weight
        volume[community[b]] += weight
    internal_weight = sum(
        2 * weight for a, b, weight in edges if community[a] == community[b]
    )
    return internal_weight / volume.total() - sum(
        (degree_sum / volume.total()) ** 2 for degree_sum in volume.values()
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(1000, 1300), 300)
    edges = [
        *pairwise(chain),
        *((50, leaf) for leaf in range(10, 200)),
        (7, 7),
        (2, 1),
        (1, 2),
    ]
    expected = [
        *((n, 1000) for n in chain),
        *((n, 10) for n in range(10, 200)),
        (7, 7),
        (1, 1),
        (2, 1),
    ]
    assert_same_rows(
        collect_rows(
            connected_components(spark.createDataFrame(edges, "a int, b int"))
        ),
        expected,
    )


def test_connected_components_merge_across_partitions(spread_spark):
    rng = random.Random(2)
    # IDs that differ only after a NUL character must remain distinct.
    chains = [
        [f"{prefix}\0{i:02d}" for i in rng.sample(range(40), 40)]
        for prefix in ("", "é", "z")
    ]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    components_df = connected_components(
        spread_spark.createDataFrame(edges, "a string, b string")
    )
    assert_same_rows(
        collect_rows(components_df),
        [(node, min(chain)) for chain in chains for node in chain],
    )


def test_pagerank_is_within_tolerance_on_slowly_converging_graph(spark):
    star = [(0, leaf, 1 + leaf % 5) for leaf in range(1, 300)]
    chain = [(a, b, 1 + a % 2 * 500) for a, b in pairwise(range(299, 340))]
    edges_df = spark.createDataFrame(star + chain, "a int, b int, weight int")
    assert_solves_pagerank(
        collect_rows(weighted_pagerank(edges_df, 0.85, 0.01)), star + chain
    )


def test_product_pagerank_solves_the_linear_system(spark, sample_dir):
    assert_solves_pagerank(
        collect_rows(copurchase_pagerank(spark, sample_dir)), query(sample_dir, LINKS)
    )


def test_hub_node_does_not_merge_planted_communities(spark):
    cliques = [range(start, start + 6) for start in range(10, 110, 10)]
    clique_edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    hub_edges = [(999, node, 4) for clique in cliques for node in clique]

    community = dict(
        modularity_communities(
            spark.createDataFrame(clique_edges + hub_edges, "a int, b int, w int")
        ).collect()
    )
    assert [{community[node] for node in clique} for clique in cliques] == [
        {clique[0]} for clique in cliques
    ]


def test_product_communities_cover_all_nodes_and_exceed_category_modularity(
    spark, sample_dir
):
    edges = query(sample_dir, LINKS)
    rows = collect_rows(product_communities(spark, sample_dir))
    community = {product: community_id for product, community_id, _ in rows}
    categories = dict(
        query(sample_dir, "SELECT product_id, category FROM shop_products")
    )

    all_edges = query(sample_dir, LINKS.replace(">= 2", ">= 1"))
    assert sorted(row[0] for row in rows) == sorted(
        {node for edge in all_edges for node in edge[:2]}
    )
    assert {(community_id, size) for _, community_id, size in rows} == set(
        Counter(community.values()).items()
    )
    assert modularity(edges, community) > max(0.5, modularity(edges, categories))


def test_product_without_strong_edges_joins_community_of_copurchased_products(
    spark, land
):
    baskets = [[2, 3], [2, 3], [4, 5], [4, 5], [1, 2, 3, 4], [6, 7], [8]]
    input_dir = land(
        products=[{"product_id": product} for product in range(1, 9)],
        orders=[make_order(order_id) for order_id in range(len(baskets))],
        order_items=[
            line(order_id, product)
            for order_id, products in enumerate(baskets)
            for product in products
        ],
    )
    expected = [
        (product, members[0], len(members))
        for members in ([1, 2, 3], [4, 5], [6, 7])
        for product in members
    ]
    assert_same_rows(collect_rows(product_communities(spark, input_dir)), expected)


@pytest.mark.parametrize("job", [copurchase_pagerank, product_communities])
def test_empty_graph_returns_no_rows(spark, empty_dir, job):
    assert collect_rows(job(spark, empty_dir)) == []


def test_community_detection_runs_enough_levels_for_long_ring(spark):
    # Stopping after two levels gives communities of about five nodes and modularity near 0.8. The optimal size is 24.
    ring = [(node, (node + 1) % 600, 1) for node in range(600)]
    staged_before = staged_tables(spark)
    community = dict(
        modularity_communities(
            spark.createDataFrame(ring, "a int, b int, w int").coalesce(1)
        ).collect()
    )
    assert modularity(ring, community) > 0.9
    assert len(staged_tables(spark) - staged_before) == 1
