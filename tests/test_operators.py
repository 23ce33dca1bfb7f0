"""Check the generic operators against brute-force results on skewed data spread over multiple tasks."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from tests.support.tables import assert_same_rows, collect_rows
from tillroll.operators.as_of import MAX_SHORT_HISTORY_VERSIONS, as_of_join
from tillroll.operators.pairs import (
    MAX_NARROW_BASKET_SIZE,
    OUTLIER_BASKET_SIZE,
    PairCounter,
    top_pairs,
)
from tillroll.operators.ranking import exact_percentiles
from tillroll.operators.running import (
    running_last,
    running_max,
    running_sum,
    with_running_aggregates,
)
from tillroll.operators.similarity import generate_candidate_pairs, find_similar_pairs
from tillroll.sources.scratch import materialize


def stored(spark, rows, schema):
    return materialize(spark.createDataFrame(rows, schema).coalesce(2))


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return stored(spark, rows, "basket bigint, item bigint")


def pair_counts(baskets):
    return Counter(pair for items in baskets for pair in combinations(sorted(items), 2))


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_carry_across_slices(spread_spark, keys):
    rng = random.Random(1)
    # The long run of nulls forces a value to be carried forward through all-null slices.
    rows = [
        (
            rng.choice(["hot"] * 6 + [None] * 3 + ["a", "z"]),
            position,
            None if 50 < position < 350 else rng.randint(-9, 9),
        )
        for position in range(400)
    ]
    expected, values_by_key = [], defaultdict(list)
    for key, position, value in rows:
        seen = values_by_key[key if keys else None]
        expected.append(
            (
                key,
                position,
                value,
                sum(seen),
                max(seen, default=None),
                seen[-1] if seen else None,
            )
        )
        seen.extend([] if value is None else [value])

    df = stored(spread_spark, rows, "key string, place int, value int")
    value = col("value")
    result_df = with_running_aggregates(
        df,
        keys,
        ["place"],
        total=running_sum(value),
        top=running_max(value),
        last=running_last(value),
    )
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize(
    "keys", [[*range(40), None], [0, 0, 0, 1, None]], ids=["even", "hot"]
)
def test_running_aggregates_match_with_and_without_slicing(spread_spark, keys):
    rng = random.Random(6)
    rows = [
        (rng.choice(keys), position, rng.choice([None, position]))
        for position in range(300)
    ]
    df = stored(spread_spark, rows, "key int, place int, value int")
    value = col("value")
    aggregates = {
        "total": running_sum(value),
        "top": running_max(value),
        "last": running_last(value),
    }

    always_sliced_df = with_running_aggregates(df, ["key"], ["place"], **aggregates)
    assert_same_rows(
        collect_rows(
            with_running_aggregates(df, ["key"], ["place"], hot_in=df, **aggregates)
        ),
        collect_rows(always_sliced_df),
    )


def test_exact_percentiles_use_nearest_rank(spread_spark):
    rng = random.Random(2)
    groups = {
        "hot": [rng.choice([7, rng.randint(-99, 99)]) for _ in range(500)],
        None: [3],
        "two": [2, 1],
    }
    df = stored(
        spread_spark,
        [(key, v) for key, values in groups.items() for v in values],
        "key string, value int",
    )
    percentiles = (1, 50, 99, 100)
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[-(-percentile * len(values) // 100) - 1]
                for percentile in percentiles
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        collect_rows(
            exact_percentiles(df, ["key"], "value", {f"p{p}": p for p in percentiles})
        ),
        expected,
    )


def test_as_of_join_handles_short_and_long_histories(spread_spark):
    rng = random.Random(3)
    keys = ["busy"] * (6 * MAX_SHORT_HISTORY_VERSIONS) + ["calm"] * 8 + [None] * 3
    versions = [
        (key, rng.choice([None, *range(10, 200)]), serial)
        for serial, key in enumerate(keys)
    ]
    facts = [
        (rng.choice(["busy", "calm", "new", None]), rng.choice([None, *range(210)]))
        for _ in range(400)
    ] * 2

    def get_effective_version(key, at):
        matches = (
            v[1:]
            for v in versions
            if None not in (key, at, v[1]) and v[0] == key and v[1] <= at
        )
        return max(matches, default=(None, None))

    joined_df = as_of_join(
        stored(spread_spark, facts, "key string, at int"),
        stored(spread_spark, versions * 2, "key string, since int, serial int"),
        ["key"],
        at="at",
        since="since",
        tiebreak="serial",
    )
    assert_same_rows(
        collect_rows(joined_df),
        [(*fact, *get_effective_version(*fact)) for fact in facts],
    )


@pytest.mark.parametrize("min_baskets", [1, 2, 4])
def test_pair_counts_are_exact_across_narrow_and_wide_baskets(
    spread_spark, min_baskets
):
    rng = random.Random(4)
    basket_sizes = [1, 2, 3, 5] * 20 + [
        MAX_NARROW_BASKET_SIZE,
        MAX_NARROW_BASKET_SIZE + 1,
        60,
        60,
        75,
        90,
        100,
    ]
    baskets = [rng.sample(range(100), size) for size in basket_sizes]
    frequent = {
        pair: count
        for pair, count in pair_counts(baskets).items()
        if count >= min_baskets
    }

    counter = PairCounter(create_basket_items_df(spread_spark, baskets), min_baskets)
    pairs_df = materialize(counter.frequent_pairs())
    assert_same_rows(
        collect_rows(pairs_df), [(*pair, count) for pair, count in frequent.items()]
    )
    assert_same_rows(
        collect_rows(counter.baskets_of(pairs_df), "basket", "item1", "item2"),
        [
            (n, *pair)
            for n, items in enumerate(baskets)
            for pair in combinations(sorted(items), 2)
            if pair in frequent
        ],
    )


@pytest.mark.parametrize(
    "widest", [2 * MAX_NARROW_BASKET_SIZE, OUTLIER_BASKET_SIZE + 1]
)
def test_pair_counts_are_exact_when_wide_baskets_are_rare(spark, widest):
    rng = random.Random(7)
    baskets = [
        rng.sample(range(60), size) for size in [3] * 200 + [MAX_NARROW_BASKET_SIZE + 1]
    ] + [range(widest)]
    frequent = [
        (*pair, count) for pair, count in pair_counts(baskets).items() if count >= 3
    ]
    assert_same_rows(
        collect_rows(
            PairCounter(create_basket_items_df(spark, baskets), 3).frequent_pairs()
        ),
        frequent,
    )


def test_top_pairs_counts_distinct_eligible_rows_per_scope(spark):
    shops = {
        "settled": [[1, 2, 3, 4]] * 5 + [[item, item + 1] for item in range(10, 90)],
        "rare items win": [[item] for item in range(40)] * 9
        + [[0, 1, 3], [0, 1, 3]]
        + [[77, 78]] * 3,
        "wide": [range(70), range(69, 140), range(60, 100), [5, 130]],
        "no pair twice": [[item, 200 - item] for item in range(60)],
    }
    rows = [
        (shop, n, item)
        for shop, baskets in shops.items()
        for n, items in enumerate(baskets)
        for item in items
    ]
    basket_items_df = stored(
        spark, rows + rows[::3], "shop string, basket int, item int"
    )
    expected = []
    for shop, baskets in shops.items():
        counts = pair_counts({*items} - {2} for items in baskets)
        expected += [
            (shop, *pair, counts[pair])
            for pair in sorted(counts, key=lambda pair: (-counts[pair], pair))[:3]
        ]

    result_df = top_pairs(
        basket_items_df, 3, ["shop"], eligible=lambda df: df.filter("item != 2")
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_full_catalog_basket_is_counted_without_enumerating_pairs(spark):
    # Enumerating every pair would produce twenty billion rows.
    catalog_basket_df = spark.range(200_000).select(lit(99).cast("bigint"), "id")
    basket_items_df = materialize(
        create_basket_items_df(spark, [[1, 2], [1, 2], [150_000, 7]]).union(
            catalog_basket_df
        )
    )

    assert_same_rows(
        collect_rows(PairCounter(basket_items_df, 2).frequent_pairs()),
        [(1, 2, 3), (7, 150_000, 2)],
    )
    assert collect_rows(top_pairs(basket_items_df, 4)) == [
        (1, 2, 3),
        (7, 150_000, 2),
        (0, 1, 1),
        (0, 2, 1),
    ]


@pytest.mark.parametrize(
    "baskets",
    [
        pytest.param(
            [[1, 2, 3, 4]] * 5 + [[item, item + 1] for item in range(10, 90)],
            id="commonest items win",
        ),
        pytest.param(
            [[item] for item in range(40)] * 9
            + [[0, 1, 2], [0, 1, 2]]
            + [[77, 78]] * 3,
            id="rare items win",
        ),
        pytest.param([[item, 200 - item] for item in range(60)], id="no pair twice"),
        pytest.param(
            [[item, item + 1, item + 2] for item in range(0, 90, 3)],
            id="one small basket wins",
        ),
        pytest.param([[1], [2]], id="no pair"),
    ],
)
def test_top_pairs_matches_brute_force_ranking(spark, baskets):
    ranked = sorted(
        pair_counts(baskets).items(), key=lambda entry: (-entry[1], entry[0])
    )
    assert collect_rows(top_pairs(create_basket_items_df(spark, baskets), 3)) == [
        (*pair, count) for pair, count in ranked[:3]
    ]


def test_finds_similar_pairs_when_some_members_are_in_every_set(spread_spark):
    rng = random.Random(5)
    pools = [range(start, start + 30) for start in range(0, 1200, 30)]
    sets = {
        item: {-1, -2, *rng.sample(pools[item // 6], rng.randint(5, 14))}
        for item in range(240)
    }
    expected_overlaps = {
        (a, b): len(sets[a] & sets[b])
        for a, b in combinations(sets, 2)
        if min(len(sets[a]), len(sets[b])) >= 10
        and 4 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])
    }
    sets_df = stored(
        spread_spark,
        [(item, m) for item, members in sets.items() for m in members],
        "item int, member int",
    )

    actual = collect_rows(find_similar_pairs(sets_df, 10, 0.25))
    assert (
        len({row[:2] for row in actual}) == len(actual) == len(expected_overlaps) > 50
    )
    for a, b, overlap, similarity in actual:
        assert overlap == expected_overlaps[a, b]
        assert similarity == pytest.approx(overlap / len(sets[a] | sets[b]))


@pytest.mark.parametrize("broad_members", [6, 11])
def test_candidate_pairs_scale_linearly_when_some_members_are_in_every_set(
    spark, broad_members
):
    def count_candidates(num_items: int) -> int:
        positions_df = spark.range(num_items * 30).selectExpr(
            "id div 30 AS item", "id % 30 AS place"
        )
        member_expr = f"if(place < {broad_members}, -1 - place, pmod(xxhash64(item, place), {num_items * 10}))"
        sets_df = materialize(
            positions_df.selectExpr("item", f"{member_expr} AS member").distinct()
        )
        return generate_candidate_pairs(sets_df, 10, 0.25).count()

    small_count = count_candidates(1000)
    large_count = count_candidates(4000)
    assert large_count < 4.4 * small_count and large_count < 40 * 4000


@pytest.mark.parametrize("threshold", [0.1, 0.25, 0.6])
def test_finds_all_similar_pairs_across_set_sizes(spread_spark, monkeypatch, threshold):
    monkeypatch.setattr("tillroll.operators.similarity.ITEMS_PER_TILE", 7)
    rng = random.Random(3)
    sets = [
        set(rng.sample(range(40), rng.choice([1, 2, 4, 8, 16, 30]))) for _ in range(70)
    ]
    rows = [(item, member) for item, members in enumerate(sets) for member in members]
    result_df = find_similar_pairs(
        stored(spread_spark, rows, "item int, member int"), 1, threshold
    )
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(70), 2)
    )
    expected = [
        (a, b, overlap, overlap / union_size)
        for a, b, overlap, union_size in pairs
        if overlap / union_size >= threshold
    ]
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("threshold", [0.1, 0.25, 0.6])
def test_shared_members_are_counted_once_regardless_of_frequency(
    spread_spark, monkeypatch, threshold
):
    rng = random.Random(5)
    sets = [
        set(rng.sample(range(40), rng.choice([1, 2, 4, 8, 16, 30]))) for _ in range(70)
    ]
    rows = [(item, member) for item, members in enumerate(sets) for member in members]
    frequencies = sorted(Counter(member for _, member in rows).values())
    monkeypatch.setattr(
        "tillroll.operators.similarity.NARROW_MEMBER",
        frequencies[len(frequencies) // 2],
    )
    result_df = find_similar_pairs(
        stored(spread_spark, rows, "item int, member int"), 2, threshold
    )
    eligible_items = [item for item, members in enumerate(sets) if len(members) >= 2]
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(eligible_items, 2)
    )
    expected = [
        (a, b, overlap, overlap / union_size)
        for a, b, overlap, union_size in pairs
        if overlap / union_size >= threshold
    ]
    assert_same_rows(collect_rows(result_df), expected)
