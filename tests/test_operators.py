"""Tests comparing generic operators to brute-force results, with and without hot key splitting."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import assert_same_rows, time_at, event, make_staged_events, values
from tillhouse.analytics.merchandise import product_pagerank
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.ordered import Ordered, exact_median, as_of_join
from tillhouse.operators.skew import salted_join
from tillhouse.sources.tables import create_literal_df


def make_skewed_keys(rng, count):
    """Generate skewed keys: about half are 'hot', and null is also a hot key."""
    return rng.choices(["hot", None, *"abcdefghijklmnop"], [20, 4, *16 * [1]], k=count)


def max_partition_share(df):
    sizes = values(
        df.groupBy(spark_partition_id()).agg(F.count("result").alias("n")), "n"
    )
    return max(sizes) / sum(sizes)


@pytest.fixture
def plain_shuffles(configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_running_aggregates_match_brute_force(spark, either_slicing):
    rng = random.Random(1)
    rows = [
        (key, n, rng.choice([None, n % 17]))
        for n, key in enumerate(make_skewed_keys(rng, 400))
    ]
    expected, values_by_key = [], defaultdict(list)
    for key, n, value in rows:
        seen = values_by_key[key]
        expected.append(
            (key, n, value, (seen or [None])[-1], min(seen, default=None), sum(seen))
        )
        seen += [] if value is None else [value]
    rng.shuffle(rows)

    value = col("value")
    ordered = Ordered(
        create_literal_df(spark, rows, "key string, n int, value int"), ["key"], ["n"]
    )
    result = (
        ordered.last_before("last", value)
        .min_before("min", value)
        .sum_before("sum", value)
    )

    assert_same_rows(result.rows().collect(), expected)


def test_ordered_spreads_single_hot_key_across_partitions(
    spark, small_slices, plain_shuffles
):
    skewed_df = spark.range(5000).selectExpr("if(id >= 0, 'hot', 'other') AS key", "id")
    numbered_df = (
        Ordered(skewed_df, ["key"], ["id"]).sum_before("result", lit(1)).rows()
    )
    assert max_partition_share(numbered_df.filter("result = id")) < 0.3


def test_salted_join_spreads_hot_key_and_matches_regular_join(
    spark, small_slices, plain_shuffles
):
    keys = make_skewed_keys(random.Random(2), 2000)
    skewed_df = create_literal_df(spark, enumerate(keys), "n int, key string")
    lookup_rows = [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    lookup_df = create_literal_df(spark, lookup_rows, "key string, result int")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "left")
    assert values(joined_df) == values(skewed_df.join(lookup_df, "key", "left"))
    assert max_partition_share(joined_df) < 0.35


@pytest.mark.parametrize("forward", [False, True], ids=["backward", "forward"])
def test_as_of_join_matches_brute_force(spark, either_slicing, forward):
    rng = random.Random(3)
    tolerance = timedelta(minutes=3)

    def make_timestamped_rows():
        timestamps = [None, *(time_at(minutes=n) for n in range(0, 120, 3))]
        return [
            (key, rng.choice(timestamps), n)
            for n, key in enumerate(make_skewed_keys(rng, 150))
        ]

    def find_nearest_match(key, ts):
        distances = [
            (right_ts - ts if forward else ts - right_ts, n)
            for right_key, right_ts, n in right_rows
            if key and ts and right_ts and right_key == key
        ]
        return min(
            [d for d in distances if timedelta() <= d[0] <= tolerance], default=[None]
        )[-1]

    left_rows = make_timestamped_rows()
    right_rows = make_timestamped_rows()
    input_dfs = [
        create_literal_df(spark, r, "key string, at timestamp_ntz, n int")
        for r in (left_rows, right_rows)
    ]
    joined_df = as_of_join(*input_dfs, ["key"], "at", forward=forward, within=tolerance)
    assert values(joined_df, "n", "match.n") == [
        (n, find_nearest_match(key, ts)) for key, ts, n in left_rows
    ]


def test_weighted_medians_are_exact(spark, either_slicing):
    rng = random.Random(4)
    rows = [
        (key, float(rng.randrange(50)), rng.randrange(1, 4))
        for key in make_skewed_keys(rng, 200)
    ]
    values_by_key = defaultdict(list)
    for key, value, weight in rows:
        values_by_key[key] += weight * [value]
    counts_df = create_literal_df(
        spark, [*rows, ("a", None, 9)], "key string, value double, weight long"
    )
    medians_df = exact_median(counts_df, ["key"], "value", "weight")
    assert dict(medians_df.collect()) == {
        key: statistics.median(v) for key, v in values_by_key.items()
    }


def test_connected_components_handles_long_chains_and_large_stars(spark, small_slices):
    chain_nodes = random.Random(5).sample(range(40), 40)
    star_edges = [(199, leaf) for leaf in range(100, 160)]
    edges = [
        *itertools.pairwise(chain_nodes),
        *star_edges,
        (300, 301),
        (301, 300),
        (400, 400),
        (500, None),
    ]
    roots = dict(
        connected_components(create_literal_df(spark, edges, "a int, b int")).collect()
    )
    star_roots = dict.fromkeys([*range(101, 160), 199], 100)
    assert roots == {**dict.fromkeys(range(1, 40), 0), **star_roots, 301: 300}


def test_frequent_pairs_match_brute_force(spark, either_slicing):
    rng = random.Random(6)
    baskets = [
        rng.sample(range(60), size) for size in (60, 25, 25, 12, *40 * [1, 2, 3])
    ]
    item_counts = Counter(itertools.chain(*baskets))
    pair_counts = Counter(
        pair for items in baskets for pair in itertools.combinations(sorted(items), 2)
    )
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    pairs_df = find_frequent_pairs(
        create_literal_df(spark, basket_items, "basket int, item int"), block_items=4
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n > 1
    ]
    assert values(pairs_df) == sorted(expected)


def test_frequent_pairs_avoids_pair_explosion_for_large_basket(spark):
    large_basket_df = spark.range(200_000).selectExpr("0 AS basket", "id AS item")
    small_baskets_df = create_literal_df(
        spark, [(1, 5), (1, 6), (2, 7)], "basket int, item long"
    )
    assert values(find_frequent_pairs(large_basket_df.union(small_baskets_df))) == [
        (5, 6, 2, 2, 2)
    ]


def test_pagerank_matches_closed_form_solution(spark, small_slices):
    rng, num_nodes = random.Random(7), 16
    paths = [
        rng.choices([0, 0, 0, *range(10)], k=rng.randrange(1, 6)) for _ in range(60)
    ]
    paths += [[10], [1, 11], [12, 13, 12, 13], [14, 14], [15, 12]]
    events = [
        event(f"{session}-{step}", session_id=f"s{session}", product_id=f"p{node:02}")
        for session, path in enumerate(paths)
        for step, node in enumerate(path)
    ]
    events += [
        event("x", product_id=None),
        event("y", session_id=None),
        event("z", event_ts=None),
    ]
    transition_counts = np.zeros((num_nodes, num_nodes))
    for source, target in (pair for path in paths for pair in itertools.pairwise(path)):
        transition_counts[source, target] += source != target
    out_weights = np.where(
        transition_counts.any(axis=1, keepdims=True), transition_counts, 1
    )
    transition_matrix = (out_weights / out_weights.sum(axis=1, keepdims=True)).T
    expected_scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    _, incoming_counts, actual_scores = zip(
        *values(product_pagerank(make_staged_events(spark, events)))
    )

    assert list(incoming_counts) == transition_counts.sum(axis=0).tolist()
    assert list(actual_scores) == pytest.approx(expected_scores.tolist(), rel=1e-3)
    assert sum(actual_scores) == pytest.approx(1)
