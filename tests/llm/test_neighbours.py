"""Tests for approximate nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, values
from tillhouse.llm import neighbours, queries
from tillhouse.llm.neighbours import nearest_neighbours
from tillhouse.llm.projection_forest import ProjectionForest
from tillhouse.sources.tables import create_literal_df


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "vec_id long, embedding array<double>")
    )


def measure_recall(results, vectors, k):
    """Return recall@k, asserting that the scores are exact and ranked in descending order."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in {row[0] for row in results}:
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -2
        _, ranks, ids, scores = map(
            list, zip(*(row for row in results if row[0] == query_id))
        )
        assert ranks == list(range(1, k + 1)) and scores == sorted(scores, reverse=True)
        assert scores == pytest.approx(cosines[ids], abs=1e-12)
        hits += len(set(ids) & set(np.argsort(-cosines)[:k]))
    return hits / len(results)


def test_recall_on_random_vectors_across_multiple_shards(spark):
    vectors = np.random.default_rng(1).normal(size=(18_000, 32))
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    results = values(
        nearest_neighbours(df, df.filter("vec_id % 200 = 0"), 5, shard_rows=7_000)
    )
    assert len(results) == 5 * 90 and measure_recall(results, vectors, 5) > 0.93


def test_clustered_vectors_need_few_shard_and_leaf_probes(spark):
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(200, 32)), 40, axis=0) + 0.2 * rng.normal(
        size=(8_000, 32)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    assert (
        ProjectionForest(points, 8, seed=0).leaves_needed(points, 5, recall=0.97) <= 16
    )
    router = neighbours._ShardRouter(points, per_shard=125, k=5, recall=0.98, seed=0)
    assert len(set(router.homes(points, np.arange(8_000)))) == 64
    assert len(router.visits(points[0])) <= 12

    df = make_embeddings_df(spark, enumerate(points.tolist()))
    query_df = df.filter("vec_id % 99 = 0")
    result_df = nearest_neighbours(df, query_df, 5, shard_rows=500, sample_rows=999)
    assert measure_recall(values(result_df), points, 5) > 0.93


def test_duplicate_vectors_are_spread_across_shards():
    points = np.concatenate([np.eye(8), np.repeat(np.eye(8)[:1], 2_000, axis=0)])
    router = neighbours._ShardRouter(points, per_shard=100, k=5, recall=0.98, seed=0)
    assert np.bincount(router.homes(points, np.arange(2_008))).max() < 150


def test_ties_among_duplicate_vectors_are_broken_by_smallest_id(spark):
    df = make_embeddings_df(
        spark, [(n, [0.3, 0.1, 0.7] if n % 3 else [1, -n, 0]) for n in range(900)]
    )
    result_df = nearest_neighbours(
        df, df.filter("vec_id IN (2, 899)"), 3, shard_rows=200
    )
    assert [row[2] for row in values(result_df)] == [1, 4, 5, 1, 2, 4]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [1, math.inf]]
    rows = [(1, [1, 0]), *2 * [(2, [1e300, 1e300])], (3, [-1e-300, 0]), (4, [1, 0, 0])]
    df = make_embeddings_df(
        spark, [*rows, (None, [1, 0]), *enumerate(invalid_vectors, 5)]
    )
    result_df = nearest_neighbours(df, df.filter("vec_id NOT IN (2, 3)"), 5)
    assert_same_rows(result_df.collect(), [(1, 1, 2, math.sqrt(0.5)), (1, 2, 3, -1.0)])


def test_returns_no_rows_when_either_input_is_empty(spark):
    df = make_embeddings_df(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = make_embeddings_df(spark, [])
    assert values(nearest_neighbours(df, empty_df, 1)) == []
    assert values(nearest_neighbours(empty_df, df, 1)) == []


def test_recall_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    embeddings = values(
        queries.read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    results = values(queries.nearest_neighbours(spark, data_dir))
    assert {row[0] for row in results} == {
        vec_id for vec_id, _ in embeddings if vec_id % 50 == 0
    }
    assert (
        measure_recall(results, np.array([vector for _, vector in embeddings]), 5)
        >= 0.9
    )
