"""Approximate nearest neighbour search by cosine similarity.

A random projection tree, fitted on a sample, partitions the vector space into cells. Each cell's
vectors are hashed into shards of bounded size, and each shard is indexed by its own projection
forest. Queries are routed to their most promising cells and streamed through those shards' indexes.
Candidates from the leaves are scored exactly, and the top results from all shards are merged.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    xxhash64,
)

from tillhouse.llm.batches import (
    Batches,
    update_hashes,
    group_sorted_batches,
    counts_to_offsets,
    concat_ranges,
)
from tillhouse.llm.projection_forest import ProjectionForest
from tillhouse.operators.ranking import top_n_per_group

_MIN_CELL_SAMPLE_SIZE = 16
_SHARDS_PER_DIMENSION = 2**32


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    trees: int = 32,
    shard_rows: int = 16_384,
    sample_rows: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Both inputs have ``vec_id`` and
    ``embedding`` columns, and a query never matches its own id. The score is the cosine similarity
    in double precision, with ties broken by the smaller id. The number of cells and leaves to probe
    to reach ``recall`` is calibrated on the vectors themselves. The cells are fitted on about
    ``sample_rows`` vectors, but all vectors are indexed.

    Edge cases: a row is skipped if its id or vector is null, or if the vector is all zeros or
    contains a null or non-finite value. Only vectors of the same dimension are compared. Duplicate
    ids count once, with their highest score. Other columns are ignored, and either input may be
    empty.
    """
    if min(k, trees, shard_rows) < 1 or not 0 < recall <= 1:
        raise ValueError(
            "counts must be positive, and the recall above 0 and at most 1"
        )
    valid_vectors = _filter_valid_vectors(vectors)
    stride = vectors.count() // sample_rows + 1
    sample = valid_vectors.filter(pmod(xxhash64("vec_id"), stride) == 0).limit(
        2 * sample_rows
    )
    # Both cell routing and forest search can miss a neighbour, so each gets half the error budget.
    recall = (1 + recall) / 2
    routers = {
        dim: _ShardRouter(points, shard_rows / stride, k, recall, seed)
        for dim, _, points in _group_by_dimension(
            sample.toArrow()["embedding"].combine_chunks()
        )
    }
    fallback_router = _ShardRouter(
        np.zeros((0, 1)), shard_rows / stride, k, recall, seed
    )
    candidates = (
        valid_vectors.withColumn("asks", lit(False))
        .union(_filter_valid_vectors(queries).withColumn("asks", lit(True)))
        .transform(partial(_assign_shards, routers=routers, unsampled=fallback_router))
        .repartition("shard")
        .sortWithinPartitions("shard", "asks", "vec_id")
        .mapInArrow(
            partial(_search_shards, k=k, recall=recall, trees=trees, seed=seed),
            "query_id long, vec_id long, score double",
        )
        .repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    ranked = top_n_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = exists("embedding", lambda x: x != 0)
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_vectors.select(col("vec_id").cast("long"), "embedding")


class _ShardRouter:
    """Route vectors and queries to shards using cells fitted on ``sample``.

    ``per_shard`` is the number of sampled vectors that corresponds to one full shard. An oversized
    cell, such as one containing a heavily duplicated vector, is split across several shards.
    """

    def __init__(
        self, sample: np.ndarray, per_shard: float, k: int, recall: float, seed: int
    ):
        points = np.unique(sample, axis=0)
        self._tree = ProjectionForest(
            points, 1, seed, max(int(per_shard), _MIN_CELL_SAMPLE_SIZE)
        )
        self._visits = self._tree.leaves_needed(points, k, recall)
        cell_sizes = np.bincount(
            self._tree.home_leaves(sample), minlength=len(self._tree.nodes)
        )
        self._shard_counts = np.ceil(np.maximum(cell_sizes, 1) / per_shard).astype(
            np.int64
        )
        self._first_shards = counts_to_offsets(self._shard_counts)

    def homes(self, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the shard that indexes each vector."""
        cells = self._tree.home_leaves(vectors)
        id_hashes = update_hashes(ids.view(np.uint64), 0).view(np.int64)
        return self._first_shards[cells] + id_hashes % self._shard_counts[cells]

    def visits(self, query: np.ndarray) -> np.ndarray:
        """Return the shards to probe for ``query``."""
        cells = list(islice(self._tree.leaves(query), self._visits))
        return concat_ranges(self._first_shards[cells], self._shard_counts[cells])


def _assign_shards(
    rows: DataFrame, routers: dict[int, _ShardRouter], unsampled: _ShardRouter
) -> DataFrame:
    """Assign each vector a ``shard``, and replicate each query to every shard that it probes."""

    def route_batches(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            query_mask = batch["asks"].to_numpy(zero_copy_only=False)
            for dim, row_indices, vectors in _group_by_dimension(batch["embedding"]):
                router, is_query = routers.get(dim, unsampled), query_mask[row_indices]
                vector_indices, shard_offset = (
                    row_indices[~is_query],
                    dim * _SHARDS_PER_DIMENSION,
                )
                vector_shards = shard_offset + router.homes(
                    vectors[~is_query], ids[vector_indices]
                )
                yield batch.take(vector_indices).append_column(
                    "shards", _to_list_array(vector_shards[:, None])
                )
                query_shards = [
                    shard_offset + router.visits(query) for query in vectors[is_query]
                ]
                yield batch.take(row_indices[is_query]).append_column(
                    "shards", _to_list_array(query_shards)
                )

    schema = rows.withColumn("shards", lit(None).cast("array<long>")).schema
    return (
        rows.mapInArrow(route_batches, schema)
        .withColumn("shard", explode("shards"))
        .drop("shards")
    )


def _to_list_array(rows: Iterable[np.ndarray]) -> pa.Array:
    return pa.array(list(rows), pa.list_(pa.int64()))


def _search_shards(
    batches: Batches, k: int, recall: float, trees: int, seed: int
) -> Batches:
    for _, shard_batches in group_sorted_batches(batches, "shard"):
        index = None
        for is_query, group_batches in group_sorted_batches(shard_batches, "asks"):
            if not is_query:
                index = _ShardIndex(
                    pa.concat_batches(list(group_batches)), k, recall, trees, seed
                )
            elif index:
                yield from map(index.answer, group_batches)


class _ShardIndex:
    """Search index for one shard.

    Identical vectors are indexed as one point, so duplicates cannot displace other candidates.
    """

    def __init__(
        self, rows: pa.RecordBatch, k: int, recall: float, trees: int, seed: int
    ):
        self._k = k
        vectors = _unit_vectors(rows["embedding"])
        self._points, point_indices = np.unique(vectors, axis=0, return_inverse=True)
        point_indices, self._ids = np.unique(
            [point_indices.ravel(), rows["vec_id"].to_numpy()], axis=1
        )
        self._id_counts = np.bincount(point_indices)
        self._first_ids = counts_to_offsets(self._id_counts)
        self._forest = ProjectionForest(self._points, trees, seed)
        self._effort = self._forest.leaves_needed(self._points, k, recall)

    def answer(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        query_ids = queries["vec_id"].to_numpy()
        ids, scores = zip(
            *map(self._nearest, query_ids, _unit_vectors(queries["embedding"]))
        )
        repeated_query_ids = np.repeat(
            query_ids, [len(neighbour_ids) for neighbour_ids in ids]
        )
        return pa.record_batch(
            {
                "query_id": repeated_query_ids,
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )

    def _nearest(
        self, query_id: int, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_candidate = np.zeros(len(self._points), bool)
        leaves = islice(self._forest.leaves(query), self._effort)
        is_candidate[np.concatenate([self._forest.nodes[leaf] for leaf in leaves])] = (
            True
        )
        candidates = np.flatnonzero(is_candidate)
        # Use einsum because a matrix product may round identical vectors differently, breaking ties.
        scores = np.einsum("ij,j->i", self._points[candidates], query)
        top_n = self._k + 1
        is_top_n = scores >= np.sort(scores)[-top_n:][0]
        counts = np.minimum(self._id_counts[candidates[is_top_n]], top_n)
        ids = self._ids[concat_ranges(self._first_ids[candidates[is_top_n]], counts)]
        scores = np.repeat(scores[is_top_n], counts)
        order = np.lexsort([ids, -scores])
        order = order[ids[order] != query_id][: self._k]
        return ids[order], scores[order]


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(dimension, row indices, unit vectors)`` for each distinct embedding dimension."""
    dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(dims).tolist():
        row_indices = np.flatnonzero(dims == dim)
        yield dim, row_indices, _unit_vectors(embeddings.take(row_indices))


def _unit_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    vectors = np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
