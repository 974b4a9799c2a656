"""Near-duplicate detection using MinHash LSH, with a bounded number of candidate pairs.

1. Documents with identical shingle sets are collapsed to one representative, the smallest id.
2. Representatives whose signatures match on a band are assigned to the same LSH bucket.
3. Each bucket produces a star graph of candidate edges from its smallest id to every other member.
   Edges are verified against the full shingle sets, then merged into connected components.
4. A star misses a match between two members unless its centre is similar to both. If a bucket
   still spans several components, each member outside the largest one is paired with its nearest
   members in other components. Parity bitmaps prune most of these pairs with no false negatives.
   Truncated candidate lists get a higher limit on the next pass, so no match in a bucket is lost.

A pair exactly at the threshold shares no bucket with a probability of at most about 1 in 100,000.

Edge cases: text that is null or has no words has an empty shingle set and matches nothing. Texts
are never truncated. Rows with a null id have no result and are never dropped. Rows with the same
id are treated as one document that can match through any of its texts, and each gets a result.
Other columns are ignored, and empty input produces empty output.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.batches import (
    Batches,
    group_sorted_batches,
    limit_batch_bytes,
    slice_text_batches,
)
from tillhouse.llm.bloom import BloomFilter, sparse_join
from tillhouse.llm.groups import with_group_totals
from tillhouse.llm.minhash import ShingleSets, rows_per_band
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import HotKeys, salted_join
from tillhouse.sources.scratch import materialize

_INITIAL_CANDIDATE_LIMIT = 4
_CANDIDATE_LIMIT_GROWTH = 16
_EDGES_PER_TASK = 2**18


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    tile_rows: int = 512,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``similarity``.
    The smallest id in each connected component is its ``component_id`` and is the document kept.
    Each task compares about ``tile_rows`` by ``tile_rows`` members of a bucket at a time.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "a shingle needs a word, and the similarity must be above 0 and at most 1"
        )
    limit_batch_bytes(docs.sparkSession)
    threshold = Fraction(str(similarity))
    texts = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    sketches = _compute_sketches(texts, shingle_words, rows_per_band(similarity))
    members = _bucket_members(
        sketches.filter("doc_id = representative AND n_shingles > 0")
    )
    sets = _compute_shingle_sets(
        BloomFilter(members, ["doc_id"]).possible_hits(texts), shingle_words
    )
    roots = _cluster_verified_matches(members, sets, threshold, tile_rows).toDF(
        "representative", "root"
    )
    doc_representatives = sketches.select("doc_id", "n_shingles", "representative")
    component_id = coalesce("root", "representative")
    return salted_join(doc_representatives, roots, ["representative"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (col("doc_id") == component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs`` using :func:`near_duplicates`, preserving all columns."""
    duplicate_ids = (
        near_duplicates(docs, shingle_words, similarity)
        .filter("NOT kept")
        .select("doc_id")
    )
    return sparse_join(
        docs, materialize(duplicate_ids, "near-copies"), ["doc_id"], "left_anti"
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, band_width: int
) -> DataFrame:
    """Compute each document's ``n_shingles``, LSH ``buckets`` and ``representative`` id."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            sets = ShingleSets(batch["text"], shingle_words)
            yield pa.record_batch(
                [batch["doc_id"], sets.sizes, sets.digests(), sets.buckets(band_width)],
                ["doc_id", "n_shingles", "digest", "buckets"],
            )

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    sketches = materialize(texts.mapInArrow(sketch_batches, schema), "sketches")
    grouped = with_group_totals(
        sketches, ["digest"], "doc_id", first=(F.min, col("doc_id"))
    )
    representative = when(col("n_shingles") > 0, col("first")).otherwise(col("doc_id"))
    with_representatives = grouped.withColumn("representative", representative).drop(
        "digest", "first"
    )
    return materialize(with_representatives, "classes")


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return each ``doc_id`` in a non-singleton ``bucket``, with its minimum id as ``centre``."""
    entries = sketches.select(explode("buckets").alias("bucket"), "doc_id")
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("centre"), count("*").alias("size"))
        .filter(col("size") > 1)
        .drop("size")
    )
    shared_buckets = materialize(shared_buckets, "buckets")
    candidate_entries = materialize(
        BloomFilter(shared_buckets, ["bucket"]).possible_hits(entries), "entries"
    )
    return materialize(
        salted_join(candidate_entries, shared_buckets, ["bucket"]), "members"
    )


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            sets = ShingleSets(batch["text"], shingle_words)
            yield pa.record_batch(
                [batch["doc_id"], sets.sizes, sets.parities(), sets.members()],
                ["doc_id", "n_shingles", "parity", "shingles"],
            )

    schema = "doc_id long, n_shingles long, parity binary, shingles array<long>"
    return materialize(texts.mapInArrow(shingle_batches, schema), "shingles")


def _cluster_verified_matches(
    members: DataFrame, sets: DataFrame, threshold: Fraction, tile_rows: int
) -> DataFrame:
    """Return each ``node`` connected to a smaller id by verified edges, with its ``root``."""
    # The first pass compares each centre with its whole bucket, so later passes can skip centres.
    leaves = members.filter(col("doc_id") != col("centre"))
    roots = _find_components(
        _confirmed(leaves.select("centre", "doc_id"), sets, threshold)
    )
    candidate_limit = _INITIAL_CANDIDATE_LIMIT
    while True:
        candidates = _build_bucket_tiles(leaves, roots, sets, tile_rows).mapInArrow(
            partial(
                _cross_component_candidates, threshold=threshold, reach=candidate_limit
            ),
            "centre long, doc_id long, cut_short boolean",
        )
        candidates = materialize(candidates, "stars")
        if candidates.isEmpty():
            return roots
        edges = candidates.select(
            least("centre", "doc_id"), greatest("centre", "doc_id")
        )
        roots = _find_components(roots.union(_confirmed(edges, sets, threshold)))
        if candidates.filter("cut_short").isEmpty():
            return roots
        candidate_limit *= _CANDIDATE_LIMIT_GROWTH


def _confirmed(edges: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``edges`` whose exact Jaccard similarity is at least ``threshold``."""
    edges = edges_with_sets = materialize(edges.toDF("low", "high").distinct(), "edges")
    for endpoint in ("high", "low"):
        endpoint_sets = sets.select(
            col("doc_id").alias(endpoint), col("shingles").alias(f"{endpoint}_set")
        )
        edges_with_sets = HotKeys(edges, [endpoint]).join(
            edges_with_sets, endpoint_sets
        )
    # Jaccard test i / (a + b - i) >= t, rearranged so that the intersection is computed once.
    intersection_size = size(array_intersect("low_set", "high_set")).cast("long")
    total_size = size("low_set").cast("long") + size("high_set")
    numerator, denominator = threshold.as_integer_ratio()
    is_similar = intersection_size * (denominator + numerator) >= total_size * numerator
    return materialize(
        edges_with_sets.filter(is_similar).select("low", "high"), "links"
    )


def _find_components(edges: DataFrame) -> DataFrame:
    """Find connected components, first contracting edges per partition to reduce global passes."""
    num_partitions = edges.count() // _EDGES_PER_TASK + 1
    contracted = edges.repartition(num_partitions).mapInArrow(
        _contract_local_edges, "node long, root long"
    )
    return connected_components(contracted)


def _contract_local_edges(batches: Batches) -> Batches:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(
        np.concatenate(endpoints, axis=1), return_inverse=True
    )
    src, dst = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    yield pa.record_batch([nodes, nodes[roots]], ["node", "root"])


def _build_bucket_tiles(
    leaves: DataFrame, roots: DataFrame, sets: DataFrame, tile_rows: int
) -> DataFrame:
    """Split multi-component buckets into tiles, each pairing a centre block with a member block."""
    labelled = leaves.join(roots, col("doc_id") == col("node"), "left").select(
        "bucket", "doc_id", coalesce("root", "doc_id").alias("component")
    )
    row_count = col("count")
    multi_component_buckets = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("component", struct(row_count, "component")).alias("largest"),
            ceil((F.sum(row_count) - F.max(row_count)) / tile_rows).alias(
                "centre_blocks"
            ),
            ceil(F.sum(row_count) / tile_rows).alias("member_blocks"),
        )
        .filter(col("centre_blocks") > 0)
    )

    def assign_tiles(
        is_centre: bool, own_count_col: str, other_count_col: str
    ) -> Column:
        own_block = pmod(xxhash64("doc_id"), col(own_count_col))

        def build_assignment(other_block: Column) -> Column:
            tile = xxhash64(
                "bucket",
                *((own_block, other_block) if is_centre else (other_block, own_block)),
            )
            return struct(tile.alias("tile"), lit(is_centre).alias("is_centre"))

        return transform(sequence(lit(0), col(other_count_col) - 1), build_assignment)

    member_tiles = assign_tiles(False, "member_blocks", "centre_blocks")
    all_tiles = concat(
        member_tiles, assign_tiles(True, "centre_blocks", "member_blocks")
    )
    assignments = when(col("component") == col("largest"), member_tiles).otherwise(
        all_tiles
    )
    return (
        HotKeys(leaves, ["bucket"])
        .join(labelled, multi_component_buckets)
        .join(sets, "doc_id")
        .select("doc_id", "component", "n_shingles", "parity", inline(assignments))
        .repartition("tile")
        .sortWithinPartitions("tile")
    )


def _cross_component_candidates(
    batches: Batches, threshold: Fraction, reach: int
) -> Batches:
    """Yield edges from each centre to its ``reach`` nearest candidates in other components."""
    tolerance = (1 - threshold) / (1 + threshold)
    for _, tile_batches in group_sorted_batches(batches, "tile"):
        tile = pa.concat_batches(list(tile_batches))
        ids, components, sizes = (
            tile[c].to_numpy() for c in ("doc_id", "component", "n_shingles")
        )
        bitmaps = b"".join(tile["parity"].to_numpy(zero_copy_only=False))
        parities = np.frombuffer(bitmaps, np.uint64).reshape(len(tile), -1)
        is_centre = tile["is_centre"].to_numpy(zero_copy_only=False)
        edges = []
        for centre in np.flatnonzero(is_centre):
            others = np.flatnonzero(~is_centre & (components != components[centre]))
            hamming_distances = np.bitwise_count(
                parities[others] ^ parities[centre]
            ).sum(1, dtype=np.int64)
            lower_bounds = np.maximum(
                hamming_distances, abs(sizes[others] - sizes[centre])
            )
            total_sizes = sizes[others] + sizes[centre]
            is_candidate = (
                lower_bounds * tolerance.denominator
                <= total_sizes * tolerance.numerator
            )
            candidate_ids = ids[others[is_candidate]]
            candidate_ids = candidate_ids[
                np.lexsort([candidate_ids, lower_bounds[is_candidate]])
            ]
            edges += [
                (ids[centre], doc_id, len(candidate_ids) > reach)
                for doc_id in candidate_ids[:reach]
            ]
        if edges:
            yield pa.record_batch(list(zip(*edges)), ["centre", "doc_id", "cut_short"])
