"""Exact deduplication by progressive refinement.

Documents are grouped by length, then by prefix hash. Only those that still collide are read again
and grouped by the SHA-256 of their full text. The text itself is never shuffled to find the groups.

Edge cases: null text is treated as the empty string. Fully identical rows count as duplicates, and
exactly one is kept. A null ``doc_id`` sorts last. Other columns are ignored, and empty input gives
an empty result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tillhouse.llm.bloom import BloomFilter
from tillhouse.llm.groups import with_group_totals
from tillhouse.llm.words import text_or_empty, without_whitespace
from tillhouse.sources.scratch import materialize

Normalizer = Callable[[Column], Column]

_PREFIX_CHARS = 64


def exact_duplicates(
    docs: DataFrame, normalize: Normalizer = without_whitespace
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and a ``kept`` flag for each row.

    Texts are duplicates if they are equal after ``normalize``. Each group keeps the text with the
    most code points before normalization, breaking ties by the smallest ``doc_id``.
    """
    candidate_filter = _build_candidate_filter(docs, normalize)
    unique_docs = candidate_filter.certain_misses(docs).select(
        "doc_id",
        col("doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        lit(True).alias("kept"),
    )
    return unique_docs.unionByName(
        _group_by_full_hash(candidate_filter.possible_hits(docs), normalize).drop("key")
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = without_whitespace
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns."""
    candidate_filter = _build_candidate_filter(docs, normalize)
    candidates = candidate_filter.possible_hits(docs)
    keys_to_keep = (
        _group_by_full_hash(candidates, normalize).filter("kept").select("key")
    )
    deduplicated = (
        candidates.select(_row_key(), struct("*").alias("row"))
        .join(keys_to_keep, "key", "left_semi")
        .dropDuplicates(["key"])
    )
    return candidate_filter.certain_misses(docs).union(deduplicated.select("row.*"))


def _build_candidate_filter(docs: DataFrame, normalize: Normalizer) -> BloomFilter:
    """Build a Bloom filter of the IDs of documents that collide on both length and prefix hash.

    A false positive only costs an extra hash, after which it forms a singleton group.
    """
    candidates = materialize(
        docs.select("doc_id", normalize(text_or_empty()).alias("text")).select(
            "doc_id",
            monotonically_increasing_id().alias("serial"),
            octet_length("text").alias("length"),
            xxhash64(substring("text", 1, _PREFIX_CHARS)).alias("prefix"),
        ),
        "outlines",
    )
    for keys in (["length"], ["length", "prefix"]):
        with_counts = with_group_totals(
            candidates, keys, "serial", alike=(F.sum, lit(1))
        )
        candidates = materialize(
            with_counts.filter(col("alike") > 1).drop("alike"), "survivors"
        )
    return BloomFilter(candidates, ["doc_id"])


def _group_by_full_hash(docs: DataFrame, normalize: Normalizer) -> DataFrame:
    sort_key = struct(
        (-length(text_or_empty())).alias("brevity"),
        isnull("doc_id").alias("nameless"),
        "doc_id",
        monotonically_increasing_id().alias("serial"),
    )
    digest = unhex(sha2(normalize(text_or_empty()), 256))
    hashed = materialize(
        docs.select(_row_key(), sort_key.alias("claim"), digest.alias("digest")),
        "digests",
    )
    grouped = with_group_totals(
        hashed,
        ["digest"],
        "claim",
        best=(F.min, col("claim")),
        group_size=(F.sum, lit(1)),
    )
    return grouped.select(
        "key",
        "key.doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("claim") == col("best")).alias("kept"),
    )


def _row_key() -> Column:
    """Return a join key that works even if ``doc_id`` is null or shared by different texts."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias("key")
