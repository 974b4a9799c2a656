"""Substring deduplication: remove passages seen in earlier documents, using an FM-index per shard.

Searching every document against every shard would be quadratic in the corpus size. Instead, each
window of words is routed by its anchor (minimizer), the minimum hash of its shorter word n-grams.
Identical windows have the same anchor, and the first document containing an anchor is its owner.
Each shard indexes the passages of a subset of owners. Other documents' passages with the same
anchors are streamed against that index, and their matching statistics give the repeated intervals.

A window can have the same anchor as the owner's without matching it in full. These few windows are
searched again against each other, using the whole window as the anchor, until none remain. Hashes
are only used for routing: matches compare the actual words, so the result is exact.

Edge cases: null text is treated as empty, and long texts are never truncated. Passages repeated
only within one document are kept. Rows with a null id are neither searched nor modified. Rows with
the same id are each compared against smaller ids, not against each other. Other columns are
ignored, and empty input gives an empty result.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.batches import (
    Batches,
    run_start_mask,
    group_sorted_batches,
    counts_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from tillhouse.llm.bloom import BloomFilter, sparse_join
from tillhouse.llm.fm_index import SEPARATOR, FmIndex
from tillhouse.llm.words import Words
from tillhouse.operators.skew import HotKeys
from tillhouse.session import get_partition_count
from tillhouse.sources.scratch import materialize, materialized

_PROBES_PER_REPLICA = 64
_DOC_KEYS = ["doc_id", "text_hash"]
_PASSAGE_KEYS = ["doc_id", "passage"]


def repeated_spans(
    docs: DataFrame, window: int = 50, shard_words: int = 2**19
) -> DataFrame:
    """Return the maximal spans covered by repeated windows, as ``doc_id``, ``start`` and ``stop``.

    A window is ``window`` consecutive words, and is repeated if it also occurs in a document with a
    smaller id. Positions are zero-based word offsets, and ``stop`` is exclusive. Each shard indexes
    and searches about ``shard_words`` words.
    """
    return _find_repeated_spans(_with_text_hash(docs), window, shard_words).drop(
        "text_hash"
    )


def remove_repeated_spans(
    docs: DataFrame, window: int = 50, shard_words: int = 2**19
) -> DataFrame:
    """Remove the spans found by :func:`repeated_spans` from each row's text.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, which holds the remaining words
    joined by single spaces.
    """
    spans = collect_list(struct("start", "stop")).alias("spans")
    texts = _with_text_hash(docs)
    doc_spans = materialize(
        _find_repeated_spans(texts, window, shard_words).groupBy(_DOC_KEYS).agg(spans),
        "spans",
    )
    with_spans = sparse_join(texts, doc_spans, _DOC_KEYS, "left")
    return with_spans.mapInArrow(
        _remove_spans, "doc_id long, n_words long, n_removed long, text string"
    )


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )


def _find_repeated_spans(texts: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Iteratively search passages for repeated spans, starting with the full texts.

    ``origin`` is the word offset of a passage within its document.
    """
    if window < 1:
        raise ValueError("a window needs a word")
    passages = texts.dropna().withColumn("origin", lit(0))
    anchor_words, match_dfs = max(1, window // 2), []
    while True:
        passages = passages.withColumn("passage", xxhash64("text_hash", "origin"))
        shards = _shard_passages(
            passages, _build_routes(passages, window, anchor_words), window, shard_words
        )
        schema = "doc_id long, text_hash long, start int, stop int, text string"
        intervals = materialize(
            shards.mapInArrow(partial(_search_shards, window=window), schema), "spans"
        )
        match_dfs.append(intervals.filter(col("text").isNull()).drop("text"))
        passages = intervals.dropna().select(
            *_DOC_KEYS, "text", col("start").alias("origin")
        )
        if passages.isEmpty():
            return _merge_spans(reduce(DataFrame.union, match_dfs), _DOC_KEYS)
        anchor_words = window


def _build_routes(passages: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return the window ranges (``start`` to ``stop``) whose shared anchors have the same ``owner``.

    A hot anchor is indexed in several ``replicas``, and its lookups are spread across them.
    """
    anchor_runs = passages.mapInArrow(
        partial(_extract_anchors, window=window, anchor_words=anchor_words),
        "doc_id long, passage long, start int, windows int, anchor long",
    )
    # Round up to a power of four so adjacent anchors usually get the same replica count and their
    # windows are routed together.
    replicas = F.pow(4, ceil(log(4.0, col("readers") / _PROBES_PER_REPLICA)))
    with materialized(anchor_runs) as anchors:
        shared_anchors = materialize(
            anchors.groupBy("anchor")
            .agg(F.min("doc_id").alias("owner"), count("*").alias("readers"))
            .filter(col("readers") > 1)
            .select("anchor", "owner", ceil(replicas).alias("replicas")),
            "anchors",
        )
        candidates = BloomFilter(shared_anchors, ["anchor"]).possible_hits(anchors)
        with_owner = HotKeys(anchors, ["anchor"]).join(candidates, shared_anchors)
        runs = with_owner.withColumn("stop", col("start") + col("windows"))
        return materialize(
            _merge_spans(runs, [*_PASSAGE_KEYS, "owner", "replicas"]), "routes"
        )


def _merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping and adjacent spans for each key (gaps and islands)."""
    window_spec = Window.partitionBy(*keys).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", when(prev_max_stop >= col("start"), 0).otherwise(1))
        .withColumn("island", F.sum("opens").over(window_spec))
        .groupBy(*keys, "island")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("island")
    )


def _shard_passages(
    passages: DataFrame, routes: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Partition and sort each route's text by ``shard``, with the passages to index first."""
    (total_words,) = routes.agg(
        zeroifnull(F.sum(col("stop") - col("start") + window))
    ).first()
    shard_count = max(
        total_words // shard_words + 1, get_partition_count(routes.sparkSession)
    )
    route_list = collect_list(struct("start", "stop", "owner", "replicas")).alias(
        "routes"
    )
    routed = (
        BloomFilter(routes, _PASSAGE_KEYS)
        .possible_hits(passages)
        .join(routes.groupBy(_PASSAGE_KEYS).agg(route_list), _PASSAGE_KEYS)
        .mapInArrow(
            partial(_slice_passages, window=window),
            "doc_id long, text_hash long, origin int, text string, owner long, replicas long",
        )
    )
    is_streamed = col("doc_id") != col("owner")
    replicas = least("replicas", lit(shard_count))
    probe_replica = array(pmod(xxhash64("doc_id"), replicas))
    target_replicas = when(is_streamed, probe_replica).otherwise(
        sequence(lit(0), replicas - 1)
    )
    shard = pmod(F.hash("owner") + col("replica"), shard_count)
    return (
        routed.withColumn("replica", explode(target_replicas))
        .select(
            shard.alias("shard"),
            is_streamed.alias("is_streamed"),
            *_DOC_KEYS,
            "origin",
            "text"
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "is_streamed")
    )


def _extract_anchors(batches: Batches, window: int, anchor_words: int) -> Batches:
    """Emit one row per run of consecutive windows with the same anchor."""
    for batch in slice_text_batches(batches):
        words = Words(batch["text"])
        hashes = words.run_hashes(anchor_words)
        min_hashes = hashes.copy()
        for shift in range(1, window - anchor_words + 1):
            np.minimum(min_hashes[:-shift], hashes[shift:], out=min_hashes[:-shift])
        counts = np.maximum(words.counts - window + 1, 0)
        positions = concat_ranges(words.offsets[:-1], counts)
        rows = np.repeat(np.arange(len(batch)), counts)
        anchors = min_hashes[positions]
        run_starts = np.flatnonzero(run_start_mask(rows, anchors))
        rows = rows[run_starts]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "passage": batch["passage"].take(rows),
                "start": (positions[run_starts] - words.offsets[rows]).astype(np.int32),
                "windows": np.diff(run_starts, append=len(positions)).astype(np.int32),
                "anchor": anchors[run_starts].view(np.int64),
            }
        )


def _slice_passages(batches: Batches, window: int) -> Batches:
    for batch in slice_text_batches(batches):
        words = Words(batch["text"])
        routes = batch["routes"].flatten()
        rows = pc.list_parent_indices(batch["routes"]).to_numpy()
        starts = routes.field("start").to_numpy()
        counts = routes.field("stop").to_numpy() - starts + window - 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "text_hash": batch["text_hash"].take(rows),
                "origin": batch["origin"].to_numpy()[rows] + starts,
                "text": words.joined(
                    concat_ranges(words.offsets[rows] + starts, counts), counts
                ),
                "owner": routes.field("owner"),
                "replicas": routes.field("replicas"),
            }
        )


def _search_shards(batches: Batches, window: int) -> Batches:
    """Build an FM-index of each shard's owner passages and probe it with the other passages."""
    for _, shard_batches in group_sorted_batches(batches, "shard"):
        sides = group_sorted_batches(shard_batches, "is_streamed")
        owner_words = Words(
            pa.concat_arrays([batch["text"] for batch in next(sides)[1]])
        )
        for _, probe_batches in sides:
            vocabulary = owner_words.strings.unique()
            index = FmIndex(_encode_words(owner_words, vocabulary)[0], window)
            for batch in slice_text_batches(probe_batches):
                words = Words(batch["text"])
                symbols, positions = _encode_words(words, vocabulary)
                is_match = index.matching_statistics(symbols)[positions] >= window
                yield _build_match_intervals(batch, words, is_match, window)


def _encode_words(words: Words, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode the texts as one symbol sequence and return it with each word's position.

    Out-of-vocabulary words never match.
    """
    positions = np.arange(len(words)) + words.rows()
    symbols = np.full(len(words) + len(words.counts), SEPARATOR)
    codes = pc.add(pc.index_in(words.strings, vocabulary), SEPARATOR + 1)
    symbols[positions] = codes.fill_null(SEPARATOR).to_numpy()
    return symbols, positions


def _build_match_intervals(
    batch: pa.RecordBatch, words: Words, is_match: np.ndarray, window: int
) -> pa.RecordBatch:
    """Return one interval per run of matched or unmatched windows; ``text`` is null if matched."""
    counts = words.counts - window + 1
    positions = concat_ranges(words.offsets[:-1], counts)
    rows = np.repeat(np.arange(len(batch)), counts)
    run_starts = np.flatnonzero(run_start_mask(rows, is_match[positions]))
    lengths = np.diff(run_starts, append=len(positions)) + window - 1
    rows = rows[run_starts]
    run_positions = positions[run_starts]
    starts = batch["origin"].to_numpy()[rows] + run_positions - words.offsets[rows]
    unmatched_lengths = np.where(is_match[run_positions], 0, lengths)
    texts = words.joined(
        concat_ranges(run_positions, unmatched_lengths), unmatched_lengths
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "text_hash": batch["text_hash"].take(rows),
            "start": starts.astype(np.int32),
            "stop": (starts + lengths).astype(np.int32),
            "text": pc.if_else(is_match[run_positions], None, texts),
        }
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        words, spans = Words(batch["text"]), batch["spans"].flatten()
        rows = pc.list_parent_indices(batch["spans"]).to_numpy()
        starts, stops = (
            np.minimum(spans.field(bound).to_numpy(), words.counts[rows])
            for bound in ("start", "stop")
        )
        keep_mask = np.ones(len(words), bool)
        keep_mask[concat_ranges(words.offsets[rows] + starts, stops - starts)] = False
        kept_counts = np.diff(counts_to_offsets(keep_mask)[words.offsets])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - kept_counts,
                "text": words.joined(np.flatnonzero(keep_mask), kept_counts),
            }
        )
