"""Page filtering against a URL allowlist and blocklist of any size.

Each URL is expanded into the few host suffixes and path prefixes that could match a rule. A
blocked Bloom filter over the rules discards most of these lookup keys before any shuffle, and an
exact hash join removes the false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    zeroifnull,
)

from tillhouse.llm.bloom import MAX_BLOCKS, BloomFilter
from tillhouse.llm.words import ascii_lower
from tillhouse.operators.skew import salted_join
from tillhouse.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_BYTES_PER_ENTRY = 64


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the lowercased host and the path of a URL, dropping the scheme, query and fragment.

    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_filter_blocks: int = MAX_BLOCKS,
    max_broadcast_bytes: int = 2**24,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    ``rules`` has a ``url`` such as ``example.org/ads/``, with or without a scheme, and a
    ``verdict``. A rule matches pages on its host or any subdomain whose path starts with the
    rule's path. The longest match takes precedence, and ties resolve to block. An unmatched page
    gets a null ``rule`` and the ``default`` verdict.

    Edge cases: a null or malformed URL matches no rule. Duplicate pages and null ids are preserved.
    Rules without a host or with an unknown verdict are ignored, as are extra columns. Either input
    may be empty.
    """
    valid_rules = materialize(_normalize_rules(rules), "url-rules")
    # Safe to collect: the size of each set is bounded by the length of the longest rule.
    label_counts, path_lengths, estimated_bytes = valid_rules.agg(
        collect_set("labels"),
        collect_set("path_length"),
        zeroifnull(F.sum(octet_length("rule") + _BYTES_PER_ENTRY)),
    ).first()
    urls = pages.select(
        struct("page_id", *parse_host_and_path(col("url"))).alias("page")
    )
    lookup_keys = _generate_lookup_keys(urls, label_counts, path_lengths)
    candidates = BloomFilter(valid_rules, ["rule"], max_filter_blocks).possible_hits(
        lookup_keys
    )
    if estimated_bytes <= max_broadcast_bytes:
        matches = candidates.join(broadcast(valid_rules), "rule")
    else:
        materialized_candidates = materialize(candidates, "url-hits")
        matches = salted_join(
            materialized_candidates, valid_rules.hint("shuffle_hash"), ["rule"]
        )
    precedence = struct(length("rule"), col("verdict") == BLOCK, "rule", "verdict")
    best_matches = matches.groupBy("page").agg(F.max(precedence).alias("winner"))
    return urls.join(best_matches, "page", "left").select(
        "page.*",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    normalized_url = regexp_replace("url", r"^([A-Za-z][A-Za-z0-9+.-]*://)?", "://")
    return (
        rules.select(*parse_host_and_path(normalized_url), "verdict")
        .filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
        .select(
            concat("host", "path").alias("rule"),
            "verdict",
            size(split("host", r"\.")).alias("labels"),
            length("path").alias("path_length"),
        )
        .distinct()
    )


def _generate_lookup_keys(
    urls: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode each ``page`` into ``rule`` join keys for the given label counts and path lengths."""
    host = col("page.host")
    path = col("page.path")
    host_suffixes = transform(
        lit(label_counts).cast("array<int>"),
        lambda num_labels: call_function(
            "substring_index", host, lit("."), -num_labels
        ),
    )
    prefix_lengths = F.filter(
        lit(path_lengths).cast("array<int>"), lambda n: n <= length(path)
    )
    return (
        urls.withColumn("suffix", explode(array_distinct(host_suffixes)))
        .withColumn("length", explode(prefix_lengths))
        .select("page", concat("suffix", left(path, col("length"))).alias("rule"))
    )
