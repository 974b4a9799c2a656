"""Mix data sources according to target weights.

Each source is first repeated for as many full epochs as fit in its target size. The remainder is a
weighted sample without replacement: each document gets an exponentially distributed key divided by
its quality, and documents are selected in key order until the target is met. See Efraimidis and
Spirakis, "Weighted random sampling with a reservoir" (2006).

Documents are never split, so a source misses its target by at most half a document. Keys are
hashes of ``doc_id`` and the seed, so results are deterministic regardless of partitioning.

Edge cases: null text has size 0, and a null source is treated as a regular source. Sources without
a positive weight are not sampled. Documents without a positive quality are sampled last. Rows with
duplicate or null ids get the same key but are counted separately. Other columns do not affect
sampling, and empty input produces empty output.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_replace,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.words import text_or_empty, word_count
from tillhouse.operators.ordered import Ordered
from tillhouse.session import get_partition_count
from tillhouse.sources.scratch import materialize

_MIN_QUALITY = 1e-12


def prose_share(text: Column) -> Column:
    """Return a simple quality score: the fraction of characters that are letters or whitespace."""
    return 1 - try_divide(length(regexp_replace(text, r"[\p{L}\s]+", "")), length(text))


@dataclass(frozen=True)
class MixConfig:
    """Sampling budget and the functions that compute a document's size and quality.

    A total of ``budget`` times the corpus size is allocated to the sources by weight. Each source
    is capped at ``max_epochs`` times its own size, and any excess is redistributed to the others.
    """

    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    size: Callable[[Column], Column] = word_count
    quality: Callable[[Column], Column] = prose_share


def build_mix_plan(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` to include in the mix.

    ``weights`` has ``source`` and ``weight`` columns. Returns ``doc_id``, ``size``,
    ``source_size``, the source's ``target``, the total size ``taken``, the number of ``copies``
    and ``source``.
    """
    plan = _with_copy_counts(
        materialize(_with_sampling_keys(docs, config).drop("row"), "draws"),
        weights,
        config,
    )
    sampled_size = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_size, "copies", "pool.source"
    )


def mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row of ``docs`` by the copy count that :func:`build_mix_plan` assigns it."""
    plan = _with_copy_counts(_with_sampling_keys(docs, config), weights, config)
    return plan.select("row", explode(array_repeat(lit(0), "copies"))).select("row.*")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source", isnull("source").alias("unnamed")).distinct()
    sorted_sources = Ordered(materialize(sources, "sources"), [], ["unnamed", "source"])
    weight = get(lit(list(weights)), (col("place") % len(weights)).cast("int"))
    return (
        sorted_sources.sum_before("place", lit(1))
        .rows()
        .select("source", weight.alias("weight"))
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to use as a null-safe join key."""
    return struct("source").alias("pool")


def _with_sampling_keys(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each ``row`` with its ``size``, log sampling ``key`` and key range bucket (``slice``).

    The log key has a density of at most 1/e for any quality distribution. Equal-width buckets
    therefore spread even the largest source across all partitions without scanning the data first.
    """
    hash_bits = shiftrightunsigned(xxhash64("doc_id", lit(config.seed)), 12)
    exponential = -log((hash_bits + 0.5) / 2.0**52)
    quality = nanvl(config.quality(text_or_empty()).cast("double"), lit(0.0))
    log_key = zeroifnull(log(exponential / greatest(quality, lit(_MIN_QUALITY))))
    size = zeroifnull(config.size(text_or_empty())).cast("long")
    keyed_docs = docs.select(
        struct("*").alias("row"),
        "doc_id",
        _null_safe_source_key(),
        size.alias("size"),
        log_key.alias("key"),
    )
    slices_per_unit = get_partition_count(docs.sparkSession) / 2
    return keyed_docs.withColumn(
        "slice", zeroifnull(floor(col("key") * slices_per_unit))
    )


def _with_copy_counts(
    keyed_docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    slice_sizes = keyed_docs.groupBy("pool", "slice").agg(F.sum("size").alias("size"))
    slice_sizes = materialize(slice_sizes, "slices")
    offsets = slice_sizes.select(
        "pool", "slice", _preceding_size_sum(["pool"], ["slice"]).alias("offset")
    )
    budgets = offsets.join(
        _compute_source_targets(slice_sizes, weights, config), "pool"
    )
    full_epochs = zeroifnull(floor(try_divide("target", "source_size")))
    preceding_size = col("offset") + _preceding_size_sum(
        ["pool", "slice"], ["key", "doc_id", "size"]
    )
    is_sampled = preceding_size + col("size") / 2 < col("target") - full_epochs * col(
        "source_size"
    )
    copies = (full_epochs + is_sampled.cast("int")).cast("int")
    return keyed_docs.join(budgets, ["pool", "slice"]).withColumn("copies", copies)


def _preceding_size_sum(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum("size").over(window))


def _compute_source_targets(
    slice_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size and target, ``min(cap, weight * scale)``, by water-filling.

    Sources reach their caps in order of cap-to-weight ratio. Capping any prefix of that order and
    allocating the remaining budget to the other sources gives a lower bound on the shared scale
    factor, and the bound is exact for the correct prefix. The scale factor is therefore the
    maximum over all prefixes, and no iteration is needed.
    """
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    cap = when(weight.isNotNull(), config.max_epochs * col("source_size")).otherwise(0)
    sources = materialize(
        slice_sizes.groupBy("pool")
        .agg(F.sum("size").alias("source_size"))
        .join(
            valid_weights.groupBy(_null_safe_source_key()).agg(
                F.max(weight).alias("weight")
            ),
            "pool",
            "left",
        )
        .withColumn("cap", cap),
        "sources",
    )
    total_size, total_cap = sources.agg(F.sum("source_size"), F.sum("cap")).first()
    spare_capacity = (total_cap or 0) - config.budget * (total_size or 0)
    weighted_sources = sources.filter(weight.isNotNull()).withColumn(
        "tightness", -col("cap") / weight
    )
    uncapped_budget = col("cap") + col("roomier_caps") - spare_capacity
    (scale,) = (
        Ordered(weighted_sources, [], ["tightness", "pool"])
        .sum_before("roomier_caps", col("cap"))
        .sum_before("roomier_weights", weight)
        .rows()
        .agg(zeroifnull(F.max(uncapped_budget / (weight + col("roomier_weights")))))
        .first()
    )
    target = least(col("cap").cast("double"), scale * weight)
    return sources.select("pool", "source_size", target.alias("target"))
