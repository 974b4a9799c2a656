"""Weighted PageRank by power iteration."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators.skew import HotKeys
from tillhouse.sources.scratch import IterationCheckpointer, materialize

_ITERATIONS_PER_CHECK = 6


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node``, with relative error at most ``tolerance``.

    ``edges`` has source, target and weight columns and should be materialized. A zero-weight edge
    only adds its endpoints as nodes. Teleportation is uniform, and dangling nodes (those with no
    outgoing weight) distribute their score uniformly.

    If ``teleport`` is the score each node receives from teleportation, the fixed point x solves
    x = teleport + damping * P'x. Once an iteration changes no score by more than e * teleport,
    every score has a relative error of at most e. Normalizing the sum to 1 can double that error.
    """
    hot_sources = HotKeys(edges, ["source"])
    links = materialize(_normalize_edges(edges, hot_sources), "links")
    ranks = links.filter("is_marker").selectExpr("source AS node", "1D AS score")
    teleport = 1 - damping
    checkpointer = IterationCheckpointer(edges.sparkSession, "ranks")
    while True:
        for _ in range(_ITERATIONS_PER_CHECK):
            ranks = _update_ranks(hot_sources, links, ranks, damping, teleport)
        ranks, metrics = _checkpoint_with_metrics(ranks, checkpointer)
        if not metrics["nodes"] or metrics["change"] <= teleport * tolerance / (
            2 + tolerance
        ):
            return ranks.select(
                "node", (col("score") / metrics["total"]).alias("score")
            )
        teleport = (
            (1 - damping) * metrics["total"] + damping * metrics["stranded"]
        ) / metrics["nodes"]


def _normalize_edges(edges: DataFrame, hot_sources: HotKeys) -> DataFrame:
    """Normalize edge weights per source into ``share``, and add a marker self-loop to each node.

    The self-loops have zero weight. They retain nodes with no incoming edges and give each
    iteration access to a node's previous score without an extra join.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, 0 * weight) AS (source, weight)"
    )
    out_weights = endpoints.groupBy("source").agg(F.sum("weight").alias("outflow"))
    normalized_edges = hot_sources.join(
        edges.filter(col("weight") > 0), out_weights
    ).select("source", "target", (col("weight") / col("outflow")).alias("share"))
    self_loops = out_weights.select(
        "source",
        col("source").alias("target"),
        lit(0.0).alias("share"),
        lit(True).alias("is_marker"),
        (col("outflow") == 0).alias("is_dead_end"),
    )
    return self_loops.unionByName(normalized_edges, allowMissingColumns=True)


def _update_ranks(
    hot_sources: HotKeys,
    links: DataFrame,
    ranks: DataFrame,
    damping: float,
    teleport: float,
) -> DataFrame:
    return (
        hot_sources.join(links, ranks.select(col("node").alias("source"), "score"))
        .groupBy(col("target").alias("node"))
        .agg(
            (teleport + damping * F.sum(col("share") * col("score"))).alias("score"),
            F.max(when(col("is_marker"), col("score"))).alias("previous"),
            F.max("is_dead_end").alias("is_dead_end"),
        )
    )


def _checkpoint_with_metrics(
    ranks: DataFrame, checkpointer: IterationCheckpointer
) -> tuple[DataFrame, dict]:
    observation = Observation()
    observed = ranks.observe(
        observation,
        count("*").alias("nodes"),
        F.sum("score").alias("total"),
        sum_or_zero(when(col("is_dead_end"), col("score"))).alias("stranded"),
        F.max(F.abs(col("score") - col("previous"))).alias("change"),
    )
    return checkpointer.store(observed.select("node", "score")), observation.get
