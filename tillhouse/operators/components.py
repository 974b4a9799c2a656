"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillhouse.operators.skew import salted_join
from tillhouse.sources.scratch import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the minimum in its component.

    Root nodes themselves are omitted from the result.
    """
    src, dst = edges.columns
    oriented = edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    checkpointer = IterationCheckpointer(edges.sparkSession, "links")
    current_edges = checkpointer.store(
        oriented.filter(col("high") != col("low")).distinct()
    )
    while not _has_converged(current_edges):
        current_edges = checkpointer.store(_small_star(_large_star(current_edges)))
    return current_edges.select(col("high").alias("node"), col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, _min_neighbours(edges), ["high"])
    child = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(child.alias("high"), col("smallest").alias("low")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("high")
    )
    return degrees.filter((col("high") == 1) & (col("degree") > 1)).isEmpty()
