"""Find item pairs that share at least two baskets without enumerating every basket's pairs.

This is a set-overlap join with a prefix filter (Chaudhuri, Ganti and Kaushik, 2006). An item's
*anchor* is its largest basket. If two items share two baskets, the smaller basket is the anchor of
neither. Each item is therefore removed from its anchor, and candidate pairs are generated from the
remaining rows. This empties the largest basket regardless of its size; the second largest keeps
only items that are also in the largest, whose pairs are all in the result; and so on. The filter
undercounts a candidate pair by at most one basket, which a single lookup corrects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.skew import HotKeys
from tillhouse.session import get_partition_count
from tillhouse.sources.scratch import materialize

_BLOCK_ITEMS = 256


def find_frequent_pairs(
    basket_items: DataFrame, block_items: int = _BLOCK_ITEMS
) -> DataFrame:
    """Return one row per frequent pair with its shared (``together``) and per-item basket counts.

    ``basket_items`` must contain distinct, non-null (basket, item) rows and should be materialized.
    """
    hot_baskets = HotKeys(basket_items, ["basket"])
    hot_items = HotKeys(basket_items, ["item"])
    item_stats = materialize(
        hot_baskets.join(basket_items, basket_items.groupBy("basket").count())
        .groupBy("item")
        .agg(
            count("*").alias("baskets"),
            F.max(struct("count", "basket")).alias("anchor"),
        )
        .filter(col("baskets") > 1),
        "anchors",
    )
    non_anchor = hot_items.join(basket_items, item_stats).filter(
        col("basket") != col("anchor.basket")
    )
    prefix_items = materialize(non_anchor.select("basket", "item"), "remains")
    other_stats = item_stats.toDF("other", "other_baskets", "other_anchor")
    pair_counts = _count_pairs(hot_baskets, prefix_items, block_items)
    candidates = pair_counts.join(item_stats, "item").join(other_stats, "other")

    # Check only the smaller anchor: if the larger one contained both items, it would anchor both.
    has_smaller_anchor = col("anchor") <= col("other_anchor")
    join_keys = {
        "basket": least("anchor", "other_anchor").basket,
        "guest": when(has_smaller_anchor, col("other")).otherwise(col("item")),
    }
    lookup = basket_items.select(
        "basket", col("item").alias("guest"), lit(1).alias("in_anchor")
    )
    return (
        candidates.withColumns(join_keys)
        .join(lookup, list(join_keys), "left")
        .withColumn("together", col("count") + zeroifnull("in_anchor"))
        .filter(col("together") > 1)
        .select("item", "other", "together", "baskets", "other_baskets")
    )


def _count_pairs(
    hot_baskets: HotKeys, basket_items: DataFrame, block_items: int
) -> DataFrame:
    """Count the baskets that contain each item pair.

    Each basket is hashed into blocks of about ``block_items`` items; nearly all fit in one block.
    Block pairs are hash-partitioned across tasks, so no task holds or explodes an entire large
    basket, and item pairs are partially aggregated before the shuffle.
    """
    basket_sizes = basket_items.groupBy("basket").count().filter(col("count") > 1)
    blocks = (
        hot_baskets.join(basket_items, basket_sizes)
        .withColumn("blocks", ceil(col("count") / block_items))
        .groupBy("basket", "blocks", pmod(xxhash64("item"), "blocks").alias("block"))
        .agg(collect_list("item").alias("items"))
    )
    low_block = least("block", "partner").alias("low")
    high_block = greatest("block", "partner").alias("high")
    block_pairs = (
        blocks.withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .select("basket", low_block, high_block, "block", "items")
        .repartition(
            get_partition_count(basket_items.sparkSession), "basket", "low", "high"
        )
        .groupBy("basket", "low", "high")
        .agg(
            min_by("items", "block").alias("left"),
            max_by("items", "block").alias("right"),
        )
    )
    return (
        block_pairs.withColumn("a", explode("left"))
        .withColumn("b", explode("right"))
        .filter((col("low") < col("high")) | (col("a") < col("b")))
        .groupBy(least("a", "b").alias("item"), greatest("a", "b").alias("other"))
        .count()
    )
