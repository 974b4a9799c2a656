"""Recommendations from a mixture model: a user picks a category, then a product in it.

    score(user, product) = affinity(user, category) * popularity(product within its category)

Affinity is the category's share of the products a user has seen, shrunk towards the global share;
popularity is the product's share of the category's user-product interactions. All users rank the
products within a category identically, so a user's overall top n are among the top n unseen
products of each category. This gives the exact top n over the whole catalog from a fixed number of
candidates per user.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    desc,
    explode,
    expr,
    lag,
    least,
    lit,
    row_number,
    sequence,
)

from tillhouse.functions.measures import OTHER_CATEGORY, all_not_null, category_or_other
from tillhouse.learning.holdout import HOLDOUT_DAYS, with_holdout_flag
from tillhouse.operators.ordered import Ordered
from tillhouse.operators.ranking import most_common, top_n_per_group
from tillhouse.operators.skew import salted_join
from tillhouse.session import get_partition_count
from tillhouse.sources.scratch import materialize
from tillhouse.vocabulary import CATEGORIES

# Smoothing pseudo-count: the global prior has the same weight as this many seen products.
_PRIOR_PRODUCTS = 2
_CATEGORY_GROUPS = (*CATEGORIES, OTHER_CATEGORY)


def recommend(
    events: DataFrame, limit: int = 10, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return each user's top ``limit`` unseen products, ignoring the last ``holdout_days`` dates."""
    flagged = with_holdout_flag(
        events.filter(all_not_null("user_id", "product_id", "event_at")), holdout_days
    )
    interactions = materialize(
        flagged.filter(~col("held_out"))
        .groupBy("user_id", "product_id")
        .agg(
            F.min(
                array_position(lit(list(_CATEGORY_GROUPS)), category_or_other())
            ).alias("shelf")
        ),
        "met",
    )
    product_ranks = materialize(_rank_products_by_category(interactions), "shelves")
    seen = salted_join(interactions.drop("shelf"), product_ranks, ["product_id"])
    candidates = (
        _top_unseen_ranks(seen, _category_affinities(seen, product_ranks), limit)
        .join(product_ranks, ["shelf", "place"])
        .withColumn("score", col("score_per_user") * col("users"))
    )
    order = [desc("score"), "product_id"]
    top_products = top_n_per_group(
        candidates, ["user_id"], order, limit, "recommendation_rank"
    )
    return top_products.select("user_id", "recommendation_rank", "product_id", "score")


def _rank_products_by_category(interactions: DataFrame) -> DataFrame:
    """Rank products by user count within the category that most users saw them in.

    ``shelf`` is the 1-based category index and ``place`` is the 0-based rank.
    """
    products = most_common(interactions, "product_id", "shelf").select(
        "product_id", col("top_value").alias("shelf"), col("rows").alias("users")
    )
    return (
        Ordered(
            products.withColumn("fewer", -col("users")),
            ["shelf"],
            ["fewer", "product_id"],
        )
        .sum_before("place", lit(1))
        .rows()
        .drop("fewer")
    )


def _category_affinities(seen: DataFrame, product_ranks: DataFrame) -> DataFrame:
    """Return each user's affinity for each category, divided by its interaction count."""
    category_totals = dict(product_ranks.groupBy("shelf").sum("users").collect())
    grand_total = sum(category_totals.values()) or 1

    def build_affinity_sql(category_index: int) -> str:
        category_total = category_totals.get(category_index, 0)
        prior = _PRIOR_PRODUCTS * category_total / grand_total
        affinity = f"(count_if(shelf = {category_index}) + {prior}D) / (count(*) + {_PRIOR_PRODUCTS})"
        return f"struct({category_index}, try_divide({affinity}, {category_total}))"

    affinity_structs = ", ".join(
        map(build_affinity_sql, range(1, len(_CATEGORY_GROUPS) + 1))
    )
    per_user = seen.groupBy("user_id").agg(expr(f"array({affinity_structs}) AS tastes"))
    return per_user.selectExpr("user_id", "inline(tastes) AS (shelf, score_per_user)")


def _top_unseen_ranks(seen: DataFrame, affinities: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` ranks that are not in ``seen``, per user and category.

    Unseen ranks are the gaps before seen ranks. An affinity row has a null rank, so it sorts last
    and acts as a sentinel for the final, open-ended gap. Skew is bounded because even the guest
    account has only one row per product here.
    """
    category_window = Window.partitionBy("user_id", "shelf")
    rank_window = category_window.orderBy(asc_nulls_last("place"))
    seen_before = row_number().over(rank_window) - 1
    return (
        seen.unionByName(affinities, allowMissingColumns=True)
        .repartition(get_partition_count(seen.sparkSession), "user_id")
        .select(
            "user_id",
            "shelf",
            F.max("score_per_user").over(category_window).alias("score_per_user"),
            (lag("place", default=-1).over(rank_window) + 1).alias("gap_start"),
            (least("place", seen_before + limit) - 1).alias("gap_end"),
        )
        .filter("gap_start <= gap_end")
        .withColumn("place", explode(sequence("gap_start", "gap_end")))
    )
