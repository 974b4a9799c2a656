"""User segmentation: k-means on each user's share of events in the six categories."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, count, count_if, lit, sqrt

from tillhouse.functions.measures import all_not_null
from tillhouse.sources.scratch import materialize
from tillhouse.vocabulary import CATEGORIES

_MAX_ITERATIONS = 100

_log = logging.getLogger(__name__)


def segment_users(
    events: DataFrame, num_segments: int = 6, min_events: int = 5, seed: int = 1
) -> DataFrame:
    """Return the segment and centroid distance of each user with at least ``min_events`` events."""
    profiles = materialize(
        _build_user_profiles(events, min_events), "profiles"
    ).withColumn("features", array_to_vector(array(*CATEGORIES)))
    if profiles.isEmpty():
        assigned = profiles.withColumn("segment", lit(0))
    else:
        k_means = KMeans(k=num_segments, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-3)
        model = k_means.setPredictionCol("segment").fit(profiles)
        if model.summary.numIter == _MAX_ITERATIONS:
            _log.warning(
                "the segments were still moving after %d passes", _MAX_ITERATIONS
            )
        assigned = model.transform(profiles)
    centroids = assigned.groupBy("segment").agg(
        *[avg(c).alias(f"mean_{c}") for c in CATEGORIES]
    )
    distance = sqrt(sum((col(c) - col(f"mean_{c}")) ** 2 for c in CATEGORIES))
    # The centroids are safe to broadcast: there is only one row per segment.
    with_centroids = assigned.join(broadcast(centroids), "segment")
    return with_centroids.select(
        "user_id", "events", "segment", distance.alias("distance")
    )


def _build_user_profiles(events: DataFrame, min_events: int) -> DataFrame:
    category = col("product_category")
    shares = [
        (count_if(category == name) / count("*")).alias(name) for name in CATEGORIES
    ]
    return (
        events.filter(all_not_null("user_id") & category.isin(*CATEGORIES))
        .groupBy("user_id")
        .agg(count("*").alias("events"), *shares)
        .filter(col("events") >= min_events)
    )
