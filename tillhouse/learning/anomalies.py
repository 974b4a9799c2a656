"""Detect anomalous sessions that distort the funnel: crawlers, placeholder IDs and faulty clients.

The baseline is one histogram per feature, fitted to the sessions themselves, as in the
histogram-based outlier score (Goldstein and Dengel, 2012). A feature's surprisal is -log10 of the
fraction of sessions in the same bin or higher, so 3 means one session in a thousand. The score is
the sum of the surprisals, and the feature with the largest one is reported as the reason.
"""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    log2,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.measures import all_not_null
from tillhouse.functions.times import seconds_between
from tillhouse.quality.checks import HAS_BAD_CART_VALUES
from tillhouse.sources.scratch import materialize
from tillhouse.vocabulary import EVENT_TYPES

SESSION_FEATURES = (
    "events",
    "users",
    "minutes",
    "events_per_minute",
    "broken_events",
    "largest_quantity",
)

_BINS_PER_DOUBLING = 2


def score_sessions(events: DataFrame, tail_threshold: float = 0.003) -> DataFrame:
    """Return each session's features and anomaly score.

    A session is abnormal if any feature's tail probability is below ``tail_threshold``.
    """
    sessions = materialize(_describe(events), "session-traits")
    surprisals = {
        feature: lit(table)[_log_bin(col(feature))]
        for feature, table in _fit_surprisal_tables(sessions).items()
    }
    top_feature = greatest(
        *[
            struct(s.alias("surprise"), lit(name).alias("trait"))
            for name, s in surprisals.items()
        ]
    )
    is_abnormal = top_feature.surprise > -math.log10(tail_threshold)
    return sessions.withColumns(
        {
            "score": sum(surprisals.values()),
            "is_abnormal": is_abnormal,
            "reason": when(is_abnormal, top_feature.trait),
        }
    )


def _describe(events: DataFrame) -> DataFrame:
    minutes = zeroifnull(seconds_between(F.min("event_at"), F.max("event_at"))) / 60
    event_rate = greatest(F.count("event_at") - 1, lit(0)) / greatest(minutes, lit(1.0))
    is_invalid = (
        ~all_not_null("event_type", "user_id", "product_id", "event_at")
        | ~col("event_type").isin(*EVENT_TYPES)
        | expr(HAS_BAD_CART_VALUES)
    )
    return (
        events.filter(all_not_null("session_id"))
        .groupBy("session_id")
        .agg(
            F.count("*").alias("events"),
            count_distinct("user_id").alias("users"),
            minutes.alias("minutes"),
            event_rate.alias("events_per_minute"),
            count_if(is_invalid).alias("broken_events"),
            greatest(F.max("quantity"), lit(0)).alias("largest_quantity"),
        )
    )


def _log_bin(value: Column) -> Column:
    """Return the log-scale bin index, which limits a feature to about a hundred bins."""
    return floor(log2(value.cast("double") + 1) * _BINS_PER_DOUBLING).cast("int")


def _fit_surprisal_tables(sessions: DataFrame) -> dict[str, list[float]]:
    """Return a lookup table of tail surprisal by bin index for each feature."""
    binned = sessions.select(
        *[_log_bin(col(feature)).alias(feature) for feature in SESSION_FEATURES]
    )
    histograms = {feature: defaultdict(int) for feature in SESSION_FEATURES}
    counts = (
        binned.unpivot([], list(SESSION_FEATURES), "trait", "bin")
        .groupBy("trait", "bin")
        .count()
    )
    for feature, bin_index, count in counts.collect():
        histograms[feature][bin_index] = count
    return {
        feature: _tail_surprisals(histogram)
        for feature, histogram in histograms.items()
    }


def _tail_surprisals(histogram: dict[int, int]) -> list[float]:
    tail_counts = [
        sum(count for bin_index, count in histogram.items() if bin_index >= start)
        for start in range(max(histogram, default=-1) + 1)
    ]
    return [math.log10(tail_counts[0] / count) for count in tail_counts] or [0.0]
