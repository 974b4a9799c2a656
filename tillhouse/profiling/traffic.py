"""Distribution profiles of stored events by session, user, event type and category.

Running totals are computed over a histogram of group sizes. N rows have fewer than sqrt(2N)
distinct group sizes, so the unpartitioned window stays small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tillhouse.functions.measures import all_not_null, safe_divide
from tillhouse.functions.times import to_utc_date
from tillhouse.operators.ranking import most_common

_TOP_USERS = (1, 10, 100)
_TOP_PERCENTS = (1, 10)


def find_anomalous_sessions(events: DataFrame, max_events: int = 4) -> DataFrame:
    """Return sessions with more than one user or more than ``max_events`` events."""
    return (
        events.filter(all_not_null("session_id"))
        .groupBy("session_id")
        .agg(
            count("*").alias("events"),
            count_distinct("user_id").alias("users"),
            (count_distinct("user_id") > 1).alias("several_users"),
            (count("*") > max_events).alias("too_long"),
            F.min("event_at").alias("started_at"),
            F.max("event_at").alias("ended_at"),
        )
        .filter(col("several_users") | col("too_long"))
    )


def session_length_distribution(events: DataFrame) -> DataFrame:
    """Return the count, share and cumulative share of sessions by number of events."""
    histogram = _size_histogram(events, "session_id").toDF("session_length", "sessions")
    total = F.sum("sessions").over(Window.partitionBy())
    running_total = F.sum("sessions").over(Window.orderBy("session_length"))
    shares = {
        "session_share": safe_divide("sessions", total),
        "cumulative_share": safe_divide(running_total, total),
    }
    return histogram.withColumns(shares)


def activity_tiers(events: DataFrame) -> DataFrame:
    """Return the share of events generated by the top 1, 10, 100, 1% and 10% of users."""
    histogram = _size_histogram(events, "user_id").selectExpr(
        "size",
        "keys AS users",
        "sum(keys) OVER (ORDER BY size DESC) - keys AS busier",
        "sum(keys) OVER () AS everyone",
    )
    tier_sizes = {
        **{f"top_{n}": n for n in _TOP_USERS},
        **{f"top_{n}_percent": f"(everyone * {n} + 99) DIV 100" for n in _TOP_PERCENTS},
    }
    tier_exprs = []
    for tier, tier_size in tier_sizes.items():
        users_in_tier = f"least(users, greatest({tier_size} - busier, 0))"
        tier_exprs.append(
            f"struct('{tier}', sum({users_in_tier}), sum({users_in_tier} * size), sum(users * size))"
        )
    return (
        histogram.selectExpr(f"array({', '.join(tier_exprs)}) AS tiers")
        .selectExpr("inline(tiers) AS (tier, users, events, all_events)")
        .fillna(0)
        .select(
            "tier",
            "users",
            "events",
            safe_divide("events", "all_events").alias("event_share"),
        )
    )


def top_category_per_user(events: DataFrame) -> DataFrame:
    """Return each user's most frequent category, as recorded on the events, and its share."""
    return (
        _most_common_category(events, "user_id")
        .toDF("user_id", "events", "categories", "top_category", "top_events")
        .withColumn("top_share", safe_divide("top_events", "events"))
    )


def find_category_conflicts(events: DataFrame) -> DataFrame:
    """Return products whose events have multiple categories, with the most frequent one."""
    return (
        _most_common_category(events, "product_id")
        .filter(col("values") > 1)
        .select(
            "product_id",
            col("values").alias("categories"),
            col("rows").alias("events"),
            col("top_value").alias("main_category"),
            (col("rows") - col("top_rows")).alias("other_events"),
        )
    )


def event_type_distribution(events: DataFrame) -> DataFrame:
    """Return each event type's share of events per day and across all days."""
    grouped = events.groupBy(to_utc_date("event_at").alias("event_date"), "event_type")
    day_total = F.sum("events").over(Window.partitionBy("event_date"))
    type_total = F.sum("events").over(Window.partitionBy("event_type"))
    shares = {
        "day_share": safe_divide("events", day_total),
        "overall_share": safe_divide(type_total, events.agg(count("*")).scalar()),
    }
    return grouped.agg(count("*").alias("events")).withColumns(shares)


def _most_common_category(events: DataFrame, key: str) -> DataFrame:
    return most_common(
        events.filter(all_not_null(key, "product_category")), key, "product_category"
    )


def _size_histogram(events: DataFrame, key: str) -> DataFrame:
    """Return the number of distinct keys (``keys``) for each event count (``size``)."""
    sizes = events.filter(all_not_null(key)).groupBy(key).agg(count("*").alias("size"))
    return sizes.groupBy("size").agg(count("*").alias("keys"))
