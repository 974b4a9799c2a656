"""User analytics: top users, cohort retention, active users and linked accounts.

Windows partitioned by user run over daily or weekly aggregates, never raw events, so partition
size is bounded by the date range even for the guest account.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    least,
    lit,
    size,
    trunc,
    when,
)

from tillhouse.functions.measures import (
    all_not_null,
    revenue_desc,
    is_event_type,
    safe_divide,
    sum_or_zero,
)
from tillhouse.functions.times import to_utc_date
from tillhouse.models.marts import select_purchases
from tillhouse.operators.components import connected_components
from tillhouse.operators.ranking import top_n_per_group, top_n
from tillhouse.operators.skew import salted_join
from tillhouse.vocabulary import PURCHASE

# Output column -> (window length in days, column with days since the previous qualifying day).
_ROLLING_COUNTS = {
    "users_1_day": (1, "gap"),
    "users_14_days": (14, "gap"),
    "users_30_days": (30, "gap"),
    "purchasers_14_days": (14, "purchase_gap"),
}


def top_users(events: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top users by revenue. Events and sessions are counted only for those users."""
    buyers = (
        select_purchases(events)
        .filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            count("*").alias("purchases"),
            sum_or_zero("amount").alias("gross_revenue"),
            F.max("event_at").alias("last_purchase_at"),
        )
    )
    top_buyers = top_n(buyers, [revenue_desc(), asc("user_id")], limit, "revenue_rank")
    return (
        events.join(top_buyers, "user_id")
        .groupBy(*top_buyers.columns)
        .agg(count("*").alias("events"), count_distinct("session_id").alias("sessions"))
        .select("revenue_rank", "user_id", "events", "sessions", *buyers.columns[1:])
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Count active and purchasing users per weekly cohort and week since first activity."""
    weekly_activity = _user_activity_by_period(
        events, trunc(to_utc_date("event_at"), "week")
    )
    cohort_week = F.min("period").over(Window.partitionBy("user_id"))
    weeks_since = (
        (datediff("period", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        weekly_activity.withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_since)
        .agg(
            count("*").alias("active_users"),
            count_if("bought").alias("purchasing_users"),
        )
        .select(
            "cohort_week",
            "weeks_since",
            cohort_users.alias("cohort_users"),
            "active_users",
            "purchasing_users",
            safe_divide("active_users", cohort_users).alias("retention_rate"),
        )
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact distinct user counts for the trailing windows ending on each active date.

    Each user is counted on their first active day in a window, i.e. the day whose previous active
    day falls outside the window. This needs only the number of users per day and gap length,
    which takes a few hundred rows per day regardless of the number of users.
    """
    max_days = max(length for length, _ in _ROLLING_COUNTS.values())
    user_window = Window.partitionBy("user_id").orderBy("period")
    preceding_days = user_window.rowsBetween(Window.unboundedPreceding, -1)

    def gap_days(condition: Column) -> Column:
        previous_date = F.max(when(condition, col("period"))).over(preceding_days)
        return when(condition, least(datediff("period", previous_date), lit(max_days)))

    user_counts = [
        expr(
            f"sum(if(ahead < {days} AND ahead + {gap_column} >= {days}, count, 0)) AS {name}"
        )
        for name, (days, gap_column) in _ROLLING_COUNTS.items()
    ]
    return (
        _user_activity_by_period(events, to_utc_date("event_at"))
        .withColumns(
            {"gap": gap_days(lit(True)), "purchase_gap": gap_days(col("bought"))}
        )
        .groupBy("period", "gap", "purchase_gap")
        .count()
        .selectExpr("*", f"explode(sequence(0, {max_days - 1})) AS ahead")
        .groupBy(date_add("period", "ahead").alias("event_date"))
        .agg(*user_counts)
        .filter("users_1_day > 0")
    )


def linked_users(events: DataFrame, max_users: int = 5) -> DataFrame:
    """Assign each user to a connected component of users linked by shared sessions.

    A session with more than ``max_users`` users is treated as a placeholder ID and creates no
    edges. Detecting one takes only ``max_users + 1`` users, so no more are collected per session.
    """
    user_events = events.filter(col("user_id") != "")
    pairs = (
        user_events.filter(all_not_null("session_id"))
        .select("session_id", "user_id")
        .distinct()
    )
    shared_sessions = (
        top_n_per_group(pairs, ["session_id"], ["user_id"], max_users + 1, "place")
        .groupBy("session_id")
        .agg(collect_list("user_id").alias("users"))
        .filter(size("users").between(2, max_users))
    )
    edges = shared_sessions.select(
        array_min("users").alias("a"), explode("users").alias("b")
    )
    members = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    user_groups = salted_join(members, group_sizes, ["group_id"]).unionByName(
        group_sizes.withColumn("user_id", col("group_id"))
    )
    return (
        user_events.select("user_id")
        .distinct()
        .join(user_groups, "user_id", "left")
        .withColumn("group_id", coalesce("group_id", "user_id"))
        .fillna({"group_size": 1})
    )


def _user_activity_by_period(events: DataFrame, period: Column) -> DataFrame:
    """Return one row per user and active period, with a ``bought`` flag for any purchase."""
    return (
        events.filter(all_not_null("user_id", "event_at"))
        .groupBy("user_id", period.alias("period"))
        .agg((count_if(is_event_type(PURCHASE)) > 0).alias("bought"))
    )
