"""Feed profiling: late arrivals, out-of-order deliveries and conflicting duplicates."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    struct,
    when,
)

from tillhouse.functions.measures import (
    all_not_null,
    event_amount,
    is_event_type,
    safe_divide,
    sum_or_zero,
)
from tillhouse.functions.times import to_utc_date, seconds_between
from tillhouse.ingestion.validate import first_valid_deliveries
from tillhouse.operators.ordered import Ordered
from tillhouse.sources.feed import ARRIVAL_ORDER
from tillhouse.sources.tables import EVENT_COLUMNS
from tillhouse.vocabulary import PURCHASE


def find_out_of_order_deliveries(feed: DataFrame) -> DataFrame:
    """Return deliveries with an earlier event time than the previous delivery in their session."""
    session_events = feed.filter(all_not_null("session_id", "event_ts"))
    seconds_behind = seconds_between(col("event_ts"), col("previous_event_ts")).alias(
        "seconds_behind"
    )
    return (
        Ordered(session_events, ["session_id"], ARRIVAL_ORDER)
        .last_before("previous_event_ts", col("event_ts"))
        .rows()
        .filter(col("event_ts") < col("previous_event_ts"))
        .select(
            "feed_id",
            "session_id",
            "event_id",
            "event_ts",
            "previous_event_ts",
            seconds_behind,
        )
    )


def date_coverage(
    feed: DataFrame,
    max_age: timedelta = timedelta(days=14),
    max_lead: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Return each batch date's event date range and counts of events outside the expected window."""
    age = col("received_at") - col("event_ts")
    return feed.groupBy(to_utc_date("received_at").alias("batch_date")).agg(
        count("*").alias("events"),
        count_if(col("event_ts").isNull()).alias("without_time"),
        count_distinct(to_utc_date("event_ts")).alias("dates_seen"),
        F.min(to_utc_date("event_ts")).alias("first_date"),
        F.max(to_utc_date("event_ts")).alias("last_date"),
        count_if(age > lit(max_age)).alias("too_old"),
        count_if(-age > lit(max_lead)).alias("in_future"),
    )


def find_conflicting_duplicates(feed: DataFrame) -> DataFrame:
    """Return event ids redelivered with a different payload, which deduplication silently drops."""
    payload_cols = [name for name in EVENT_COLUMNS if name != "event_id"]
    versions = (
        feed.filter(all_not_null("event_id"))
        .groupBy(*EVENT_COLUMNS)
        .agg(count("*").alias("copies"), F.min(struct(*ARRIVAL_ORDER)).alias("arrival"))
    )
    # Wrap each column in a struct so that min and max compare nulls instead of ignoring them.
    differing_cols = [
        when(F.min(struct(name)) != F.max(struct(name)), name) for name in payload_cols
    ]
    return (
        versions.groupBy("event_id")
        .agg(
            F.sum("copies").alias("deliveries"),
            count("*").alias("versions"),
            concat_ws(",", *differing_cols).alias("differing_columns"),
            F.min("arrival").feed_id.alias("first_feed_id"),
        )
        .filter(col("versions") > 1)
    )


def profile_lateness(feed: DataFrame) -> DataFrame:
    """Aggregate events and revenue by calendar days between event time and first valid delivery."""
    days_late = datediff(to_utc_date("received_at"), to_utc_date("event_ts")).alias(
        "days_late"
    )
    profile = (
        first_valid_deliveries(
            feed, ["received_at", "event_ts", "event_type", "price", "quantity"]
        )
        .groupBy(days_late)
        .agg(
            count("*").alias("events"),
            count_if(is_event_type(PURCHASE)).alias("purchases"),
            sum_or_zero(when(is_event_type(PURCHASE), event_amount())).alias(
                "gross_revenue"
            ),
        )
    )
    cumulative_events = F.sum("events").over(Window.orderBy("days_late"))
    total_events = F.sum("events").over(Window.partitionBy())
    return profile.withColumn(
        "cumulative_share", safe_divide(cumulative_events, total_events)
    )
