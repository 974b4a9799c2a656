"""Customer journey analytics: strict funnels, cart abandonment, attribution and sessionization."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from tillhouse.functions.measures import (
    all_not_null,
    event_amount,
    is_event_type,
    safe_divide,
    sum_or_zero,
    sum_columns,
)
from tillhouse.functions.times import seconds_between
from tillhouse.operators.ordered import Ordered, exact_median, as_of_join
from tillhouse.sources.scratch import materialize
from tillhouse.vocabulary import ADD_TO_CART, CART_EVENT_TYPES, PAGE_VIEW, PURCHASE


def strict_funnel(events_df: DataFrame) -> DataFrame:
    """Count sessions reaching each ordered funnel stage (view, cart, purchase) per start date.

    Events with equal timestamps count as in order, and products need not match across stages.
    The median time to purchase is measured from a session's first view to the first purchase
    that completes the funnel.
    """
    event_at = col("event_at")
    stage = (
        when(is_event_type(PAGE_VIEW), 1)
        .when(is_event_type(ADD_TO_CART), 2)
        .when(is_event_type(PURCHASE), 3)
    )
    valid_df = events_df.filter(all_not_null("session_id", "event_at"))
    steps_df = valid_df.withColumns({"stage": stage, "scatter": F.hash("event_id")})
    view_time = when(is_event_type(PAGE_VIEW), event_at)
    cart_time = when(
        is_event_type(ADD_TO_CART) & all_not_null("earlier_view"), event_at
    )
    purchase_time = when(
        is_event_type(PURCHASE) & all_not_null("earlier_cart"), event_at
    )
    sessions_df = (
        Ordered(steps_df, ["session_id"], ["event_at", "stage", "scatter"])
        .min_before("earlier_view", view_time)
        .min_before("earlier_cart", cart_time)
        .rows()
        .groupBy("session_id")
        .agg(
            F.min(event_at).cast("date").alias("session_date"),
            F.min(view_time).alias("viewed_at"),
            F.min(cart_time).alias("carted_at"),
            seconds_between(F.min(view_time), F.min(purchase_time)).alias("seconds"),
        )
    )
    duration_counts_df = materialize(
        sessions_df.groupBy("session_date", "seconds").agg(
            count("*").alias("sessions"),
            count("viewed_at").alias("viewed"),
            count("carted_at").alias("carted"),
            count("seconds").alias("purchased"),
        ),
        "strict-funnel",
    )
    medians_df = exact_median(
        duration_counts_df, ["session_date"], "seconds", "purchased"
    )
    return (
        duration_counts_df.groupBy("session_date")
        .agg(*sum_columns("sessions", "viewed", "carted", "purchased"))
        .join(medians_df, "session_date", "left")
        .withColumnRenamed("median", "median_seconds_to_purchase")
    )


def abandoned_carts(events_df: DataFrame) -> DataFrame:
    """Compute cart abandonment count, rate and value per product.

    A cart is abandoned if the session adds the product and does not subsequently purchase it.
    """
    event_at = col("event_at")
    is_cart = is_event_type(ADD_TO_CART)
    carts_df = (
        events_df.filter(all_not_null("session_id", "product_id", "event_at"))
        .filter(col("event_type").isin(*CART_EVENT_TYPES))
        .groupBy("session_id", "product_id")
        .agg(
            F.min(when(is_cart, event_at)).alias("first_cart"),
            F.max(when(~is_cart, event_at)).alias("last_purchase"),
            F.sum(when(is_cart, event_amount())).alias("value"),
        )
        .filter(all_not_null("first_cart"))
    )
    is_abandoned = col("last_purchase").isNull() | (
        col("last_purchase") < col("first_cart")
    )
    return carts_df.groupBy("product_id").agg(
        count("*").alias("carts"),
        count_if(is_abandoned).alias("abandoned_carts"),
        safe_divide(count_if(is_abandoned), count("*")).alias("abandonment_rate"),
        sum_or_zero(when(is_abandoned, col("value"))).alias("abandoned_value"),
    )


def last_view_attribution(
    events_df: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Attribute each purchase to the user's latest view of the product within ``lookback``.

    Purchases without a matching view are retained with null attribution columns.
    """
    join_keys = ["user_id", "product_id"]
    columns = [*join_keys, "event_at", "event_id", "session_id"]
    purchases_df = events_df.filter(is_event_type(PURCHASE)).select(*columns)
    views_df = events_df.filter(is_event_type(PAGE_VIEW)).select(*columns)
    matched_view = col("match")
    is_same_session = coalesce(matched_view.session_id == col("session_id"), lit(False))
    return as_of_join(
        purchases_df, views_df, join_keys, "event_at", within=lookback
    ).select(
        "event_id",
        matched_view.event_id.alias("view_event_id"),
        seconds_between(matched_view.event_at, col("event_at")).alias(
            "seconds_since_view"
        ),
        when(matched_view.isNotNull(), is_same_session).alias("same_session"),
    )


def visits(
    events_df: DataFrame, inactivity_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each user's events into visits, regardless of session ID.

    A new visit starts when the time since the previous event exceeds ``inactivity_gap``.
    """
    event_at = col("event_at")
    previous_at = col("previous_at")
    visit_start = when(
        previous_at.isNull() | (event_at - previous_at > lit(inactivity_gap)), event_at
    )
    valid_df = events_df.filter(all_not_null("user_id", "event_at"))
    salted_df = valid_df.withColumn("scatter", F.hash("event_id"))
    return (
        Ordered(salted_df, ["user_id"], ["event_at", "scatter"])
        .last_before("previous_at", event_at)
        .last_before("opened_at", visit_start)
        .rows()
        .groupBy("user_id", coalesce(visit_start, "opened_at").alias("started_at"))
        .agg(
            F.max(event_at).alias("ended_at"),
            count("*").alias("events"),
            count_if(is_event_type(PURCHASE)).alias("purchases"),
            count_distinct("session_id").alias("session_ids"),
        )
    )
