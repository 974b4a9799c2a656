"""Transformations from staged events to the three daily marts.

The marts use the finest useful grain, so they can be rolled up to any window. Stored events are
not revalidated, and a null date or session id is grouped like any other value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr

from tillhouse.functions.measures import (
    event_amount,
    is_event_type,
    rounded_rate,
    sum_columns,
)
from tillhouse.functions.times import to_utc_date
from tillhouse.models.products import count_listings
from tillhouse.vocabulary import EVENT_TYPES, PURCHASE

FUNNEL_COUNT_COLUMNS = (
    "total_sessions",
    *(f"sessions_with_{stage}" for stage in EVENT_TYPES),
)
SALES_MEASURES = ("num_purchases", "units_sold", "gross_revenue")


def select_purchases(events: DataFrame) -> DataFrame:
    """Filter to purchase events and add ``event_date`` and ``amount``."""
    derived_columns = {"event_date": to_utc_date("event_at"), "amount": event_amount()}
    return events.filter(is_event_type(PURCHASE)).withColumns(derived_columns)


def daily_revenue(events: DataFrame) -> DataFrame:
    """Aggregate purchases, purchasing users and gross revenue for each day with a purchase."""
    return (
        select_purchases(events)
        .groupBy("event_date")
        .agg(
            count("*").alias("num_purchases"),
            count_distinct("user_id").alias("num_purchasing_users"),
            F.sum("amount").alias("gross_revenue"),
        )
    )


def aggregate_product_sales(events: DataFrame) -> DataFrame:
    """Aggregate purchases, units and revenue by day and product, including uncataloged products."""
    return (
        select_purchases(events)
        .groupBy("event_date", "product_id")
        .agg(
            count("*").alias("num_purchases"),
            F.sum("quantity").alias("units_sold"),
            F.sum("amount").alias("gross_revenue"),
        )
    )


def top_products(events: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by day and product, using the catalog's category and the price paid.

    Products missing from the catalog are dropped, and a product listed twice is counted twice.
    """
    measure_exprs = [f"{name} * listings AS {name}" for name in SALES_MEASURES]
    matched_sales = aggregate_product_sales(events).join(
        count_listings(products), "product_id"
    )
    return matched_sales.selectExpr(
        "event_date", "product_id", "product_category", *measure_exprs
    )


def with_session_columns(events: DataFrame) -> DataFrame:
    """Add session-level columns, treating each event as a single-event session."""
    stage_flags = [
        f"if(event_type = '{stage}', 1, 0) AS has_{stage}" for stage in EVENT_TYPES
    ]
    return events.selectExpr("*", "event_at AS started_at", "1 AS events", *stage_flags)


def aggregate_sessions(events: DataFrame) -> DataFrame:
    """Return each session's start time, event count and funnel stages reached, in any order."""
    return (
        with_session_columns(events)
        .groupBy("session_id")
        .agg(*map(expr, _session_agg_exprs()))
    )


def funnel_conversion(events: DataFrame) -> DataFrame:
    """Count sessions reaching view, cart and purchase by start date, with conversion rates."""
    return funnel_from_sessions(aggregate_sessions(events))


def funnel_from_sessions(sessions: DataFrame) -> DataFrame:
    """Compute :func:`funnel_conversion` from pre-aggregated sessions."""
    return aggregate_funnel_counts(_with_funnel_counts(sessions, weight="1"))


def aggregate_funnel_counts(counts: DataFrame) -> DataFrame:
    """Sum funnel counts per date and derive the conversion rates.

    Stages are counted independently, so a rate can exceed 1.
    """
    _, view_col, cart_col, purchase_col = FUNNEL_COUNT_COLUMNS
    rates = {
        "view_to_cart_rate": rounded_rate(cart_col, view_col),
        "cart_to_purchase_rate": rounded_rate(purchase_col, cart_col),
    }
    return (
        counts.groupBy("session_date")
        .agg(*sum_columns(*FUNNEL_COUNT_COLUMNS))
        .withColumns(rates)
    )


def compute_funnel_deltas(partial_sessions: DataFrame) -> DataFrame:
    """Compute the change in each date's funnel counts caused by the rows flagged ``is_new``.

    ``partial_sessions`` must cover all events of the affected sessions, individually or
    pre-aggregated. Each session's previous state is retracted and its current state added, which
    also moves the session if its start date has changed.
    """
    sessions = partial_sessions.groupBy("session_id").agg(
        expr(f"struct({', '.join(_session_agg_exprs('NOT is_new'))}) AS was"),
        expr(f"struct({', '.join(_session_agg_exprs())}) AS now"),
    )
    date_changed = (
        "was.events > 0 AND was.session_date IS DISTINCT FROM now.session_date"
    )
    stack_expr = f"stack(2, was, -1, false, now, 1, {date_changed}) AS (session, weight, moved_in)"
    changelog = sessions.selectExpr(stack_expr).selectExpr(
        "session.*", "weight", "moved_in"
    )
    return (
        _with_funnel_counts(changelog.filter("events > 0"), weight="weight")
        .groupBy("session_date")
        .agg(
            *sum_columns(*FUNNEL_COUNT_COLUMNS),
            count_if("moved_in").alias("sessions_moved_in"),
        )
    )


def _session_agg_exprs(predicate: str = "true") -> list[str]:
    """Return SQL expressions that aggregate a session over its rows matching ``predicate``.

    A session is attributed to the date of its first event, so one spanning midnight counts once.
    """
    started_at = f"min(if({predicate}, started_at, NULL))"
    return [
        f"{started_at} AS started_at",
        f"date({started_at}) AS session_date",
        f"sum(if({predicate}, events, 0)) AS events",
        *(
            f"max(if({predicate}, has_{stage}, 0)) AS has_{stage}"
            for stage in EVENT_TYPES
        ),
    ]


def _with_funnel_counts(sessions: DataFrame, weight: str) -> DataFrame:
    """Add each aggregated session's contribution to the funnel counts, multiplied by ``weight``."""
    stage_counts = [
        f"{weight} * has_{stage} AS sessions_with_{stage}" for stage in EVENT_TYPES
    ]
    return sessions.selectExpr("*", f"{weight} AS total_sessions", *stage_counts)
