"""Incremental marts over the clean events. Cost scales with micro-batch size, not with history."""

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, window
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.measures import revenue_desc, sum_columns
from tillhouse.models import marts
from tillhouse.models.products import deduplicate_products, read_products
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.sources.tables import DAILY_REVENUE, FUNNEL_CONVERSION, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.clean import read_clean_events_stream
from tillhouse.streaming.runtime import EVERY_MINUTE, Stream, Trigger, deduplicate_keys

LIVE_REVENUE = dataclasses.replace(DAILY_REVENUE, name="live_daily_revenue")
LIVE_FUNNEL = dataclasses.replace(FUNNEL_CONVERSION, name="live_funnel_conversion")
LIVE_TOP_PRODUCTS = Table(
    "live_top_products",
    {
        "window_start": "timestamp_ntz",
        "revenue_rank": "int",
        "product_id": "string",
        "product_category": "string",
        "units_sold": "bigint",
        "gross_revenue": "double",
    },
)


def start_revenue(
    warehouse: Warehouse, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Maintain ``live_daily_revenue``. A late purchase updates its event date, however old.

    Purchase counts and revenue are additive. User counts become additive by counting only each
    user's first purchase of the day, so the state store tracks only (date, user) pairs.
    """
    purchases = marts.select_purchases(read_clean_events_stream(warehouse))
    sales_deltas = purchases.selectExpr(
        "event_date",
        "1 AS num_purchases",
        "0 AS num_purchasing_users",
        "amount AS gross_revenue",
    )
    user_deltas = deduplicate_keys(purchases, ["event_date", "user_id"]).selectExpr(
        "event_date",
        "0 AS num_purchases",
        "1 AS num_purchasing_users",
        "0D AS gross_revenue",
    )

    def merge_revenue(mart: DataFrame, changes: DataFrame) -> DataFrame:
        totals = sum_columns("num_purchases", "num_purchasing_users", "gross_revenue")
        return mart.unionByName(changes).groupBy("event_date").agg(*totals)

    stream = Stream(warehouse, LIVE_REVENUE.name, trigger)
    return stream.fold_into(
        LIVE_REVENUE, sales_deltas.unionByName(user_deltas), merge_revenue
    )


def start_funnel(
    warehouse: Warehouse, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Maintain ``live_funnel_conversion`` as sessions gain events or move to an earlier date.

    A session's state is its distinct (date, event type) pairs, stored as ``marks``, at most three
    per day. Flagging the pairs added by a micro-batch gives the session's state before and after.
    """
    events = read_clean_events_stream(warehouse).selectExpr(
        "session_id", "struct(date(event_at) AS event_at, event_type) AS mark"
    )
    all_steps = (
        events.groupBy("session_id")
        .agg(collect_set("mark").alias("marks"))
        .selectExpr("session_id", "explode(marks) AS mark", "false AS is_new")
    )
    new_steps = deduplicate_keys(events, ["session_id", "mark"])

    def merge_funnel(mart: DataFrame, changes: DataFrame) -> DataFrame:
        session_steps = (
            changes.repartition("session_id")
            .groupBy("session_id", "mark.event_at", "mark.event_type")
            .agg(F.max("is_new").alias("is_new"))
        )
        deltas = marts.compute_funnel_deltas(marts.with_session_columns(session_steps))
        counts = mart.unionByName(deltas, allowMissingColumns=True)
        return marts.aggregate_funnel_counts(counts).filter("total_sessions > 0")

    stream = Stream(warehouse, LIVE_FUNNEL.name, trigger)
    return stream.fold_into(LIVE_FUNNEL, new_steps.unionByName(all_steps), merge_funnel)


def start_board(
    warehouse: Warehouse, trigger: Trigger = EVERY_MINUTE, places: int = 3
) -> StreamingQuery:
    """Maintain the top catalog products by revenue over 24-hour windows that slide every 6 hours.

    Clean purchases are never negative, so totals never decrease and a product can enter the top N
    only in a micro-batch that changes its total. Re-ranking the previous top N with the changed
    totals is therefore exact. Changed totals join to the product dimension as of that micro-batch.
    """
    totals = (
        marts.select_purchases(read_clean_events_stream(warehouse))
        .groupBy(window("event_at", "24 hours", "6 hours"), "product_id")
        .agg(
            F.sum("quantity").alias("units_sold"),
            F.sum("amount").alias("gross_revenue"),
        )
        .withColumn("window_start", col("window.start"))
    )
    value_columns = ("listings", "product_category", "units_sold", "gross_revenue")
    max_exprs = [F.max(name).alias(name) for name in value_columns]
    order_by = [revenue_desc(), "product_id"]

    def merge_top_products(mart: DataFrame, changes: DataFrame) -> DataFrame:
        catalog = deduplicate_products(read_products(warehouse))
        # A left join consumes all changes even if the catalog is empty, so their state is updated.
        candidates = (
            changes.join(catalog, "product_id", "left")
            .unionByName(mart.withColumn("listings", lit(1)), allowMissingColumns=True)
            .groupBy("window_start", "product_id")
            .agg(*max_exprs)
            .filter("listings > 0")
        )
        return top_n_per_group(
            candidates, ["window_start"], order_by, places, "revenue_rank"
        )

    return Stream(warehouse, LIVE_TOP_PRODUCTS.name, trigger).fold_into(
        LIVE_TOP_PRODUCTS, totals, merge_top_products
    )
