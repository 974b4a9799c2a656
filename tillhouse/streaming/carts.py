"""Match each add-to-cart event to the purchase that followed it within a time limit, if any.

Matching uses event time only, so a purchase may arrive before its cart event or weeks after it. A
stream-stream join would pair every cart event in a session with every purchase. Instead, each
micro-batch as-of joins its cart events and purchases with the clean events for the same sessions,
products and dates.

A cart event gets one row on arrival and another if a better match arrives later. A match can only
improve, so the table is append-only and readers take the earliest purchase for each cart event.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, sequence, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.measures import all_not_null, is_event_type
from tillhouse.models.staging import STG_EVENTS
from tillhouse.operators.ordered import as_of_join
from tillhouse.operators.skew import salted_join
from tillhouse.sources.manifest import PART_COLUMN, Manifest
from tillhouse.sources.parts import part_name
from tillhouse.sources.scratch import materialized
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.clean import CLEAN_EVENTS, read_clean_events_stream
from tillhouse.streaming.runtime import EVERY_MINUTE, Stream, Trigger
from tillhouse.vocabulary import ADD_TO_CART, CART_EVENT_TYPES, PURCHASE

CART_OUTCOMES = Table(
    "cart_outcomes",
    {
        "cart_event_id": "string",
        "session_id": "string",
        "product_id": "string",
        "carted_at": "timestamp_ntz",
        "purchase_event_id": "string",
        "purchased_at": "timestamp_ntz",
    },
)

_JOIN_KEYS = ["session_id", "product_id"]


def start_cart_outcomes(
    warehouse: Warehouse,
    trigger: Trigger = EVERY_MINUTE,
    within: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Match each cart event to the session's next purchase of that product, up to ``within`` later."""
    stream = Stream(warehouse, CART_OUTCOMES.name, trigger)

    def write_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with materialized(
            _union_with_stored_candidates(warehouse, batch_df, within)
        ) as events:
            warehouse.append(
                CART_OUTCOMES,
                _match_carts_to_purchases(events, within),
                stream.load_id(epoch_id),
            )

    events_stream = _select_carts_and_purchases(
        read_clean_events_stream(warehouse), part_name()
    )
    return stream.start(events_stream, "append", write_batch)


def read_latest_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return one row per cart event. A null purchase means the cart is abandoned or still open."""
    purchase = when(
        all_not_null("purchased_at"), struct("purchased_at", "purchase_event_id")
    )
    cart_columns = ["cart_event_id", *_JOIN_KEYS, "carted_at"]
    outcomes = (
        warehouse.read(CART_OUTCOMES)
        .groupBy(*cart_columns)
        .agg(F.min(purchase).alias("best"))
    )
    return outcomes.select(*cart_columns, "best.purchase_event_id", "best.purchased_at")


def _select_carts_and_purchases(events: DataFrame, *extra_columns: Column) -> DataFrame:
    filtered_df = events.filter(col("event_type").isin(*CART_EVENT_TYPES))
    return filtered_df.select(
        *_JOIN_KEYS, "event_at", "event_id", "event_type", *extra_columns
    )


def _union_with_stored_candidates(
    warehouse: Warehouse, arrived: DataFrame, within: timedelta
) -> DataFrame:
    """Union the ``arrived`` events with stored events that could match them, flagged ``is_old``.

    A load is never split across micro-batches, so the micro-batch's own parts are not scanned.
    """
    start_date, end_date = (
        (col("event_at") + lit(offset)).cast("date") for offset in (-within, within)
    )
    dates_df = arrived.select(
        PART_COLUMN, explode(sequence(start_date, end_date)).alias("day")
    )
    batch_locations, dates = dates_df.agg(
        collect_set(PART_COLUMN), collect_set("day")
    ).first()
    other_parts = [
        p
        for p in warehouse.manifest(CLEAN_EVENTS).parts
        if p.location not in batch_locations
    ]
    stored_events = warehouse.read_on(CLEAN_EVENTS, dates, Manifest(parts=other_parts))
    candidates = _select_carts_and_purchases(STG_EVENTS.over(stored_events))
    old_events = salted_join(
        candidates, arrived.select(*_JOIN_KEYS).distinct(), _JOIN_KEYS
    )
    new_events = arrived.drop(PART_COLUMN).withColumn("is_old", lit(False))
    return new_events.unionByName(old_events.withColumn("is_old", lit(True)))


def _match_carts_to_purchases(events: DataFrame, within: timedelta) -> DataFrame:
    """Return the outcome of each cart event that is new or whose first matching purchase is new.

    A new purchase also appears as an old one if its load has already been compacted. The new copy
    sorts first, so the join selects it.
    """
    carts, purchases = (
        events.filter(is_event_type(event_type)).select(
            *_JOIN_KEYS, "event_at", "event_id", "is_old"
        )
        for event_type in (ADD_TO_CART, PURCHASE)
    )
    return (
        as_of_join(
            carts, purchases, _JOIN_KEYS, "event_at", forward=True, within=within
        )
        .filter("NOT is_old OR NOT match.is_old")
        .select("event_id", *_JOIN_KEYS, "event_at", "match.event_id", "match.event_at")
        .toDF(*CART_OUTCOMES.columns)
    )
