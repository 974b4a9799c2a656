"""Streams that consume the raw feed: clean events, quarantine and reject alerts.

The feed is validated and deduplicated once, into ``clean_events``. The live marts stream from that
table and do not depend on the order or batching of its rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.measures import rounded_rate
from tillhouse.ingestion.load import quarantine_deliveries
from tillhouse.ingestion.validate import is_valid, validate_feed
from tillhouse.sources.feed import ARRIVAL_ORDER, read_feed_stream
from tillhouse.sources.tables import EVENT_COLUMNS, EVENT_FEED, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runtime import EVERY_MINUTE, Stream, Trigger, deduplicate_keys

CLEAN_EVENTS = Table(
    "clean_events",
    {**EVENT_COLUMNS, "received_at": "timestamp_ntz", "is_late": "boolean"},
    sort_by=("event_type", "event_ts"),
    dated_by="event_ts",
    is_followed=True,
)
REJECT_ALERTS = Table(
    "reject_alerts",
    {
        "hour_start": "timestamp_ntz",
        "events_read": "bigint",
        "rejected": "bigint",
        "reject_rate": "double",
        "alert": "boolean",
    },
)


def start_clean_events(
    warehouse: Warehouse,
    feed_folder: str,
    trigger: Trigger = EVERY_MINUTE,
    late_after: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Append each event's first valid delivery to ``clean_events``, flagging late arrivals.

    The state store tracks only event IDs. It identifies the IDs first seen in a micro-batch, and
    the earliest delivery of each is then selected from that micro-batch's rows.
    """
    feed = read_feed_stream(warehouse.spark, feed_folder)
    valid_df = validate_feed(feed).filter(is_valid()).select(*EVENT_FEED.columns)
    changes = valid_df.unionByName(
        deduplicate_keys(valid_df, ["event_id"]), allowMissingColumns=True
    )
    payload = struct(*[name for name in EVENT_FEED.columns if name != "event_id"])
    arrival_order = when(isnull("is_new"), struct(*ARRIVAL_ORDER))

    def select_first_deliveries(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.groupBy("event_id")
            .agg(
                min_by(payload, arrival_order).alias("first"),
                F.max("is_new").alias("is_new"),
            )
            .filter("is_new")
            .select("event_id", "first.*")
            .withColumn(
                "is_late", col("received_at") - col("event_ts") > lit(late_after)
            )
        )

    stream = Stream(warehouse, CLEAN_EVENTS.name, trigger)
    return stream.append_to(CLEAN_EVENTS, changes, select_first_deliveries)


def start_quarantine(
    warehouse: Warehouse, feed_folder: str, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Append every invalid delivery to the quarantine table with its rejection reason."""
    stream = Stream(warehouse, "feed_quarantine", trigger)
    invalid_df = validate_feed(read_feed_stream(warehouse.spark, feed_folder)).filter(
        ~is_valid()
    )

    def write_batch(batch_df: DataFrame, epoch_id: int) -> None:
        quarantine_deliveries(warehouse, batch_df, stream.load_id(epoch_id))

    return stream.start(invalid_df, "append", write_batch)


def start_reject_alerts(
    warehouse: Warehouse,
    feed_folder: str,
    trigger: Trigger = EVERY_MINUTE,
    threshold: float = 0.1,
) -> StreamingQuery:
    """Maintain hourly reject rates in ``reject_alerts``, flagging those above ``threshold``.

    The table has one row per hour, including the current one, and is small enough to overwrite.
    """
    events_read = col("events_read")
    rejected = col("rejected")
    hourly_rates = (
        validate_feed(read_feed_stream(warehouse.spark, feed_folder))
        .groupBy(window("received_at", "1 hour"))
        .agg(count("*").alias("events_read"), count_if(~is_valid()).alias("rejected"))
        .withColumn("hour_start", col("window.start"))
        .withColumns(
            {
                "reject_rate": rounded_rate(rejected, events_read),
                "alert": rejected / events_read > threshold,
            }
        )
    )
    stream = Stream(warehouse, REJECT_ALERTS.name, trigger)
    return stream.start(
        hourly_rates, "complete", lambda df, _: warehouse.replace(REJECT_ALERTS, df)
    )


def read_clean_events_stream(warehouse: Warehouse) -> DataFrame:
    """Read ``clean_events`` as a stream, renaming ``event_ts`` to its staging name ``event_at``.

    Only the original load parts are read, because compacted parts would duplicate their rows.
    """
    warehouse.create(CLEAN_EVENTS)
    reader = warehouse.spark.readStream.schema(CLEAN_EVENTS.ddl).option(
        "maxFileAge", "36500d"
    )
    path = warehouse.folder(CLEAN_EVENTS).loads_pattern()
    events = reader.parquet(path, recursiveFileLookup=True, pathGlobFilter="*.parquet")
    return events.withColumnRenamed("event_ts", "event_at")
