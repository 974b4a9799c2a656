"""Run the streaming jobs against the input recorded in a snapshot directory.

The input is replayed in ``portions`` chunks. The streams process each chunk and then stop, so
every subsequent chunk restarts them from their checkpoints.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.models.products import load_products
from tillhouse.snapshot import Snapshot
from tillhouse.sources import feed, landing
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import RAW_EVENTS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import carts, clean, ingest, live_marts
from tillhouse.streaming.runtime import AVAILABLE_NOW, Trigger, stopped_afterwards

NUM_FEED_CHUNKS = 3


def stream_ingest(
    spark: SparkSession, data_dir: str, portions: int = NUM_FEED_CHUNKS
) -> DataFrame:
    """Ingest the batches as they land, oldest first, and return the stored events."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse()
    folder = create_scratch_folder(spark, "landing")
    batches = landing.list_batches(spark, snapshot.restore_landed_files())
    for chunk_index in range(portions):
        start, end = (
            len(batches) * n // portions for n in (chunk_index, chunk_index + 1)
        )
        for batch in batches[start:end]:
            warehouse.files.move(
                batch.path, landing.safe_join_path(folder, batch.file_name)
            )
        ingest.ingest_available_now(warehouse, folder)
    return warehouse.read(RAW_EVENTS)


def stream_dedup_events(
    spark: SparkSession, data_dir: str, portions: int = NUM_FEED_CHUNKS
) -> DataFrame:
    """Return the feed's validated, deduplicated events with late arrivals flagged."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse()
    for folder in _replay_snapshot_feed(snapshot, portions):
        clean_query = clean.start_clean_events(warehouse, folder, AVAILABLE_NOW)
        with stopped_afterwards(clean_query):
            clean.start_quarantine(warehouse, folder, AVAILABLE_NOW).awaitTermination()
            clean_query.awaitTermination()
    return warehouse.read(clean.CLEAN_EVENTS)


def stream_reject_alerts(
    spark: SparkSession, data_dir: str, portions: int = NUM_FEED_CHUNKS
) -> DataFrame:
    """Return the feed's hourly reject rates and alerts."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse()
    for folder in _replay_snapshot_feed(snapshot, portions):
        clean.start_reject_alerts(warehouse, folder, AVAILABLE_NOW).awaitTermination()
    return warehouse.read(clean.REJECT_ALERTS)


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, portions: int = NUM_FEED_CHUNKS
) -> DataFrame:
    """Replay the feed and return the live revenue mart."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse()
    _run_downstream_stream(
        warehouse, _replay_snapshot_feed(snapshot, portions), live_marts.start_revenue
    )
    return warehouse.read(live_marts.LIVE_REVENUE)


def stream_session_funnel(
    spark: SparkSession, data_dir: str, portions: int = NUM_FEED_CHUNKS
) -> DataFrame:
    """Replay the feed and return the live funnel mart."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse()
    _run_downstream_stream(
        warehouse, _replay_snapshot_feed(snapshot, portions), live_marts.start_funnel
    )
    return warehouse.read(live_marts.LIVE_FUNNEL)


def stream_top_products(
    spark: SparkSession, data_dir: str, portions: int = NUM_FEED_CHUNKS
) -> DataFrame:
    """Replay the feed and return the live top products mart."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse()
    load_products(warehouse, snapshot.products)
    _run_downstream_stream(
        warehouse, _replay_snapshot_feed(snapshot, portions), live_marts.start_board
    )
    return warehouse.read(live_marts.LIVE_TOP_PRODUCTS)


def stream_cart_to_purchase(
    spark: SparkSession, data_dir: str, portions: int = NUM_FEED_CHUNKS
) -> DataFrame:
    """Replay the feed and return each cart event with its purchase within 30 minutes, if any."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse()
    _run_downstream_stream(
        warehouse, _replay_snapshot_feed(snapshot, portions), carts.start_cart_outcomes
    )
    return carts.read_latest_outcomes(warehouse)


def _replay_snapshot_feed(snapshot: Snapshot, portions: int) -> Iterator[str]:
    return feed.replay_feed(
        snapshot.feed, create_scratch_folder(snapshot.spark, "feed"), portions
    )


def _run_downstream_stream(
    warehouse: Warehouse,
    feed_folders: Iterator[str],
    start_downstream: Callable[[Warehouse, Trigger], StreamingQuery],
) -> None:
    """For each feed chunk, run the clean events stream and then the downstream stream."""
    for folder in feed_folders:
        clean.start_clean_events(warehouse, folder, AVAILABLE_NOW).awaitTermination()
        start_downstream(warehouse, AVAILABLE_NOW).awaitTermination()
