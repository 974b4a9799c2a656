"""Run all live feed streaming queries as one job. The product dimension must be loaded first."""

from collections.abc import Iterator

from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import carts, clean, live_marts
from tillhouse.streaming.runtime import AVAILABLE_NOW, EVERY_MINUTE, Trigger


def start(
    warehouse: Warehouse, feed_folder: str, trigger: Trigger = EVERY_MINUTE
) -> list[StreamingQuery]:
    """Start all streaming queries and return them without waiting for termination."""
    return list(_start_streams(warehouse, feed_folder, trigger))


def run_available_now(warehouse: Warehouse, feed_folder: str) -> None:
    """Run each streaming query in turn on the data that arrived since the last run, then stop."""
    for query in _start_streams(warehouse, feed_folder, AVAILABLE_NOW):
        query.awaitTermination()


def _start_streams(
    warehouse: Warehouse, feed_folder: str, trigger: Trigger
) -> Iterator[StreamingQuery]:
    yield clean.start_clean_events(warehouse, feed_folder, trigger)
    yield clean.start_quarantine(warehouse, feed_folder, trigger)
    yield clean.start_reject_alerts(warehouse, feed_folder, trigger)
    yield live_marts.start_revenue(warehouse, trigger)
    yield live_marts.start_funnel(warehouse, trigger)
    yield live_marts.start_board(warehouse, trigger)
    yield carts.start_cart_outcomes(warehouse, trigger)
