"""Staging views: expose the stored tables with the names and columns used downstream.

Staging does no filtering or cleaning, so data quality tests see the data exactly as stored.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.sources.tables import (
    COUNTER_COLUMNS,
    INGEST_RUNS,
    QUARANTINE,
    RAW_EVENTS,
    Table,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.vocabulary import TEXT_KEYS


@dataclass(frozen=True)
class StagingView:
    """A named projection of one stored table."""

    name: str
    source: Table
    select: tuple[str, ...]

    def over(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.select)

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self.over(warehouse.read(self.source))

    def define(self, warehouse: Warehouse) -> None:
        """Register this as a temporary view in the Spark session.

        The view reflects later loads and compactions without being registered again.
        """
        query = warehouse.as_sql(self.source, self.select)
        warehouse.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {self.name} AS {query}")


STG_EVENTS = StagingView(
    "stg_events", RAW_EVENTS, (*TEXT_KEYS, "price", "quantity", "event_ts AS event_at")
)
STG_QUARANTINED_EVENTS = StagingView(
    "stg_quarantined_events",
    QUARANTINE,
    ("event_id", "raw_event", "error_message", "quarantined_at"),
)
STG_INGEST_RUNS = StagingView(
    "stg_ingest_runs",
    INGEST_RUNS,
    (
        "batch_id",
        "source_file",
        *COUNTER_COLUMNS,
        "ingested_at",
        "round(try_divide(rejected, events_read), 4) AS reject_rate",
    ),
)
VIEWS = (STG_EVENTS, STG_QUARANTINED_EVENTS, STG_INGEST_RUNS)
