"""Freshness checks that compare the stored marts with the event table and the landing folder."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.models.build import MARTS, Mart
from tillhouse.models.refresh import REFRESH_FUNCTIONS
from tillhouse.quality.suite import DataTestsFailed
from tillhouse.sources.landing import Batch, list_batches
from tillhouse.sources.tables import RAW_EVENTS, create_literal_df
from tillhouse.sources.warehouse import Warehouse

_REPORT_SCHEMA = (
    "model string, mart_rows bigint, newest_date date, "
    "days_behind_events int, days_behind_landing int, stale boolean"
)


@dataclass(frozen=True)
class Freshness:
    """Result of a freshness check: a lag report with one row per mart, and the stale marts."""

    report: DataFrame
    stale: Sequence[Mart]

    @property
    def passed(self) -> bool:
        return not self.stale

    def raise_if_failed(self) -> None:
        if self.stale:
            raise DataTestsFailed(
                f"stale: {', '.join(mart.table.name for mart in self.stale)}"
            )


def check_freshness(
    warehouse: Warehouse, landing_folder: str, max_lag_days: int = 1
) -> Freshness:
    """Compute each stored mart's lag in days behind the latest event date and latest batch date.

    A mart is stale if either lag exceeds ``max_lag_days`` or is unknown, e.g. because the mart was
    never built. The check is read-only and does not depend on the current time.
    """
    warehouse.require(RAW_EVENTS)
    (latest_event_date,) = (
        warehouse.read(RAW_EVENTS).agg(F.max("event_ts").cast("date")).first()
    )
    batch_dates = map(_parse_batch_date, list_batches(warehouse.spark, landing_folder))
    latest_batch_date = max(filter(None, batch_dates), default=None)
    report_rows, stale_marts = [], []
    for mart in MARTS:
        mart_df = warehouse.read(mart.table)
        row_count, max_date = mart_df.agg(
            count("*"), F.max(mart.table.date_column)
        ).first()
        lags = [
            day and max_date and (day - max_date).days
            for day in (latest_event_date, latest_batch_date)
        ]
        if is_stale := any(lag is None or lag > max_lag_days for lag in lags):
            stale_marts.append(mart)
        report_rows.append((mart.table.name, row_count, max_date, *lags, is_stale))
    return Freshness(
        create_literal_df(warehouse.spark, report_rows, _REPORT_SCHEMA), stale_marts
    )


def refresh_stale_marts(warehouse: Warehouse, freshness: Freshness) -> None:
    """Refresh only the marts that ``freshness`` reports as stale."""
    for mart in freshness.stale:
        REFRESH_FUNCTIONS[mart](warehouse)


def _parse_batch_date(batch: Batch) -> date | None:
    """Parse the YYYYMMDD prefix of the batch id, or return ``None`` if missing or invalid."""
    date_match = re.match("[0-9]{8}", batch.batch_id)
    try:
        return date_match and date.fromisoformat(date_match[0])
    except ValueError:
        return None
