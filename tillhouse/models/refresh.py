"""Incremental refresh: update a mart by overwriting only the dates affected by new loads.

Every build and refresh commits a high-water mark along with the rows: the last load of the event
table that the mart includes. The next refresh processes exactly the later loads, including any
late-arriving events, so there is no lookback window to tune and results always match a full build.
A mart is fully rebuilt if it is new, or if stored events or the catalog it uses have changed.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillhouse.functions.times import is_in_dates
from tillhouse.models import marts
from tillhouse.models.build import FUNNEL_MART, PRODUCT_MART, REVENUE_MART, Mart
from tillhouse.models.staging import STG_EVENTS
from tillhouse.sources.lookup import find_stored
from tillhouse.sources.scratch import materialize, materialized
from tillhouse.sources.tables import (
    FUNNEL_CONVERSION,
    RAW_EVENTS,
    Table,
    create_literal_df,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.vocabulary import EVENT_TYPES

_DATE_REPORT_SCHEMA = "event_date date, row_status string"
_FUNNEL_REPORT_SCHEMA = "session_date date, sessions_moved_in bigint"

# Partial session aggregates: one row per session for each funnel refresh that saw its events.
PARTIAL_SESSIONS = Table(
    "funnel_sessions",
    {
        "session_id": "string",
        "started_at": "timestamp_ntz",
        "events": "bigint",
        **{f"has_{stage}": "int" for stage in EVENT_TYPES},
    },
    bucket_by="session_id",
    sort_by=("started_at",),
)


def refresh_revenue(warehouse: Warehouse) -> DataFrame:
    """Refresh the revenue mart; return the affected dates, marked 'inserted' or 'updated'.

    Distinct user counts are not additive, so each affected date is recomputed from its purchases.
    """
    return _recompute_dates(warehouse, REVENUE_MART)


def refresh_products(warehouse: Warehouse) -> DataFrame:
    """Refresh the product mart; return the affected dates, marked 'inserted' or 'updated'."""
    return _recompute_dates(warehouse, PRODUCT_MART)


def refresh_funnel(warehouse: Warehouse) -> DataFrame:
    """Refresh the funnel mart; return the affected dates and the number of sessions moved to each.

    Sessions with new events are looked up in a bucketed table of partial aggregates, and the
    resulting deltas are added to the stored counts. Historical events are read only to backfill
    that table, after a full build or an interrupted refresh.
    """
    backlog = _Backlog(warehouse, FUNNEL_MART)
    if not backlog.is_left_to_patch():
        return create_literal_df(warehouse.spark, [], _FUNNEL_REPORT_SCHEMA)
    if backlog.note.get("sessions") != warehouse.manifest(PARTIAL_SESSIONS).version:
        history = backlog.covered_events()
        staged_part = warehouse.stage(
            PARTIAL_SESSIONS,
            _aggregate_partial_sessions(history),
            expected_rows=history.count(),
        )
        warehouse.replace(PARTIAL_SESSIONS, staged_part)
    with materialized(_aggregate_partial_sessions(backlog.arrived_events())) as new:
        old = find_stored(warehouse, PARTIAL_SESSIONS, new).withColumn(
            "is_new", lit(False)
        )
        partials = old.unionByName(
            new.withColumn("is_new", lit(True)), allowMissingColumns=True
        )
        deltas = materialize(marts.compute_funnel_deltas(partials), "funnel-changes")
        warehouse.append(PARTIAL_SESSIONS, new, expected_rows=new.count())
    affected_dates = _collect_dates(deltas, "session_date")
    existing = warehouse.read(FUNNEL_CONVERSION).filter(
        is_in_dates("session_date", affected_dates)
    )
    merged = marts.aggregate_funnel_counts(
        existing.unionByName(deltas, allowMissingColumns=True)
    )
    metadata = {
        **backlog.next_note,
        "sessions": warehouse.manifest(PARTIAL_SESSIONS).version,
    }
    warehouse.replace_dates(
        FUNNEL_CONVERSION, merged.filter("total_sessions > 0"), affected_dates, metadata
    )
    return deltas.select("session_date", "sessions_moved_in")


REFRESH_FUNCTIONS: dict[Mart, Callable[[Warehouse], DataFrame]] = {
    REVENUE_MART: refresh_revenue,
    FUNNEL_MART: refresh_funnel,
    PRODUCT_MART: refresh_products,
}


def refresh_marts(warehouse: Warehouse) -> None:
    """Refresh all three marts, stopping at the first failure."""
    for refresh in REFRESH_FUNCTIONS.values():
        refresh(warehouse)


class _Backlog:
    """Tracks unprocessed loads by comparing a mart's high-water mark with the event manifest."""

    def __init__(self, warehouse: Warehouse, mart: Mart):
        self._warehouse, self._mart = warehouse, mart
        self.events = warehouse.manifest(RAW_EVENTS)
        self.note = warehouse.manifest(mart.table).note
        self.next_note = {
            "events": self.events.version,
            "catalog": mart.catalog_edition(warehouse),
        }

    def is_left_to_patch(self) -> bool:
        """Return whether new loads are pending.

        If the mart's commit metadata is missing or invalid, run a full build and return False.
        """
        is_same_catalog = (
            self.note and self.note["catalog"] == self.next_note["catalog"]
        )
        if (
            is_same_catalog
            and self.events.rewritten <= self.note["events"] <= self.events.version
        ):
            return any(
                part.last_load > self.note["events"] for part in self.events.parts
            )
        self._mart.build(self._warehouse)
        return False

    def covered_events(self) -> DataFrame:
        return self._loads(0, self.note["events"])

    def arrived_events(self) -> DataFrame:
        return self._loads(self.note["events"] + 1, self.events.version)

    def _loads(self, first: int, last: int) -> DataFrame:
        return STG_EVENTS.over(
            self._warehouse.read_loads(RAW_EVENTS, first, last, self.events)
        )


def _recompute_dates(warehouse: Warehouse, mart: Mart) -> DataFrame:
    """Refresh a mart in which each date's rows depend only on the purchases of that date."""
    backlog = _Backlog(warehouse, mart)
    report_rows = []
    if backlog.is_left_to_patch():
        if affected_dates := _collect_dates(
            marts.select_purchases(backlog.arrived_events()), "event_date"
        ):
            existing_dates = _collect_dates(warehouse.read(mart.table), "event_date")
            df = mart.compute(
                warehouse, warehouse.read_on(RAW_EVENTS, affected_dates, backlog.events)
            )
            warehouse.replace_dates(mart.table, df, affected_dates, backlog.next_note)
            report_rows = [
                (day, "updated" if day in existing_dates else "inserted")
                for day in affected_dates
            ]
        else:
            warehouse.annotate(mart.table, backlog.next_note)
    return create_literal_df(warehouse.spark, report_rows, _DATE_REPORT_SCHEMA)


def _collect_dates(df: DataFrame, column: str) -> set[date | None]:
    return {day for (day,) in df.select(column).distinct().collect()}


def _aggregate_partial_sessions(events: DataFrame) -> DataFrame:
    """Aggregate sessions under a null-safe join key, since a bucketed join never matches nulls."""
    null_safe_key = expr("coalesce(concat('=', session_id), '')")
    return marts.aggregate_sessions(events.withColumn("session_id", null_safe_key))
