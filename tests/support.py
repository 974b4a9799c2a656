"""Test helpers for building small synthetic inputs and comparing results."""

import json
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tillhouse.models.staging import STG_EVENTS
from tillhouse.sources import tables
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import load_spec_sql

START = datetime(2026, 3, 2, 12)
SNAPSHOT_TABLES = (
    tables.RAW_EVENTS,
    tables.QUARANTINE,
    tables.INGEST_RUNS,
    tables.PRODUCTS,
    tables.EVENT_FEED,
    tables.LANDING_FILES,
    tables.LANDING_LINES,
    tables.CATALOG_LINES,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def time_at(**offset) -> datetime:
    return START + timedelta(**offset)


def event(event_id, event_type="page_view", **changes) -> dict:
    """Build an event table row with valid defaults, overridden by ``changes``."""
    has_amounts = event_type != "page_view"
    return {
        "event_id": event_id,
        "event_type": event_type,
        "user_id": "u1",
        "session_id": "s1",
        "product_id": "p1",
        "product_category": "books",
        "price": 10.0 if has_amounts else None,
        "quantity": 1 if has_amounts else None,
        "event_ts": START,
        **changes,
    }


def line(event_id, event_type="page_view", without=(), **changes) -> str:
    """Build a JSON landing line from valid defaults and ``changes``, omitting ``without`` keys."""
    fields = {
        key: value for key, value in event("", event_type).items() if value is not None
    }
    fields["timestamp"] = f"{fields.pop('event_ts').isoformat()}+00:00"
    fields |= {"event_id": event_id, "event_type": event_type, **changes}
    return json.dumps(
        {key: value for key, value in fields.items() if key not in without}
    )


def make_product(product_id="p1", category="books", price=10.0) -> dict:
    return {"product_id": product_id, "product_category": category, "price": price}


def make_deliveries(*events: dict, first_id: int = 0) -> list[dict]:
    """Build event feed rows that deliver ``events`` in the given order."""
    indexed_events = enumerate(events, first_id)
    return [
        {"feed_id": n, "received_at": time_at(minutes=n), **fields}
        for n, fields in indexed_events
    ]


def make_df(spark, table: tables.Table, rows: Iterable[Mapping]) -> DataFrame:
    return tables.create_literal_df(
        spark, [map(row.get, table.columns) for row in rows], table.ddl
    )


def make_staged_events(spark, events: Iterable[Mapping]) -> DataFrame:
    return STG_EVENTS.over(make_df(spark, tables.RAW_EVENTS, events))


def store(warehouse: Warehouse, *events: dict) -> None:
    """Append events directly to the raw events table, bypassing validation."""
    events_df = make_df(warehouse.spark, tables.RAW_EVENTS, events)
    warehouse.append(tables.RAW_EVENTS, events_df)


def write_batch(landing_dir: Path, batch_id: str, *lines: str) -> Path:
    landing_dir.mkdir(parents=True, exist_ok=True)
    path = landing_dir / f"events_{batch_id}.jsonl"
    path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")
    return path


def write_table(path: Path, table: tables.Table, rows: Iterable[Mapping]) -> Path:
    columns = tables.EVENT_COLUMNS if table is tables.RAW_EVENTS else table.columns
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return path


def write_snapshot(snapshot_dir: Path, **rows_by_table: Iterable[Mapping]) -> Path:
    """Write a snapshot from rows keyed by table name. Omitted tables are written empty."""
    for table in SNAPSHOT_TABLES:
        write_table(
            snapshot_dir / f"{table.name}.parquet",
            table,
            rows_by_table.get(table.name, []),
        )
    return snapshot_dir


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as sorted scalars if exactly one column is given."""
    rows = _sort_rows(tuple(row) for row in df.select(*columns or ["*"]).collect())
    return [value for (value,) in rows] if len(columns) == 1 else rows


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two multisets of rows match, with a tolerance for float summation order."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        approx_row = [
            pytest.approx(v, rel=1e-9, abs=1e-9) if type(v) is float else v
            for v in expected_row
        ]
        assert list(row) == approx_row, f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, statement_name: str, snapshot_dir: Path) -> None:
    """Assert that ``df`` matches DuckDB's result for the named SQL statement on a snapshot."""
    with duckdb.connect() as conn:
        for table in SNAPSHOT_TABLES:
            conn.execute(
                f"CREATE VIEW {table.name} AS FROM '{snapshot_dir}/{table.name}.parquet'"
            )
        result = conn.execute(load_spec_sql(statement_name))
        assert df.columns == [column[0] for column in result.description]
        expected = result.fetchall()
    assert expected, "the snapshot gives this statement nothing to find"
    assert_same_rows(df.collect(), expected)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@contextmanager
def stopping_after(method: str, table_name: str):
    """Patch ``Warehouse`` to raise ``SimulatedCrash`` after ``method`` writes to ``table_name``."""
    original_write = getattr(Warehouse, method)

    def write_then_crash(self, table, *args, **kwargs):
        result = original_write(self, table, *args, **kwargs)
        if table.name == table_name:
            raise SimulatedCrash(table_name)
        return result

    with mock.patch.object(Warehouse, method, write_then_crash):
        yield


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        return value is None, round(value, 6) if isinstance(value, float) else value

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))
