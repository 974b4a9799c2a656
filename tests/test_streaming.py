"""Tests for streaming restarts, crash recovery and late events. Malformed lines are synthetic."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    time_at,
    make_deliveries,
    event,
    line,
    make_product,
    stopping_after,
    values,
    write_batch,
    write_snapshot,
    write_table,
)
from tillhouse.ingestion import load
from tillhouse.models.products import load_products
from tillhouse.sources.tables import (
    COUNTER_COLUMNS,
    EVENT_FEED,
    INGEST_RUNS,
    PRODUCTS,
    QUARANTINE,
    RAW_EVENTS,
)
from tillhouse.streaming import carts, clean, ingest, live_marts

CATALOG = [make_product(f"p{n}") for n in range(1, 5)]
FIRST_MICRO_BATCH = make_deliveries(
    event("view"),
    event("early-cart", "add_to_cart"),
    event("slow-purchase", "purchase", event_ts=time_at(minutes=30)),
    event("early-purchase", "purchase", session_id="s2", product_id="p2", quantity=2),
    event("third-best", "purchase", session_id="s3", product_id="p3", price=9.0),
    event("off-the-board", "purchase", session_id="s4", product_id="p4", price=8.0),
    event("alone-on-its-day", session_id="s5", event_ts=time_at(days=1)),
    event("sent-again", "purchase", quantity=0),
)
SECOND_MICRO_BATCH = make_deliveries(
    event("slow-purchase", "purchase", quantity=9, event_ts=time_at(days=5)),
    event("sent-again", "purchase", event_ts=time_at(minutes=5)),
    event(
        "late-cart",
        "add_to_cart",
        session_id="s2",
        product_id="p2",
        event_ts=time_at(minutes=-9),
    ),
    event(
        "onto-the-board",
        "purchase",
        session_id="s4",
        product_id="p4",
        price=2.0,
        user_id="u2",
    ),
    event("weeks-late", "add_to_cart", session_id="s5", event_ts=time_at(days=-20)),
    event("unknown", "refund"),
    first_id=57,
)


def assert_streaming_tables_match_expected(warehouse, tmp_path):
    feed = FIRST_MICRO_BATCH + SECOND_MICRO_BATCH
    full_snapshot = write_snapshot(
        tmp_path / "whole", event_feed=feed, products=CATALOG
    )
    for table in (
        clean.CLEAN_EVENTS,
        clean.REJECT_ALERTS,
        live_marts.LIVE_REVENUE,
        live_marts.LIVE_FUNNEL,
        live_marts.LIVE_TOP_PRODUCTS,
    ):
        assert_matches_sql(warehouse.read(table), table.name, full_snapshot)
    assert_matches_sql(
        carts.read_latest_outcomes(warehouse), "cart_outcomes", full_snapshot
    )
    assert values(warehouse.read(QUARANTINE), "error_message") == [
        "event sent-again has non-positive quantity",
        "unknown event_type: 'refund'",
    ]


def test_ingest_stream_loads_each_batch_exactly_once_after_crash(
    warehouse, landing_folder
):
    load.ingest(warehouse, [write_batch(landing_folder, "0", line("stored"))])
    write_batch(landing_folder, "2", line("a"), line("stored"))
    ingest.ingest_available_now(warehouse, str(landing_folder))

    backfill_path = write_batch(landing_folder, "1", line("a"), line("b"), "{oops")
    os.utime(backfill_path, (10**9, 10**9))
    write_batch(landing_folder, "3", " ")
    with stopping_after("append", QUARANTINE.name), pytest.raises(
        StreamingQueryException
    ):
        ingest.ingest_available_now(warehouse, str(landing_folder))
    ingest.ingest_available_now(warehouse, str(landing_folder))
    write_batch(landing_folder, "4")
    ingest.ingest_available_now(warehouse, str(landing_folder))

    stored_rows = values(warehouse.read(RAW_EVENTS), "event_id", "batch_id")
    assert stored_rows == [("a", "2"), ("b", "1"), ("stored", "0")]
    assert values(warehouse.read(QUARANTINE), "raw_event") == ["{oops"]
    assert values(warehouse.read(INGEST_RUNS), "batch_id", *COUNTER_COLUMNS) == [
        ("0", 1, 1, 0, 0),
        ("1", 3, 1, 1, 1),
        ("2", 2, 1, 1, 0),
        ("3", 0, 0, 0, 0),
        ("4", 0, 0, 0, 0),
    ]


def test_ingest_stream_reads_part_files_as_one_batch(warehouse, tmp_path):
    landing_folder = tmp_path / "raw 1.jsonl"
    batch_dir = landing_folder / "events_1.jsonl"
    batch_dir.mkdir(parents=True)
    (batch_dir / "part-9").write_text(line("a", user_id="first"))
    (batch_dir / "part-10").write_text(line("a", user_id="second"))
    write_batch(landing_folder, "2", line("a", user_id="third"))
    ingest.ingest_available_now(warehouse, str(landing_folder))
    assert values(warehouse.read(RAW_EVENTS), "user_id", "batch_id") == [("first", "1")]
    assert values(warehouse.read(INGEST_RUNS), "batch_id", "events_read") == [
        ("1", 2),
        ("2", 1),
    ]
