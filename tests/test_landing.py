"""Tests for writing event batches to the landing zone."""

import json

import pytest

from tests.support import (
    time_at,
    make_deliveries,
    event,
    get_file_mtimes,
    make_df,
    values,
)
from tillhouse.ingestion import load
from tillhouse.ingestion.land import land_feed
from tillhouse.sources import landing
from tillhouse.sources.tables import EVENT_COLUMNS, EVENT_FEED, RAW_EVENTS


def read_landed_json(spark, batch):
    lines = landing.read_lines(spark, [batch]).orderBy("position").collect()
    return [json.loads(row.line_text) for row in lines]


def test_omits_null_fields_and_writes_utc_timestamps(spark, landing_folder):
    record = event(
        "a", user_id=None, product_category="Bücher", event_ts=time_at(microseconds=120)
    )
    (batch,) = land_feed(
        make_df(spark, EVENT_FEED, make_deliveries(record)), str(landing_folder)
    )
    assert batch.file_name == "events_20260302.jsonl"
    (part_file,) = (landing_folder / batch.file_name).glob("part-*")
    assert json.loads(part_file.read_text(encoding="utf-8")) == {
        "event_id": "a",
        "event_type": "page_view",
        "session_id": "s1",
        "product_id": "p1",
        "product_category": "Bücher",
        "timestamp": "2026-03-02T12:00:00.000120+00:00",
    }


def test_large_batch_preserves_arrival_order_across_part_files(
    spark, landing_folder, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    event_ids = [f"e{n}" for n in range(300)]
    feed_df = make_df(spark, EVENT_FEED, make_deliveries(*map(event, event_ids))[::-1])
    (batch,) = land_feed(feed_df, str(landing_folder), batch_id="20260302T180000")
    assert len(list((landing_folder / batch.file_name).glob("part-*"))) > 1
    assert [
        record["event_id"] for record in read_landed_json(spark, batch)
    ] == event_ids


def test_events_round_trip_through_landing_and_ingestion(
    spark, warehouse, landing_folder
):
    events = [
        event("a", "purchase", user_id='line\nbreak "quoted" \\ 😀', price=0.1 + 0.2),
        event(
            "b",
            "add_to_cart",
            session_id="",
            price=1e-7,
            event_ts=time_at(microseconds=1),
        ),
        event("c", price=-1e22, quantity=-(2**31)),
    ]
    feed_df = make_df(spark, EVENT_FEED, make_deliveries(*events))
    load.ingest_batches(warehouse, land_feed(feed_df, str(landing_folder)))
    assert values(warehouse.read(RAW_EVENTS), *EVENT_COLUMNS) == values(
        feed_df, *EVENT_COLUMNS
    )


def test_landed_batch_is_never_overwritten(spark, landing_folder):
    first_day = make_deliveries(event("a"))
    next_day = make_deliveries(event("b"), first_id=1440)
    batches = land_feed(make_df(spark, EVENT_FEED, first_day), str(landing_folder))
    mtimes_before = get_file_mtimes(landing_folder)

    assert (
        land_feed(make_df(spark, EVENT_FEED, first_day), str(landing_folder)) == batches
    )
    with pytest.raises(FileExistsError):
        land_feed(
            make_df(spark, EVENT_FEED, make_deliveries(event("z")) + next_day),
            str(landing_folder),
        )
    assert get_file_mtimes(landing_folder) == mtimes_before

    batches = land_feed(
        make_df(spark, EVENT_FEED, first_day + next_day), str(landing_folder)
    )
    assert [batch.batch_id for batch in batches] == ["20260302", "20260303"]
    assert mtimes_before.items() <= get_file_mtimes(landing_folder).items()


def test_failed_write_leaves_no_partial_files(spark, landing_folder):
    failing_df = spark.range(100).selectExpr(
        "id",
        "'events_1.jsonl' AS file_name",
        "if(id < 99, 'x', raise_error('lost')) AS line_text",
    )
    with pytest.raises(Exception, match="lost"):
        landing.publish_files(failing_df, ["id"], str(landing_folder))
    assert list(landing_folder.iterdir()) == []


@pytest.mark.parametrize("name", ["../elsewhere", "..", ""])
def test_safe_join_path_rejects_path_traversal(name):
    with pytest.raises(ValueError):
        landing.safe_join_path("landing", name)
