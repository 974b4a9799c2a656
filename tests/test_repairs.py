"""Tests for batch retraction and event revalidation, including crash recovery.

The invalid events are synthetic.
"""

import json
import math

import pytest

from tests.support import (
    SimulatedCrash,
    event,
    get_file_mtimes,
    make_df,
    line,
    make_product,
    stopping_after,
    store,
    values,
    write_batch,
    write_table,
)
from tillhouse.ingestion import load
from tillhouse.ingestion.validate import validate_lines
from tillhouse.models.build import build_models
from tillhouse.models.products import load_products
from tillhouse.plans import queries, repairs
from tillhouse.quality.reconcile import find_stale_dates
from tillhouse.sources.tables import (
    INGEST_RUNS,
    LANDING_LINES,
    PRODUCTS,
    QUARANTINE,
    RAW_EVENTS,
)


def test_retraction_persists_on_replay_and_backfills_from_other_batches(
    spark, warehouse, landing_folder
):
    def make_purchase_line(event_id, quantity):
        return line(event_id, "purchase", quantity=quantity)

    landing_path = str(landing_folder)
    write_batch(landing_folder, "1", make_purchase_line("a", 1))
    write_batch(
        landing_folder,
        "2",
        make_purchase_line("a", 2),
        make_purchase_line("b", 2),
        make_purchase_line("c", 2),
    )
    write_batch(
        landing_folder,
        "3",
        make_purchase_line("b", 0),
        make_purchase_line("b", 3),
        make_purchase_line("b", 4),
    )
    load.replay(warehouse, landing_path)
    build_models(warehouse, make_df(spark, PRODUCTS, [make_product()]))
    mtimes_before = get_file_mtimes(landing_folder)
    runs_before = values(warehouse.read(INGEST_RUNS))

    with pytest.raises(SimulatedCrash), stopping_after("delete", RAW_EVENTS.name):
        repairs.retract_batches(warehouse, landing_path, ["2", "unknown"])
    repairs.retract_batches(warehouse, landing_path, ["2", "unknown"])

    assert (get_file_mtimes(landing_folder), values(warehouse.read(INGEST_RUNS))) == (
        mtimes_before,
        runs_before,
    )
    assert find_stale_dates(warehouse).isEmpty()
    assert values(load.replay(warehouse, landing_path), "batch_id") == ["1", "3"]
    stored_rows = values(warehouse.read(RAW_EVENTS), "event_id", "quantity", "batch_id")
    assert stored_rows == [("a", 1, "1"), ("b", 3, "3")]


def test_retraction_finds_replacements_regardless_of_id_json_encoding(
    spark, warehouse, landing_folder
):
    def make_raw_line(json_fields):
        return f" {{{json_fields}, {line('', without=['event_id'])[1:]}"

    # These edge-case and malformed lines are synthetic test data.
    valid_lines = [
        make_raw_line(r'"event_id": "é\n"'),
        make_raw_line(r'"event_id": "\ud800"'),
        make_raw_line('"event_id": "first", "event_id": "last"'),
        make_raw_line('"price": {"k": 1, "k": 2}, "event_id": "repeats"'),
        make_raw_line(
            '"more": {"event_id": "inner"}, "price": NaN, "event_id": "outer"'
        ),
        *(
            make_raw_line(f'"event_id": {value}')
            for value in ('""', "1.50", "1e3", "true", '{"a": [1]}')
        ),
    ]
    malformed_lines = [
        "",
        " ",
        "{oops",
        line(None),
        f"[{line('gone')}]",
        f"{line('gone')} junk",
    ]
    write_batch(landing_folder, "1", *valid_lines, line("gone"))
    write_batch(landing_folder, "2", *malformed_lines, *valid_lines, *valid_lines)
    load.replay(warehouse, str(landing_folder))
    load_products(warehouse, make_df(spark, PRODUCTS, [make_product()]))
    event_ids = values(warehouse.read(RAW_EVENTS), "event_id")

    outcomes_df = repairs.retract_batches(warehouse, str(landing_folder), ["1"])

    assert len(event_ids) == len(valid_lines) + 1
    assert values(outcomes_df) == [
        (
            (event_id, "removed", None)
            if event_id == "gone"
            else (event_id, "replaced", "2")
        )
        for event_id in event_ids
    ]


def test_retraction_reports_null_and_duplicate_ids_in_history(spark, tmp_path):
    write_table(tmp_path / "products.parquet", PRODUCTS, [make_product()])
    landing_rows = [
        {"line_id": 1, "file_name": "events_2.jsonl", "line_text": line("new")}
    ]
    write_table(tmp_path / "landing_lines.parquet", LANDING_LINES, landing_rows)
    history = [
        event(event_id, batch_id=batch_id)
        for event_id in ("twice", None)
        for batch_id in ("1", None)
    ]
    make_df(spark, RAW_EVENTS, history).write.parquet(
        str(tmp_path / "raw_events.parquet")
    )

    report_df = queries.retract_batches(spark, tmp_path, ("1",))

    assert values(report_df, "event_id", "outcome", "user_id") == [
        ("new", "kept", "u1"),
        ("twice", "removed", "u1"),
        (None, "kept", "u1"),
        (None, "removed", None),
    ]


def test_revalidation_quarantines_each_invalid_event_once(spark, warehouse):
    store(
        warehouse,
        event("free", "purchase", price=0.0, user_id=None),
        event("view", price=-1.0),
    )
    store(
        warehouse,
        event("a", None),
        event("b", "purchase", price=None, user_id=None, session_id='"price":null,'),
        event("c", "purchase", price=math.inf),
        event("d", "add_to_cart", price=-1.0, quantity=0, event_ts=None),
        event("e", "purchase", quantity=0),
    )
    build_models(warehouse, make_df(spark, PRODUCTS, [make_product()]))
    valid_part = warehouse.manifest(RAW_EVENTS).parts[0]

    with pytest.raises(SimulatedCrash), stopping_after("append", QUARANTINE.name):
        repairs.revalidate(warehouse)
    assert repairs.revalidate(warehouse).count() == 5
    assert repairs.revalidate(warehouse).isEmpty()

    quarantined_df = warehouse.read(QUARANTINE)
    assert values(warehouse.read(RAW_EVENTS), "event_id") == ["free", "view"]
    assert values(quarantined_df, "event_id", "error_message") == [
        ("a", "unknown event_type: None"),
        ("b", "event b is purchase but missing price/quantity"),
        ("c", "invalid price"),
        ("d", "event d has negative price"),
        ("e", "event e has non-positive quantity"),
    ]
    revalidated_df = validate_lines(quarantined_df.selectExpr("raw_event AS line_text"))
    assert values(revalidated_df, "error_message") == values(
        quarantined_df, "error_message"
    )
    session_ids = {
        json.loads(raw_event)["session_id"]
        for raw_event in values(quarantined_df, "raw_event")
    }
    assert '"price":null,' in session_ids
    assert (
        valid_part in warehouse.manifest(RAW_EVENTS).parts
        and find_stale_dates(warehouse).isEmpty()
    )
