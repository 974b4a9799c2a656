"""Tests for ingesting batches from the landing folder. Malformed lines are synthetic."""

import logging
import random

import pytest

from tests.support import (
    SimulatedCrash,
    time_at,
    event,
    make_df,
    line,
    make_product,
    stopping_after,
    store,
    values,
    write_batch,
)
from tillhouse.functions.times import utc_now
from tillhouse.ingestion import load
from tillhouse.ingestion.recover import replay_quarantine
from tillhouse.sources import lookup
from tillhouse.sources.landing import Batch
from tillhouse.sources.tables import (
    COUNTER_COLUMNS,
    INGEST_RUNS,
    PRODUCTS,
    QUARANTINE,
    RAW_EVENTS,
)
from tillhouse.sources.warehouse import ConcurrentLoad, Warehouse


def collect_counters(runs_df):
    return values(runs_df, "batch_id", *COUNTER_COLUMNS)


def test_stores_valid_events_and_quarantines_invalid_ones(warehouse, landing_folder):
    refund = line("c", "refund")
    batch = write_batch(
        landing_folder, "1", line("a"), "", "{oops", refund, line("b", "purchase")
    )
    started_at = utc_now()

    assert collect_counters(load.ingest(warehouse, [batch])) == [("1", 4, 2, 0, 2)]

    expected = [
        tuple({**e, "batch_id": "1"}.values())
        for e in (event("a"), event("b", "purchase"))
    ]
    assert values(warehouse.read(RAW_EVENTS)) == expected
    assert values(
        warehouse.read(QUARANTINE), "event_id", "raw_event", "error_message"
    ) == [
        ("c", refund, "unknown event_type: 'refund'"),
        (None, "{oops", "malformed json"),
    ]
    run = warehouse.read(INGEST_RUNS).first()
    assert run.source_file == str(batch)
    assert (
        started_at
        < warehouse.read(QUARANTINE).first().quarantined_at
        < run.ingested_at
        < utc_now()
    )


def test_retry_loads_no_events_but_is_audited(warehouse, landing_folder):
    batch = write_batch(landing_folder, "1", line("a"), line("a"), "{oops")
    assert collect_counters(load.ingest(warehouse, [batch])) == [("1", 3, 1, 1, 1)]
    assert collect_counters(load.ingest(warehouse, [batch])) == [("1", 3, 0, 2, 1)]
    row_counts = [
        warehouse.read(table).count() for table in (RAW_EVENTS, QUARANTINE, INGEST_RUNS)
    ]
    assert row_counts == [1, 2, 2]


def test_deduplication_keeps_first_valid_line_across_file_splits(
    warehouse, landing_folder, configure
):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    ids = [f"e{n}" for n in random.Random(1).choices(range(150), k=400)]
    lines = [
        line(event_id, "purchase", quantity=n) for n, event_id in enumerate(ids, 1)
    ]
    load.ingest(
        warehouse, [write_batch(landing_folder, "1", line(ids[0], "refund"), *lines)]
    )
    stored = values(warehouse.read(RAW_EVENTS), "event_id", "quantity")
    assert stored == sorted(
        (event_id, ids.index(event_id) + 1) for event_id in set(ids)
    )


def test_single_pass_replay_matches_sequential_ingest(
    spark, warehouse, landing_folder, tmp_path
):
    rng = random.Random(2)
    batches = {}
    for batch_id in ("20260802", "20260801T120000", "20260801"):
        event_specs = [
            (f"e{rng.randrange(20)}", rng.choice(["page_view", "refund"]))
            for _ in range(30)
        ]
        batches[batch_id] = write_batch(
            landing_folder, batch_id, *(line(*s) for s in event_specs)
        )
    sequential_warehouse = Warehouse(spark, str(tmp_path / "one-by-one"))
    for batch_id in sorted(batches):
        load.ingest(sequential_warehouse, [batches[batch_id]])

    runs_df = load.replay(warehouse, str(landing_folder))

    assert collect_counters(runs_df) == collect_counters(
        sequential_warehouse.read(INGEST_RUNS)
    )
    assert values(warehouse.read(RAW_EVENTS)) == values(
        sequential_warehouse.read(RAW_EVENTS)
    )


def test_backfill_skips_batches_before_since(warehouse, landing_folder, caplog):
    write_batch(landing_folder, "20260731", line("a"))
    write_batch(landing_folder, "20260801T000001", line("a"))
    write_batch(landing_folder, "20260802")
    (landing_folder / "events_20260803.jsonl.tmp").write_text(line("b"))

    with caplog.at_level(logging.INFO, "tillhouse"):
        runs_df = load.replay(warehouse, str(landing_folder), since="20260801")

    assert collect_counters(runs_df) == [
        ("20260801T000001", 1, 1, 0, 0),
        ("20260802", 0, 0, 0, 0),
    ]
    assert "2 files: read 1, loaded 1, duplicates 0, rejected 0" in caplog.text


def test_missing_landing_folder_does_not_raise(warehouse, landing_folder):
    assert values(load.summarize_runs(load.replay(warehouse, str(landing_folder)))) == [
        (0, 0, 0, 0, 0)
    ]
    assert all(
        warehouse.exists(table) for table in (RAW_EVENTS, QUARANTINE, INGEST_RUNS)
    )


def test_special_characters_in_paths_are_treated_literally(warehouse, tmp_path):
    batch = write_batch(tmp_path / "a b", "50%+[x] y", line("a"))
    assert collect_counters(load.ingest(warehouse, [batch])) == [
        ("50%+[x] y", 1, 1, 0, 0)
    ]


def test_audits_each_source_in_input_order_with_its_batch_id(warehouse, tmp_path):
    left, right = (
        write_batch(tmp_path / side, "1", line("a"), line(side)) for side in "lr"
    )
    ndjson_path = tmp_path / "events_of.may.ndjson"
    ndjson_path.write_text(line("l"))

    runs_df = load.ingest(
        warehouse, [Batch(str(right), "z"), left, ndjson_path, Batch(str(left), "z")]
    )

    assert values(runs_df, "source_file", "batch_id", *COUNTER_COLUMNS) == [
        (str(ndjson_path), "events_of.may", 1, 0, 1, 0),
        (str(left), "1", 2, 1, 1, 0),
        (str(left), "z", 2, 0, 2, 0),
        (str(right), "z", 2, 2, 0, 0),
    ]
    stored = values(warehouse.read(RAW_EVENTS), "event_id", "batch_id")
    assert stored == [("a", "z"), ("l", "1"), ("r", "z")]


def test_unreadable_source_aborts_entire_ingest(warehouse, landing_folder):
    valid_batch = write_batch(landing_folder, "1", line("a"))
    with pytest.raises(FileNotFoundError):
        load.ingest(warehouse, [valid_batch, landing_folder / "gone.jsonl"])
    with pytest.raises(ValueError, match="is a folder"):
        load.ingest(warehouse, [landing_folder])
    assert not warehouse.exists(INGEST_RUNS)


def test_reads_hidden_source_files(warehouse, tmp_path):
    sources = [tmp_path / "_late.jsonl", tmp_path / ".later.jsonl"]
    for source in sources:
        source.write_text(line(source.name))
    runs_df = load.ingest(warehouse, sources)
    assert collect_counters(runs_df) == [(".later", 1, 1, 0, 0), ("_late", 1, 1, 0, 0)]


def test_landing_folder_name_is_not_used_as_batch_id(warehouse, tmp_path):
    for batch_id in "12":
        write_batch(tmp_path / "raw.jsonl", batch_id, line(f"e{batch_id}"))
    runs_df = load.replay(warehouse, str(tmp_path / "raw.jsonl"))
    assert collect_counters(runs_df) == [("1", 1, 1, 0, 0), ("2", 1, 1, 0, 0)]
    assert values(warehouse.read(RAW_EVENTS), "batch_id") == ["1", "2"]


def test_reports_quantity_overflow(warehouse, landing_folder, caplog):
    oversized = line("a", "purchase", quantity=3_000_000_000)
    runs_df = load.ingest(
        warehouse, [write_batch(landing_folder, "1", oversized, line("b"))]
    )
    assert values(runs_df, "events_loaded", "oversized_quantities") == [(2, 1)]
    assert "1 valid lines have a quantity too large" in caplog.text


@pytest.mark.parametrize(
    "limit", [1000, 100, 10], ids=["broadcast", "hashed per bucket", "sorted"]
)
@pytest.mark.parametrize("layout", ["loose", "bucketed"])
def test_deduplicates_against_stored_ids_with_any_join_strategy(
    request, warehouse, landing_folder, monkeypatch, limit, layout
):
    if layout == "bucketed":
        request.getfixturevalue("small_buckets")
    monkeypatch.setattr(lookup, "_MAX_HASH_TABLE_BYTES", limit)
    store(warehouse, event("a", event_ts=time_at(days=-90)), event("b"), event("z"))
    batch = write_batch(landing_folder, "1", *map(line, "abccd"))
    assert collect_counters(load.ingest(warehouse, [batch])) == [("1", 5, 2, 3, 0)]
    assert values(warehouse.read(RAW_EVENTS), "event_id") == list("abcdz")


def test_preserves_bucket_count_when_shuffle_partitions_differ(
    warehouse, landing_folder, configure, small_buckets
):
    store(warehouse, *map(event, "abcdefgh"))
    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    load.ingest(warehouse, [write_batch(landing_folder, "1", *map(line, "efghijkl"))])
    assert warehouse.manifest(RAW_EVENTS).buckets == 8
    assert values(warehouse.read(RAW_EVENTS), "event_id") == list("abcdefghijkl")


@pytest.mark.parametrize(
    "table", [RAW_EVENTS, QUARANTINE], ids=lambda table: table.name
)
def test_resume_completes_interrupted_load(warehouse, landing_folder, table):
    write_batch(landing_folder, "1", line("a"), line("a"), "{oops")
    with pytest.raises(SimulatedCrash), stopping_after("append", table.name):
        load.resume(warehouse, str(landing_folder))
    assert warehouse.read(INGEST_RUNS).isEmpty()

    assert values(load.resume(warehouse, str(landing_folder))) == [
        ("1", "ingested", 3, 1, 1, 1)
    ]
    assert values(load.resume(warehouse, str(landing_folder))) == [
        ("1", "skipped", 0, 0, 0, 0)
    ]
    assert (warehouse.read(RAW_EVENTS).count(), warehouse.read(QUARANTINE).count()) == (
        1,
        1,
    )


def test_resume_handles_batch_arriving_after_crash(warehouse, landing_folder):
    write_batch(landing_folder, "2", line("a"), line("b"), "{oops")
    with pytest.raises(SimulatedCrash), stopping_after("append", QUARANTINE.name):
        load.resume(warehouse, str(landing_folder))
    write_batch(landing_folder, "1", line("b"), line("c"))

    resumed_df = load.resume(warehouse, str(landing_folder))

    assert collect_counters(resumed_df) == [("1", 2, 1, 1, 0), ("2", 3, 2, 0, 1)]
    assert values(warehouse.read(QUARANTINE), "raw_event") == ["{oops"]


def test_ingest_raises_on_concurrent_write(warehouse, landing_folder, monkeypatch):
    def find_stored_with_concurrent_write(*args):
        result = lookup.find_stored(*args)
        store(warehouse, event("a"))
        return result

    monkeypatch.setattr(load, "find_stored", find_stored_with_concurrent_write)
    with pytest.raises(ConcurrentLoad):
        load.ingest(warehouse, [write_batch(landing_folder, "1", line("a"), line("b"))])
    assert values(warehouse.read(RAW_EVENTS), "event_id") == ["a"]
    assert warehouse.read(INGEST_RUNS).isEmpty()


def test_quarantine_replay_recovers_repairable_events_once(
    spark, warehouse, landing_folder
):
    uncategorized = {"without": ["product_category"]}
    lines = [
        line("stored"),
        line("stored", " Purchase "),
        line("shouting", " PURCHASE"),
        line("listed", **uncategorized),
        line("unlisted", product_id="p9", **uncategorized),
        line("hopeless", "refund"),
    ]
    load.ingest(warehouse, [write_batch(landing_folder, "1", *lines)])
    products_df = make_df(spark, PRODUCTS, [make_product()])
    quarantine_before = values(warehouse.read(QUARANTINE))

    recovered_df = replay_quarantine(warehouse, products_df)

    assert values(recovered_df, "event_id", "event_type", "product_category") == [
        ("listed", "page_view", "books"),
        ("shouting", "purchase", "books"),
    ]
    assert replay_quarantine(warehouse, products_df).isEmpty()
    assert values(warehouse.read(QUARANTINE)) == quarantine_before
