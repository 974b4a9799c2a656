"""Tests for atomic table writes and small-file compaction. Malformed lines are synthetic."""

import shutil
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, xxhash64

from tests.support import (
    SimulatedCrash,
    time_at,
    event,
    get_file_mtimes,
    make_df,
    line,
    make_product,
    store,
    values,
    write_batch,
)
from tillhouse.ingestion import load, queries
from tillhouse.ingestion.compact import compact, describe_storage
from tillhouse.models import refresh
from tillhouse.models.products import load_products, read_products
from tillhouse.models.staging import STG_EVENTS
from tillhouse.snapshot import Snapshot
from tillhouse.sources import warehouse as storage
from tillhouse.sources.files import FileSystem
from tillhouse.sources.tables import (
    DAILY_REVENUE,
    INGEST_RUNS,
    PRODUCTS,
    QUARANTINE,
    RAW_EVENTS,
)
from tillhouse.sources.warehouse import MIN_BUCKET_BYTES_SETTING, LoadId, Warehouse
from tillhouse.streaming import live_marts
from tillhouse.streaming.clean import CLEAN_EVENTS
from tillhouse.streaming.runtime import AVAILABLE_NOW


def list_data_files(tmp_path, table):
    return list((tmp_path / "warehouse" / table.name).rglob("*.parquet"))


def crash_before_commit():
    return mock.patch.object(FileSystem, "move", side_effect=SimulatedCrash)


def test_write_failure_in_final_stage_leaves_table_unchanged(spark, warehouse):
    failing_df = spark.range(100).selectExpr(
        "id AS product_id",
        "'books' AS product_category",
        "if(id < 99, 1, raise_error('disk full')) AS price",
    )
    with pytest.raises(Exception, match="disk full"):
        load_products(warehouse, failing_df)
    with pytest.raises(FileNotFoundError):
        read_products(warehouse)

    load_products(warehouse, make_df(spark, PRODUCTS, [make_product()]))
    with pytest.raises(Exception, match="disk full"):
        load_products(warehouse, failing_df)
    with pytest.raises(SimulatedCrash), crash_before_commit():
        load_products(warehouse, make_df(spark, PRODUCTS, [make_product("p2")]))
    assert values(read_products(warehouse), "product_id") == ["p1"]


def test_existing_reader_is_isolated_from_table_overwrite(spark, warehouse):
    load_products(warehouse, make_df(spark, PRODUCTS, [make_product("p1")]))
    original_df = read_products(warehouse)
    load_products(warehouse, make_df(spark, PRODUCTS, [make_product("p2")]))
    assert values(original_df, "product_id") == ["p1"]


def test_small_loads_write_few_files_regardless_of_bucket_count(
    warehouse, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", "200")
    for n in range(20):
        store(warehouse, *(event(f"{n}-{k}") for k in range(50)))
    assert len(list_data_files(tmp_path, RAW_EVENTS)) <= 21
    stored_df = warehouse.read(RAW_EVENTS)
    assert (
        len(stored_df.inputFiles()) == 5
        and stored_df.distinct().count() == stored_df.count() == 1000
    )


def test_small_loads_are_bucketed_once_combined_size_reaches_threshold(
    warehouse, configure
):
    configure(MIN_BUCKET_BYTES_SETTING, "500")
    for event_id in "abc":
        store(warehouse, event(event_id))
    bucketed_df, unbucketed_df = warehouse.read_bucketed(RAW_EVENTS)
    assert (values(bucketed_df, "event_id"), values(unbucketed_df, "event_id")) == (
        ["a", "b"],
        ["c"],
    )


def test_date_filter_prunes_non_matching_loads(warehouse):
    for days in range(3):
        store(warehouse, event(f"e{days}", event_ts=time_at(days=days)))
    df = warehouse.read_on(RAW_EVENTS, [time_at(days=1).date()])
    assert values(df, "event_id") == ["e1"] and len(df.inputFiles()) == 1


def test_stream_reads_each_load_exactly_once_after_crash_and_merge(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "_PARTS_PER_TIER", 2)

    def append(n):
        df = make_df(spark, CLEAN_EVENTS, [event(f"e{n}", "purchase")])
        warehouse.append(CLEAN_EVENTS, df, LoadId("feed", str(n)))

    append(0)
    with pytest.raises(SimulatedCrash), mock.patch.object(
        FileSystem, "write", side_effect=SimulatedCrash
    ):
        append(1)
    append(1)
    append(2)
    live_marts.start_revenue(warehouse, AVAILABLE_NOW).awaitTermination()

    assert len(warehouse.manifest(CLEAN_EVENTS).parts) == 2
    assert values(warehouse.read(live_marts.LIVE_REVENUE), "num_purchases") == [3]


def test_loads_views_and_refreshes_work_after_compaction(
    spark, warehouse, landing_folder, tmp_path
):
    tables = (RAW_EVENTS, QUARANTINE, INGEST_RUNS)
    STG_EVENTS.define(warehouse)
    load.ingest(
        warehouse, [write_batch(landing_folder, "1", line("a", "purchase"), "{oops")]
    )
    refresh.refresh_revenue(warehouse)
    next_day_line = line("b", "purchase", timestamp=time_at(days=1).isoformat())
    load.ingest(warehouse, [write_batch(landing_folder, "2", next_day_line, "{oops")])
    rows_before = [values(warehouse.read(table)) for table in tables]

    compact(warehouse)
    compacted_mtimes = get_file_mtimes(tmp_path)
    compact(warehouse)

    assert get_file_mtimes(tmp_path) == compacted_mtimes
    assert [len(list_data_files(tmp_path, table)) for table in tables] == [1, 1, 1]
    assert [values(warehouse.read(table)) for table in tables] == rows_before
    assert values(spark.table("stg_events"), "event_id") == ["a", "b"]
    assert values(refresh.refresh_revenue(warehouse)) == [
        (time_at(days=1).date(), "inserted")
    ]
    write_batch(landing_folder, "3", line("a"), line("c"))
    assert values(load.resume(warehouse, str(landing_folder)), "events_loaded") == [
        0,
        0,
        1,
    ]


def test_compaction_preserves_load_numbers(spark, warehouse, tmp_path):
    for event_id in "ab":
        store(warehouse, event(event_id))
    compact(warehouse)
    overlay = Snapshot(spark, warehouse.root).warehouse()
    ids_by_load = {0: ["a", "b"]}
    for event_id in "cd":
        store(overlay, event(event_id))
        ids_by_load[overlay.manifest(RAW_EVENTS).version] = [event_id]
        compact(overlay)
    assert len(overlay.manifest(RAW_EVENTS).parts) == 1
    assert {
        n: values(overlay.read_loads(RAW_EVENTS, n, n), "event_id") for n in ids_by_load
    } == ids_by_load


def test_distinct_id_count_is_exact_despite_hash_collisions(warehouse, monkeypatch):
    store(warehouse, *map(event, ["a", "a", "A", "b", "a ", "", None, None]))
    original_hash = xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda c: original_hash(length(c) if isinstance(c, str) else c)
    )
    actual = values(
        describe_storage(warehouse), "table_name", "row_count", "distinct_ids"
    )
    assert actual == [
        ("ingest_runs", 0, 0),
        ("quarantined_events", 0, 0),
        ("raw_events", 8, 5),
    ]


@pytest.mark.parametrize(
    ("ids", "distinct"),
    [([None], 0), ([None, None, ""], 1), ([None, None, "a", "a", "b"], 2)],
)
def test_null_ids_are_included_in_row_count_but_not_distinct_count(
    warehouse, ids, distinct
):
    store(warehouse, *map(event, ids))
    assert ("raw_events", len(ids), distinct, 1) in values(describe_storage(warehouse))


def test_superseded_files_from_previous_run_are_listed_but_not_deleted(
    spark, warehouse, tmp_path
):
    for event_id in "ab":
        store(warehouse, event(event_id))
    files_before = set(get_file_mtimes(tmp_path))
    new_warehouse = Warehouse(spark, warehouse.root)
    STG_EVENTS.define(new_warehouse)
    with pytest.raises(SimulatedCrash), crash_before_commit():
        compact(new_warehouse)

    compact(new_warehouse)

    assert files_before < set(get_file_mtimes(tmp_path))
    assert values(spark.table("stg_events"), "event_id") == ["a", "b"]
    for path in (
        Path(path.removeprefix("file:")) for path in new_warehouse.superseded()
    ):
        (shutil.rmtree if path.is_dir() else Path.unlink)(path)
    assert len(list_data_files(tmp_path, RAW_EVENTS)) == 1
    assert values(new_warehouse.read(RAW_EVENTS), "event_id") == ["a", "b"]


def test_repeated_refreshes_keep_part_count_bounded(warehouse, monkeypatch):
    monkeypatch.setattr(storage, "_PARTS_PER_TIER", 3)
    for n in range(4):
        store(warehouse, event(f"e{n}", "purchase", event_ts=time_at(days=n % 2)))
        refresh.refresh_revenue(warehouse)
    assert len(warehouse.manifest(DAILY_REVENUE).parts) == 2
    assert values(warehouse.read(DAILY_REVENUE), "num_purchases") == [2, 2]


def test_compacting_snapshot_overlay_changes_only_file_counts(spark, awkward_snapshot):
    mtimes_before = get_file_mtimes(awkward_snapshot)
    stats = {
        row[:2]: row[2:]
        for row in values(queries.compact_warehouse(spark, awkward_snapshot))
    }
    for table in (RAW_EVENTS, QUARANTINE, INGEST_RUNS):
        *loaded_counts, file_count = stats["loaded", table.name]
        assert file_count > 1 and stats["compacted", table.name] == (*loaded_counts, 1)
        assert (stats["replayed", table.name][0] == loaded_counts[0]) == (
            table is RAW_EVENTS
        )
    assert get_file_mtimes(awkward_snapshot) == mtimes_before
