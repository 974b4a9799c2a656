"""Tests for the query plan properties that keep jobs efficient on a large cluster."""

import random
import uuid
from unittest import mock

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.support import (
    time_at,
    event,
    make_df,
    line,
    store,
    values,
    write_batch,
    write_snapshot,
)
from tillhouse.ingestion import load
from tillhouse.ingestion.compact import compact, describe_storage
from tillhouse.ingestion.validate import is_valid, validate_lines
from tillhouse.models import marts
from tillhouse.models.build import MARTS, read_models
from tillhouse.models.products import load_products
from tillhouse.models.staging import STG_EVENTS
from tillhouse.operators.ranking import first_per_key
from tillhouse.plans import queries as plans
from tillhouse.plans import repairs
from tillhouse.quality import checks
from tillhouse.quality.suite import count_failures
from tillhouse.session import get_partition_count
from tillhouse.snapshot import Snapshot
from tillhouse.sources import landing, lookup
from tillhouse.sources.parts import TableFolder
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import (
    COUNTER_COLUMNS,
    INGEST_RUNS,
    PRODUCTS,
    QUARANTINE,
    RAW_EVENTS,
)
from tillhouse.sources.warehouse import MIN_BUCKET_BYTES_SETTING


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "10000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stages_of(spark):
    """Return a function that runs an action and returns the metrics of all its stages."""

    def run(action):
        sc, tag = spark.sparkContext, uuid.uuid4().hex
        sc.addJobTag(tag)
        try:
            action()
        finally:
            sc.removeJobTag(tag)
        jvm_sc = sc._jsc.sc()
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(
            sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
        )
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        return [
            jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
        ]

    return run


@pytest.fixture
def rows_shuffled_by(stages_of):
    """Return a function that runs an action and sums shuffle write records across its stages."""
    return lambda action: sum(
        stage.shuffleWriteRecords() for stage in stages_of(action)
    )


@pytest.fixture
def rows_read_by(stages_of):
    """Return a function that runs an action and sums input records across its stages."""
    return lambda action: sum(stage.inputRecords() for stage in stages_of(action))


def store_numbered_events(warehouse, numbers):
    """Store one event per number in a single load and return the load number and event IDs."""
    ids = sorted(map(str, numbers))
    store(warehouse, *map(event, ids))
    return max(part.last_load for part in warehouse.manifest(RAW_EVENTS).parts), ids


def test_revenue_mart_pushes_down_filter_and_prunes_columns(
    spark, awkward_snapshot, plan_of
):
    plan = plan_of(marts.daily_revenue(Snapshot(spark, awkward_snapshot).events))
    assert "EqualTo(event_type,purchase)" in plan
    assert "session_id" not in plan and "event_id" not in plan


def test_non_contiguous_date_filter_is_exact_at_midnight(warehouse):
    timestamps = [
        time_at(days=n, hours=12, microseconds=offset)
        for n in range(90)
        for offset in (-1, 0)
    ]
    store(warehouse, *(event(str(ts), event_ts=ts) for ts in (*timestamps, None)))
    dates = {time_at(days=n).date() for n in random.Random(8).sample(range(90), 35)}
    expected = [ts for ts in timestamps if ts.date() in dates]
    assert values(warehouse.read_on(RAW_EVENTS, dates), "event_ts") == expected
    assert values(warehouse.read_on(RAW_EVENTS, {*dates, None}), "event_ts") == [
        *expected,
        None,
    ]
    assert values(warehouse.read_on(RAW_EVENTS, []), "event_ts") == []
    dates |= {time_at(days=-2 * n).date() for n in range(1, 1000)}
    assert values(warehouse.read_on(RAW_EVENTS, dates), "event_ts") == expected


def test_non_contiguous_date_filter_skips_most_row_groups(spark, warehouse, configure):
    configure("parquet.block.size", "8192")
    configure("spark.sql.adaptive.enabled", "false")
    numbered_df = make_df(spark, RAW_EVENTS, [event("e", "purchase")]).withColumn(
        "n", expr("explode(sequence(0, 199999))")
    )
    overrides = {
        "event_id": col("n"),
        "event_ts": expr("event_ts + make_dt_interval(n % 400)"),
    }
    warehouse.append(RAW_EVENTS, numbered_df.withColumns(overrides))
    dates = [None, *(time_at(days=n).date() for n in range(0, 400, 33))]

    revenue_df = marts.daily_revenue(
        STG_EVENTS.over(warehouse.read_on(RAW_EVENTS, dates))
    )

    assert [row.num_purchases for row in revenue_df.collect()] == 13 * [500]
    scan = revenue_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 20_000


def test_lines_are_parsed_once_without_python_udfs(spark, landing_folder, plan_of):
    lines_df = landing.read_lines(
        spark, [landing.Batch(str(write_batch(landing_folder, "1", "{}")))]
    )
    plan = plan_of(validate_lines(lines_df).filter(is_valid()))
    assert plan.count("StructField(_items") == 1
    assert "Python" not in plan and "Exchange hash" not in plan


@pytest.mark.parametrize("partitions", ["3", "8", "32"])
def test_large_load_does_not_shuffle_or_sort_bucketed_history(
    spark, warehouse, plan_of, monkeypatch, configure, small_buckets, partitions
):
    monkeypatch.setattr(lookup, "_MAX_HASH_TABLE_BYTES", 100)
    store(warehouse, event("1"), event("a"))
    store(warehouse, event("2"))
    configure("spark.sql.shuffle.partitions", partitions)
    incoming_df = spark.range(10).selectExpr("string(id) AS event_id")

    matched_df = lookup.find_stored(warehouse, RAW_EVENTS, incoming_df).select(
        "event_id"
    )

    plan = plan_of(matched_df)
    plan_above_scan, _, scan_plan = plan.partition("FileScan")
    assert (
        "Bucketed: true" in scan_plan
        and "ReadSchema: struct<event_id:string>" in scan_plan
    )
    assert "Exchange" not in plan_above_scan and "Sort" not in plan
    assert values(matched_df, "event_id") == ["1", "2"]
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_large_load_shuffles_few_rows_of_unbucketed_history(
    spark, warehouse, monkeypatch, configure
):
    def count_shuffled_rows(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_shuffled_rows(children.apply(n)) for n in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    monkeypatch.setattr(lookup, "_MAX_HASH_TABLE_BYTES", 100)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    base_df = make_df(spark, RAW_EVENTS, [event("e")])
    ids = expr("explode(sequence(0, 19999))")
    warehouse.append(RAW_EVENTS, base_df.withColumn("event_id", ids))
    incoming_df = spark.range(-50, 50).selectExpr("string(id) AS event_id")

    matched_df = lookup.find_stored(warehouse, RAW_EVENTS, incoming_df)

    assert sorted(int(row.event_id) for row in matched_df.collect()) == list(range(50))
    assert count_shuffled_rows(matched_df._jdf.queryExecution().executedPlan()) < 1_000


@pytest.mark.parametrize("limit", [2**20, 10], ids=["broadcast", "shuffled"])
@pytest.mark.parametrize("layout", ["loose", "bucketed"])
def test_large_replay_shuffles_full_rows_only_for_new_events(
    request, warehouse, landing_folder, monkeypatch, layout, limit
):
    if layout == "bucketed":
        request.getfixturevalue("small_buckets")
    # The malformed line is synthetic test data.
    write_batch(landing_folder, "1", *(line(str(n)) for n in range(300)), "{oops")
    write_batch(
        landing_folder, "2", line("7", user_id="later"), line("8", user_id="later")
    )
    load.replay(warehouse, str(landing_folder))
    warehouse.delete(RAW_EVENTS, col("event_id") == "7")
    write_batch(
        landing_folder, "3", line("300"), line("300", user_id="later"), line("9")
    )
    monkeypatch.setattr(lookup, "_MAX_HASH_TABLE_BYTES", limit)
    monkeypatch.setattr(load, "_SMALL_REPLAY_ROWS", 100, raising=False)
    shuffled_ids = []

    def first_per_key_spy(df, *args):
        shuffled_ids.extend(values(df, "event_id"))
        return first_per_key(df, *args)

    monkeypatch.setattr(load, "first_per_key", first_per_key_spy)

    runs_df = load.replay(warehouse, str(landing_folder))

    assert values(runs_df, *COUNTER_COLUMNS) == [
        (2, 0, 2, 0),
        (3, 1, 2, 0),
        (301, 1, 299, 1),
    ]
    assert values(load.replay(warehouse, str(landing_folder)), "events_loaded") == [
        0,
        0,
        0,
    ]
    assert shuffled_ids == ["300", "300", "7", "7"]
    expected = sorted((str(n), "u1") for n in range(301))
    assert values(warehouse.read(RAW_EVENTS), "event_id", "user_id") == expected
    assert (
        warehouse.read(QUARANTINE).count(),
        warehouse.read(INGEST_RUNS).count(),
    ) == (3, 8)


def test_load_counts_lines_in_one_pass(warehouse, landing_folder, rows_read_by):
    store(warehouse, event("stored"))
    # The malformed line is synthetic test data.
    write_batch(landing_folder, "1", *998 * [line("stored")], line(None), "{oops")
    write_batch(landing_folder, "2")

    rows_read = rows_read_by(lambda: load.replay(warehouse, str(landing_folder)))

    # One pass each to parse, count, look up IDs, deduplicate and quarantine.
    assert rows_read < 5 * 1000 + 20
    audit_rows = values(
        warehouse.read(INGEST_RUNS),
        "batch_id",
        *COUNTER_COLUMNS,
        "oversized_quantities",
    )
    assert audit_rows == [("1", 1000, 0, 998, 2, 0), ("2", 0, 0, 0, 0, 0)]


def test_retraction_scans_stored_events_once(
    spark, tmp_path, monkeypatch, rows_read_by
):
    history = [event(str(n)) for n in range(2000)]
    warehouse = Snapshot(
        spark, write_snapshot(tmp_path, raw_events=history)
    ).warehouse()
    load_products(warehouse, make_df(spark, PRODUCTS, []))
    folder = str(write_batch(tmp_path / "landing", "1", line("a")).parent)
    load.replay(warehouse, folder)
    monkeypatch.setattr(repairs, "refresh_marts", lambda _: None)

    assert (
        rows_read_by(lambda: repairs.retract_batches(warehouse, folder, ["1"])) < 2100
    )
    assert warehouse.read(RAW_EVENTS).count() == 2000


def test_retraction_does_not_shuffle_lines_of_unaffected_events(
    spark, warehouse, landing_folder, configure, rows_shuffled_by
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    load_products(warehouse, make_df(spark, PRODUCTS, []))
    load.ingest(warehouse, [write_batch(landing_folder, "1", line("7"))])
    load.ingest(
        warehouse,
        [write_batch(landing_folder, "2", *(line(str(n)) for n in range(2000)))],
    )
    folder = str(landing_folder)

    assert (
        rows_shuffled_by(lambda: repairs.retract_batches(warehouse, folder, ["1"]))
        < 100
    )
    assert values(warehouse.read(RAW_EVENTS), "batch_id") == 2000 * ["2"]


def test_retraction_report_does_not_shuffle_unchanged_parts(
    spark, tmp_path, rows_shuffled_by
):
    history = [event(str(n)) for n in range(2000)]
    landing_lines = [
        {"line_id": 1, "file_name": "events_1.jsonl", "line_text": line("a")}
    ]
    snapshot = write_snapshot(tmp_path, raw_events=history, landing_lines=landing_lines)

    report_df = plans.retract_batches(spark, snapshot, ("1",))

    assert rows_shuffled_by(report_df.collect) < 20
    assert values(report_df, "outcome") == [*2000 * ["kept"], "removed"]


def test_compaction_does_not_shuffle_unbucketed_rows(warehouse, plan_of):
    for event_id in "abc":
        store(warehouse, event(event_id))
    spy = mock.patch.object(
        TableFolder, "write", autospec=True, side_effect=TableFolder.write
    )
    with spy as mock_write:
        compact(warehouse)
    assert "Exchange" not in plan_of(mock_write.call_args.args[1])
    assert values(warehouse.read(RAW_EVENTS), "event_id") == ["a", "b", "c"]


@pytest.mark.parametrize("bucketed_loads", [0, 2])
def test_compaction_and_next_load_do_not_shuffle_large_history(
    spark, warehouse, configure, rows_shuffled_by, bucketed_loads
):
    for start in range(0, 4000, 400):
        store_numbered_events(warehouse, range(start, start + 400))
    overlay = Snapshot(spark, warehouse.root).warehouse()
    configure(MIN_BUCKET_BYTES_SETTING, "0")
    for n in range(bucketed_loads):
        store_numbered_events(overlay, range(4000 + 100 * n, 4100 + 100 * n))
    configure(MIN_BUCKET_BYTES_SETTING, "1000")

    assert rows_shuffled_by(lambda: compact(overlay)) < 20

    compacted_manifest = overlay.manifest(RAW_EVENTS)
    assert [part.files for part in compacted_manifest.parts] == (
        [8, 1] if bucketed_loads else [1]
    )
    compact(overlay)
    assert overlay.manifest(RAW_EVENTS) == compacted_manifest
    assert rows_shuffled_by(lambda: store_numbered_events(overlay, [-1])) < 20
    expected = sorted(map(str, range(-1, 4000 + 100 * bucketed_loads)))
    assert values(overlay.read(RAW_EVENTS), "event_id") == expected


@pytest.mark.parametrize("loose_rows", [0, 30])
def test_compaction_shuffles_only_newly_bucketed_rows(
    warehouse, landing_folder, configure, monkeypatch, rows_shuffled_by, loose_rows
):
    configure(MIN_BUCKET_BYTES_SETTING, "0")
    loads = [
        store_numbered_events(warehouse, range(start, start + 500))
        for start in (0, 500)
    ]
    configure(MIN_BUCKET_BYTES_SETTING, "1000")
    if loose_rows:
        loads.append(store_numbered_events(warehouse, range(-loose_rows, 0)))

    assert rows_shuffled_by(lambda: compact(warehouse)) < loose_rows + 20

    assert [(p.buckets, p.files) for p in warehouse.manifest(RAW_EVENTS).parts] == [
        (8, 8)
    ]
    for load_number, ids in loads:
        assert (
            values(
                warehouse.read_loads(RAW_EVENTS, load_number, load_number), "event_id"
            )
            == ids
        )
    monkeypatch.setattr(lookup, "_MAX_HASH_TABLE_BYTES", 100)
    batch = write_batch(
        landing_folder, "1", *(line(str(n)) for n in range(-loose_rows, 1001))
    )
    assert values(load.ingest(warehouse, [batch]), "events_loaded") == [1]


@pytest.mark.parametrize(
    "setting",
    [
        ("spark.sql.sources.bucketing.autoBucketedScan.enabled", "true"),
        ("spark.sql.sources.bucketing.enabled", "false"),
        ("spark.sql.unionOutputPartitioning", "false"),
        ("spark.sql.adaptive.enabled", "false"),
        ("spark.sql.shuffle.partitions", "3"),
    ],
    ids="=".join,
)
def test_compaction_writes_one_file_per_bucket_regardless_of_config(
    warehouse, configure, setting
):
    configure(MIN_BUCKET_BYTES_SETTING, "0")
    for start in (0, 100):
        store_numbered_events(warehouse, range(start, start + 100))
    configure(MIN_BUCKET_BYTES_SETTING, "1000")
    store(warehouse, event("7"), event("7"), event(None))
    rows_before = values(warehouse.read(RAW_EVENTS))
    configure(*setting)

    compact(warehouse)

    assert [(p.buckets, p.files) for p in warehouse.manifest(RAW_EVENTS).parts] == [
        (8, 8)
    ]
    assert values(warehouse.read(RAW_EVENTS)) == rows_before


def test_describe_storage_scans_once_when_ids_are_unique(warehouse, rows_read_by):
    store(warehouse, *map(event, [None, None, *map(str, range(500))]))
    assert rows_read_by(lambda: describe_storage(warehouse)) == 502


def test_describe_storage_rescans_only_changed_data(warehouse, rows_read_by):
    store_numbered_events(warehouse, range(500))
    count_cache = {}
    describe_storage(warehouse, count_cache)
    assert rows_read_by(lambda: describe_storage(warehouse, count_cache)) == 0

    store(warehouse, event("7"), event("new"), event(None))
    assert ("raw_events", 503, 501, 2) in values(
        describe_storage(warehouse, count_cache)
    )


def test_uniqueness_check_does_not_shuffle_bucketed_events(
    warehouse, plan_of, configure
):
    configure(MIN_BUCKET_BYTES_SETTING, "0")
    store(warehouse, *map(event, "abbd"))
    assert "Exchange" not in plan_of(lookup.repeated_keys(warehouse, RAW_EVENTS))

    configure(MIN_BUCKET_BYTES_SETTING, "1000000")
    store(warehouse, *map(event, "abcee"))
    assert values(lookup.repeated_keys(warehouse, RAW_EVENTS), "event_id") == [
        "a",
        "b",
        "e",
    ]


def test_data_quality_checks_scan_events_twice(spark, awkward_snapshot):
    models = read_models(Snapshot(spark, awkward_snapshot).warehouse_with(*MARTS))
    events_df = models["stg_events"]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    count_failures(
        models | {"stg_events": events_df.mapInArrow(count_rows, events_df.schema)}
    )
    assert rows_read.value == 2 * events_df.count()


def test_orphan_check_spreads_skewed_key_across_partitions(
    spark, configure, small_slices
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    events_df = spark.range(900).selectExpr(
        "id", "string(greatest(id, 299)) AS product_id"
    )
    orphans_df = checks.find_orphans(
        events_df, events_df.filter("id > 299"), "product_id"
    )
    partition_sizes = values(orphans_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 300 and max(partition_sizes) < 150


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.fixture
def new_cluster():
    """Mock an unconfigured session on a cluster whose executors have not started yet."""
    session = mock.Mock()
    session.conf.get = lambda key, default="200": default
    session.sparkContext.configure_mock(master="yarn", defaultParallelism=2)
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_folder_requires_checkpoint_dir_on_cluster(new_cluster):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(new_cluster, "anything")


def test_partition_count_ignores_low_parallelism_during_cluster_startup(new_cluster):
    assert get_partition_count(new_cluster) == 200
