"""Entry points that run the ingestion jobs against a snapshot directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.ingestion import audit, compact, land, load, recover
from tillhouse.ingestion.validate import validate_lines
from tillhouse.operators.skew import ensure_parallelism
from tillhouse.snapshot import Snapshot
from tillhouse.sources.landing import Batch, safe_join_path, list_batches
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import (
    COUNTER_COLUMNS,
    EVENT_COLUMNS,
    INGEST_RUNS,
    LANDING_FILES,
    LANDING_LINES,
    QUARANTINE,
    RAW_EVENTS,
    create_literal_df,
)


def land_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed as daily JSON Lines batches and return summary statistics for each."""
    batches = land.land_feed(
        Snapshot(spark, data_dir).feed, create_scratch_folder(spark, "landing")
    )
    return land.describe_batches(spark, batches)


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation verdict for every non-blank landed line, without loading anything."""
    lines_df = ensure_parallelism(Snapshot(spark, data_dir).read(LANDING_LINES))
    return validate_lines(lines_df).select("line_id", "event_id", "verdict")


def batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's lines by validation verdict, without loading anything."""
    return audit.verdicts_by_batch(
        validate_lines(Snapshot(spark, data_dir).batch_lines)
    )


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed batches into the existing warehouse and return the full event table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    load.ingest_batches(warehouse, list_batches(spark, snapshot.restore_landed_files()))
    return warehouse.read(RAW_EVENTS).select(*EVENT_COLUMNS)


def ingest_named_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all files in landing order, staging batches as ``events.jsonl`` with their date as id."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    files_df = snapshot.read(LANDING_FILES)
    landing_dir = snapshot.restore_files(files_df)
    inbox_dir = create_scratch_folder(spark, "inbox")
    sources = {}
    for file_name, landed_at in files_df.orderBy("landed_at", "file_name").collect():
        source = Batch(safe_join_path(landing_dir, file_name))
        if source.has_landing_name:
            staged_path = (
                f"{warehouse.files.new_folder(inbox_dir, 'sender')}/events.jsonl"
            )
            warehouse.files.move(source.path, staged_path)
            source = Batch(staged_path, f"{landed_at:%Y%m%d}")
        sources[file_name] = source
    file_paths = [(file_name, source.path) for file_name, source in sources.items()]
    return (
        create_literal_df(spark, file_paths, "file_name string, source_file string")
        .join(load.ingest(warehouse, list(sources.values())), "source_file")
        .select("file_name", "batch_id", *COUNTER_COLUMNS)
    )


def compact_warehouse(spark: SparkSession, data_dir: str, loads: int = 5) -> DataFrame:
    """Return table storage statistics after several loads, after compaction and after a replay."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    landing_dir = snapshot.restore_landing_zone()
    batches = list_batches(spark, landing_dir)
    stats_by_stage = {}
    for load_index in range(loads):
        start, end = (
            len(batches) * boundary // loads
            for boundary in (load_index, load_index + 1)
        )
        load.ingest_batches(warehouse, batches[start:end])
    count_cache = {}
    stats_by_stage["loaded"] = compact.describe_storage(warehouse, count_cache)
    compact.compact(warehouse)
    stats_by_stage["compacted"] = compact.describe_storage(warehouse, count_cache)
    load.replay(warehouse, landing_dir)
    stats_by_stage["replayed"] = compact.describe_storage(warehouse, count_cache)
    stage_dfs = [
        df.select(lit(stage).alias("stage"), "*")
        for stage, df in stats_by_stage.items()
    ]
    return reduce(DataFrame.union, stage_dfs)


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the landed batches' invalid lines and return them with their error messages."""
    snapshot = Snapshot(spark, data_dir)
    batches = list_batches(spark, snapshot.restore_landed_files())
    rejected_df = load.quarantine_invalid_lines(snapshot.empty_warehouse(), batches)
    return rejected_df.select("batch_id", "event_id", "raw_event", "error_message")


def ingest_retry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every batch twice into an empty warehouse and return both attempts' audit rows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse()
    batches = list_batches(spark, snapshot.restore_landing_zone())
    for _attempt in ("first", "retry"):
        load.ingest_batches(warehouse, batches)
    return audit.get_ingest_attempts(
        warehouse.read(INGEST_RUNS), warehouse.read(QUARANTINE)
    )


def resume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted ingestion, skipping batches that are already audited."""
    snapshot = Snapshot(spark, data_dir)
    return load.resume(snapshot.warehouse(), snapshot.restore_landing_zone())


def replay_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole landing zone into the existing warehouse and return per-batch counters."""
    snapshot = Snapshot(spark, data_dir)
    runs_df = load.replay(snapshot.warehouse(), snapshot.restore_landing_zone())
    return runs_df.select("batch_id", *COUNTER_COLUMNS).orderBy("batch_id")


def replay_since(
    spark: SparkSession,
    data_dir: str,
    starts: tuple[str, ...] = ("20260801", "20990101"),
) -> DataFrame:
    """Backfill an empty warehouse from each batch id in ``starts`` and return totals per backfill."""
    snapshot = Snapshot(spark, data_dir)
    landing_dir = snapshot.restore_landing_zone()

    def backfill(since: str) -> DataFrame:
        runs_df = load.replay(snapshot.empty_warehouse(), landing_dir, since)
        return load.summarize_runs(runs_df).select(lit(since).alias("since"), "*")

    return reduce(DataFrame.unionByName, map(backfill, starts))


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair, load and return the quarantined events that are recoverable."""
    snapshot = Snapshot(spark, data_dir)
    return recover.replay_quarantine(snapshot.warehouse(), snapshot.products).select(
        *EVENT_COLUMNS
    )


def batch_retry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches ingested more than once and whether their retries were no-ops."""
    return audit.find_retried_batches(Snapshot(spark, data_dir).read(INGEST_RUNS))


def rejections_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows by date and failed validation rule."""
    return audit.rejections_by_reason(Snapshot(spark, data_dir).read(QUARANTINE))
