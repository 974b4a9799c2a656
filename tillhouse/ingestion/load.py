"""Deduplicate and load valid events, quarantine invalid lines and audit every batch.

Multiple batches are loaded in a single pass. The result is the same as loading them sequentially,
because deduplication keeps each event's first valid line by batch order and then line position.
"""

import logging
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from tillhouse.functions.measures import sum_or_zero
from tillhouse.functions.times import time_literal, utc_now
from tillhouse.ingestion.land import to_json_line
from tillhouse.ingestion.validate import (
    HAS_OVERSIZED_QUANTITY,
    is_valid,
    validate_feed,
    validate_lines,
)
from tillhouse.operators.bloom import BloomFilter
from tillhouse.operators.ranking import first_per_key
from tillhouse.sources import landing
from tillhouse.sources.feed import ARRIVAL_ORDER
from tillhouse.sources.landing import Batch
from tillhouse.sources.lookup import KeyVolume, find_stored, measure_key_volume
from tillhouse.sources.scratch import materialized
from tillhouse.sources.tables import (
    COUNTER_COLUMNS,
    INGEST_RUNS,
    QUARANTINE,
    RAW_EVENTS,
    RETRACTIONS,
    create_literal_df,
)
from tillhouse.sources.warehouse import LoadId, Warehouse

_RESUME_WRITER = "resume"
# Up to this row count, prefiltering a replay by id is not worth the extra pass.
_SMALL_REPLAY_ROWS = 2**20

_log = logging.getLogger(__name__)


def ingest(
    warehouse: Warehouse, sources: Sequence[Batch | str | os.PathLike]
) -> DataFrame:
    """Ingest JSON Lines files in the given order and return their new audit rows.

    Each source is a path with any file name, or a ``Batch`` with a path and the id to audit it
    under. If any source is missing, nothing is ingested. Re-ingesting a file does not duplicate
    events, but it does quarantine the invalid lines again and append an audit row that counts all
    valid lines as duplicates, which identifies a no-op retry.
    """
    batches = [
        source if isinstance(source, Batch) else Batch(str(source))
        for source in sources
    ]
    for batch in batches:
        landing.validate_source(warehouse.spark, batch)
    return ingest_batches(warehouse, batches)


def replay(
    warehouse: Warehouse, landing_dir: str, since: str | None = None
) -> DataFrame:
    """Ingest every batch in ``landing_dir``, or only those whose id is at least ``since``."""
    return ingest_batches(
        warehouse, landing.list_batches(warehouse.spark, landing_dir, since)
    )


def resume(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Ingest the batches that have no audit row and return every batch's status and counters.

    Each load checkpoints its batch list before starting. On restart, the interrupted load is
    completed first, regardless of newly landed batches, so its invalid lines are not quarantined
    twice and its counters stay accurate.
    """

    def ingest_from_checkpoint(checkpoint: dict) -> DataFrame:
        checkpoint_batches = [
            Batch(landing.safe_join_path(landing_dir, name))
            for name in checkpoint["batches"]
        ]
        return ingest_batches(
            warehouse, checkpoint_batches, LoadId(_RESUME_WRITER, checkpoint["token"])
        )

    checkpoint = warehouse.manifest(INGEST_RUNS).note
    is_incomplete = checkpoint and not warehouse.load_number(
        INGEST_RUNS, LoadId(_RESUME_WRITER, checkpoint["token"])
    )
    runs_df = (
        ingest_from_checkpoint(checkpoint)
        if is_incomplete
        else ingest_batches(warehouse, [])
    )
    batches = landing.list_batches(warehouse.spark, landing_dir)
    if pending_batches := filter_unaudited_batches(warehouse, batches):
        checkpoint = {
            "token": uuid.uuid4().hex,
            "batches": [batch.file_name for batch in pending_batches],
        }
        warehouse.annotate(INGEST_RUNS, checkpoint)
        runs_df = runs_df.union(ingest_from_checkpoint(checkpoint))
    status = when(col("ingested_at").isNull(), "skipped").otherwise("ingested")
    return (
        build_batch_manifest(warehouse, batches)
        .join(runs_df, "batch_id", "left")
        .select(
            "batch_id",
            status.alias("status"),
            *[zeroifnull(c).alias(c) for c in COUNTER_COLUMNS],
        )
    )


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Aggregate audit rows into a single row with the number of ``files`` and the counter totals."""
    return runs_df.agg(
        count("*").alias("files"), *[sum_or_zero(c).alias(c) for c in COUNTER_COLUMNS]
    )


def quarantine_invalid_lines(
    warehouse: Warehouse, batches: Sequence[Batch]
) -> DataFrame:
    """Quarantine the batches' invalid lines and return the new rows, without loading any events."""
    validated_df = validate_lines(landing.read_lines(warehouse.spark, batches))
    return write_quarantine(warehouse, validated_df)


def load_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Load and return the new, valid events of a typed feed, bypassing the landing zone."""
    valid_df = validate_feed(feed).filter(is_valid()).withColumn("batch_id", lit(None))
    return append_new_events(warehouse, valid_df, ARRIVAL_ORDER)


def ingest_batches(
    warehouse: Warehouse, batches: Sequence[Batch], load_id: LoadId | None = None
) -> DataFrame:
    """Ingest ``batches`` as in :func:`ingest`. Reusing a ``load_id`` only completes that load."""
    warehouse.create(RAW_EVENTS, QUARANTINE, INGEST_RUNS)
    if not (batches := exclude_retracted(warehouse, batches)):
        return create_literal_df(warehouse.spark, [], INGEST_RUNS.ddl)
    lines_df = landing.read_lines(warehouse.spark, batches)
    with materialized(drop_valid_line_text(validate_lines(lines_df))) as validated_df:
        return load_validated_lines(warehouse, validated_df, batches, load_id)


def drop_valid_line_text(validated_df: DataFrame) -> DataFrame:
    """Set ``line_text`` to null on valid lines, since only the quarantine needs the raw text."""
    return validated_df.withColumn("line_text", when(~is_valid(), col("line_text")))


def load_validated_lines(
    warehouse: Warehouse,
    validated_df: DataFrame,
    batches: Sequence[Batch],
    load_id: LoadId | None,
) -> DataFrame:
    """Load the validated lines of ``batches``, writing audit rows last to mark the load complete."""
    valid_df = validated_df.filter(is_valid())
    batch_stats_df, key_volume = _compute_batch_stats(validated_df)
    loaded_df = append_new_events(
        warehouse, valid_df, ["source", "position"], load_id, batches, key_volume
    )
    write_quarantine(warehouse, validated_df, load_id)
    audit_df = _build_audit_rows(
        warehouse, batches, validated_df, batch_stats_df, loaded_df
    )
    runs_df = warehouse.append(INGEST_RUNS, audit_df, load_id)
    _log_runs(runs_df)
    return runs_df


def append_new_events(
    warehouse: Warehouse,
    valid_df: DataFrame,
    order_by: Sequence[str],
    load_id: LoadId | None = None,
    batches: Sequence[Batch] = (),
    key_volume: KeyVolume | None = None,
) -> DataFrame:
    """Append and return events not yet stored, keeping the first row per id by ``order_by``.

    A duplicate can have any date, so ids are checked against the whole table. If the input is large
    and most ``batches`` are already audited, few rows are likely to be new. The input is then
    prefiltered by id, which avoids shuffling the other columns of already stored events.
    ``key_volume`` is computed from ``valid_df`` if not provided.
    """
    warehouse.create(RAW_EVENTS)
    base_version = warehouse.manifest(RAW_EVENTS).version

    def deduplicate_and_append(
        df: DataFrame, row_count: int, known_volume: KeyVolume | None = None
    ) -> DataFrame:
        deduplicated_df = first_per_key(df, "event_id", order_by, RAW_EVENTS.columns)
        new_events_df = deduplicated_df.join(
            find_stored(warehouse, RAW_EVENTS, df, known_volume),
            "event_id",
            "left_anti",
        )
        return warehouse.append(
            RAW_EVENTS,
            new_events_df,
            load_id,
            based_on=base_version,
            expected_rows=row_count,
        )

    key_volume = key_volume or measure_key_volume(valid_df, "event_id")
    is_small = key_volume.rows <= _SMALL_REPLAY_ROWS
    if is_small or 2 * len(filter_unaudited_batches(warehouse, batches)) >= len(
        batches
    ):
        return deduplicate_and_append(valid_df, key_volume.rows, key_volume)
    # Valid ids are never null, but the explicit filter lets Spark reuse this shuffle for the lookup.
    ids_df = valid_df.filter("event_id IS NOT NULL").select("event_id").distinct()
    stored_ids_df = find_stored(warehouse, RAW_EVENTS, valid_df, key_volume)
    with materialized(
        ids_df.join(stored_ids_df, "event_id", "left_anti")
    ) as new_ids_df:
        return deduplicate_and_append(
            BloomFilter(new_ids_df, ["event_id"]).possible_hits(valid_df),
            new_ids_df.count(),
        )


def write_quarantine(
    warehouse: Warehouse, validated_df: DataFrame, load_id: LoadId | None = None
) -> DataFrame:
    """Append invalid lines verbatim to the quarantine, with their error message and a timestamp."""
    rejected_df = validated_df.filter(~is_valid()).withColumns(
        {"raw_event": col("line_text"), "quarantined_at": time_literal(utc_now())}
    )
    return warehouse.append(QUARANTINE, rejected_df, load_id)


def quarantine_deliveries(
    warehouse: Warehouse, validated_df: DataFrame, load_id: LoadId
) -> DataFrame:
    """Serialize validated feed records as JSON lines and pass them to :func:`write_quarantine`."""
    lines_df = validated_df.withColumns(
        {"line_text": to_json_line(), "batch_id": lit(None)}
    )
    return write_quarantine(warehouse, lines_df, load_id)


def filter_unaudited_batches(
    warehouse: Warehouse, batches: Sequence[Batch]
) -> list[Batch]:
    """Return the batches whose file name is not the base name of any audited ``source_file``."""
    if not batches:
        return []
    file_name = landing.base_name(col("source_file"))
    audited_df = warehouse.read(INGEST_RUNS).select(file_name.alias("audited_name"))
    unaudited_df = build_batch_manifest(warehouse, batches).join(
        audited_df, file_name == col("audited_name"), "left_anti"
    )
    return [
        batches[index] for (index,) in sorted(unaudited_df.select("source").collect())
    ]


def get_retracted_ids(warehouse: Warehouse) -> set[str]:
    """Return the ids of batches permanently retracted from this warehouse."""
    if not warehouse.exists(RETRACTIONS):
        return set()
    return {row.batch_id for row in warehouse.read(RETRACTIONS).collect()}


def exclude_retracted(warehouse: Warehouse, batches: Sequence[Batch]) -> list[Batch]:
    retracted_ids = get_retracted_ids(warehouse)
    if skipped_ids := sorted(
        retracted_ids.intersection(batch.batch_id for batch in batches)
    ):
        _log.info("skipping retracted batches: %s", ", ".join(skipped_ids))
    return [batch for batch in batches if batch.batch_id not in retracted_ids]


def build_batch_manifest(warehouse: Warehouse, batches: Sequence[Batch]) -> DataFrame:
    """Return one row per batch with its list index (``source``), ``batch_id`` and ``source_file``."""
    rows = [
        (index, batch.batch_id, batch.path.rstrip("/"))
        for index, batch in enumerate(batches)
    ]
    return create_literal_df(
        warehouse.spark, rows, "source int, batch_id string, source_file string"
    )


def _compute_batch_stats(validated_df: DataFrame) -> tuple[DataFrame, KeyVolume]:
    """Compute per-batch line counts and the total key volume of valid ids in a single pass."""
    stats_df = validated_df.groupBy("source").agg(
        count("verdict").alias("events_read"),
        count_if(is_valid()).alias("valid"),
        count_if(expr(HAS_OVERSIZED_QUANTITY)).alias("oversized_quantities"),
        sum_or_zero(when(is_valid(), octet_length("event_id"))).alias("id_bytes"),
    )
    stats_rows = stats_df.collect()
    key_volume = KeyVolume(
        sum(row.valid for row in stats_rows), sum(row.id_bytes for row in stats_rows)
    )
    return (
        create_literal_df(
            validated_df.sparkSession, stats_rows, stats_df.schema.toDDL()
        ),
        key_volume,
    )


def _build_audit_rows(
    warehouse: Warehouse,
    batches: Sequence[Batch],
    validated_df: DataFrame,
    batch_stats_df: DataFrame,
    loaded_df: DataFrame,
) -> DataFrame:
    """Build an audit row with counters for every batch, including empty ones."""
    batches_df = build_batch_manifest(warehouse, batches).join(
        batch_stats_df, "source", "left"
    )
    if len({batch.batch_id for batch in batches}) == len(batches):
        runs_df = batches_df.join(
            loaded_df.groupBy("batch_id").count(), "batch_id", "left"
        )
    else:
        first_source_df = (
            validated_df.filter(is_valid())
            .groupBy("event_id")
            .agg(F.min("source").alias("source"))
        )
        loaded_counts_df = (
            first_source_df.join(loaded_df, "event_id", "left_semi")
            .groupBy("source")
            .count()
        )
        runs_df = batches_df.join(loaded_counts_df, "source", "left")
    counters = {
        "events_loaded": col("count"),
        "duplicates": col("valid") - col("count"),
        "rejected": col("events_read") - col("valid"),
    }
    return (
        runs_df.fillna(0)
        .withColumns(counters)
        .withColumn("ingested_at", time_literal(utc_now()))
    )


def _log_runs(runs_df: DataFrame) -> None:
    runs = runs_df.collect()
    totals = [sum(run[counter] for run in runs) for counter in COUNTER_COLUMNS]
    _log.info(
        "%d files: read %d, loaded %d, duplicates %d, rejected %d", len(runs), *totals
    )
    for run in runs:
        if run.oversized_quantities:
            _log.warning(
                "%s: %d valid lines have a quantity too large to store, which becomes null",
                run.source_file,
                run.oversized_quantities,
            )
