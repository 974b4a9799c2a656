"""Repair jobs that remove events from a warehouse without a full rebuild.

Every step is idempotent, so an interrupted job can simply be rerun.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_replace, struct, to_json, when

from tillhouse.functions.json_text import with_string_field
from tillhouse.functions.times import ISO_UTC_FORMAT, utc_now
from tillhouse.ingestion import load
from tillhouse.ingestion.validate import (
    fails_stored_rules,
    is_valid,
    validate_lines,
    validate_stored_events,
)
from tillhouse.models.refresh import refresh_marts
from tillhouse.operators.bloom import BloomFilter
from tillhouse.operators.ranking import first_per_key
from tillhouse.sources import landing
from tillhouse.sources.files import FileSystem
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import PRODUCTS, QUARANTINE, RAW_EVENTS, RETRACTIONS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.vocabulary import TEXT_KEYS

# Batch id assigned to events that revalidation moves from the event table to the quarantine.
REVALIDATION = "revalidation"


def retract_batches(
    warehouse: Warehouse, landing_folder: str, batch_ids: Collection[str]
) -> DataFrame:
    """Roll back the events and marts as if these batches had never landed in ``landing_folder``.

    Each event loaded from them is replaced by its first valid line in another ingested batch, or
    deleted if there is none. Later loads skip the retracted batches. The landing files, quarantine
    and audit trail are unchanged. Returns each affected ``event_id`` with its ``outcome`` and
    ``replacement_batch_id``, if any.
    """
    warehouse.require(RAW_EVENTS, PRODUCTS)
    if new_ids := sorted(set(batch_ids) - load.get_retracted_ids(warehouse)):
        warehouse.record(RETRACTIONS, [(batch_id, utc_now()) for batch_id in new_ids])
    is_retracted = col("batch_id").isin(list(batch_ids))
    table_folder = warehouse.folder(RAW_EVENTS)
    parts = warehouse.manifest(RAW_EVENTS).parts
    retracted_events = materialize(
        table_folder.locate(parts, is_retracted, "event_id"), "retracted"
    )
    affected_parts = table_folder.parts_with(parts, retracted_events)
    remaining_batches = (
        _list_ingested_batches(warehouse, landing_folder) if affected_parts else []
    )
    lines = landing.read_lines(warehouse.spark, remaining_batches)
    replacements = materialize(
        _find_replacement_events(lines, retracted_events), "substitutes"
    )
    warehouse.delete(
        RAW_EVENTS, is_retracted, adding=replacements, touched=affected_parts
    )
    refresh_marts(warehouse)
    return retracted_events.join(replacements, "event_id", "left").select(
        "event_id",
        when(col("batch_id").isNull(), "removed")
        .otherwise("replaced")
        .alias("outcome"),
        col("batch_id").alias("replacement_batch_id"),
    )


def revalidate(warehouse: Warehouse) -> DataFrame:
    """Move stored events that fail validation to the quarantine and refresh the marts.

    Events are quarantined before they are deleted, and are never quarantined twice. Returns the
    ``event_id``, ``event_ts``, ``verdict`` and ``error_message`` of each invalid event.
    """
    warehouse.require(RAW_EVENTS, PRODUCTS)
    invalid_events = warehouse.read(RAW_EVENTS).filter(fails_stored_rules())
    invalid_lines = invalid_events.withColumns(
        {"line_text": _event_to_json(), "batch_id": lit(REVALIDATION)}
    )
    rejects = materialize(validate_stored_events(invalid_lines), "revalidated")
    already_quarantined = warehouse.read(QUARANTINE).filter(
        col("batch_id") == REVALIDATION
    )
    new_rejects = rejects.join(
        already_quarantined.selectExpr("raw_event AS line_text"),
        "line_text",
        "left_anti",
    )
    if not new_rejects.isEmpty():
        load.write_quarantine(warehouse, new_rejects)
    warehouse.delete(RAW_EVENTS, fails_stored_rules())
    refresh_marts(warehouse)
    return rejects.select("event_id", "event_ts", "verdict", "error_message")


def _list_ingested_batches(
    warehouse: Warehouse, landing_folder: str
) -> list[landing.Batch]:
    """List ingested, non-retracted batches. Pending batches will load their own events later."""
    if not FileSystem(warehouse.spark, landing_folder).exists(landing_folder):
        raise FileNotFoundError(
            f"{landing_folder} does not exist, so no event could be replaced"
        )
    batches = load.exclude_retracted(
        warehouse, landing.list_batches(warehouse.spark, landing_folder)
    )
    pending = set(load.filter_unaudited_batches(warehouse, batches))
    return [batch for batch in batches if batch not in pending]


def _find_replacement_events(
    lines: DataFrame, retracted_events: DataFrame
) -> DataFrame:
    """Return each retracted event's first valid line. Only Bloom filter matches are validated."""
    lines_with_id = with_string_field(lines, "event_id", "line_text")
    candidates = (
        BloomFilter(retracted_events, ["event_id"])
        .possible_hits(lines_with_id)
        .drop("event_id")
    )
    valid_lines = validate_lines(candidates).filter(is_valid())
    deduplicated = first_per_key(
        valid_lines, "event_id", ["source", "position"], RAW_EVENTS.columns
    )
    return deduplicated.join(retracted_events, "event_id", "left_semi")


def _event_to_json() -> Column:
    """Serialize a stored event as a landing JSON line, omitting nulls only for price and quantity."""
    options = {"timestampNTZFormat": ISO_UTC_FORMAT, "ignoreNullFields": "false"}
    fields = struct("price", "quantity", *TEXT_KEYS, col("event_ts").alias("timestamp"))
    return regexp_replace(
        to_json(fields, options), '(?<=[{,])"(price|quantity)":null,', ""
    )
