"""Streaming ingestion that loads each landed batch exactly once, even across restarts."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from tillhouse.ingestion import load
from tillhouse.ingestion.validate import validate_all_lines
from tillhouse.sources import landing
from tillhouse.sources.files import FileSystem
from tillhouse.sources.landing import Batch
from tillhouse.sources.scratch import materialized
from tillhouse.sources.tables import INGEST_RUNS, QUARANTINE, RAW_EVENTS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runtime import AVAILABLE_NOW, EVERY_MINUTE, Stream, Trigger


def start_ingest(
    warehouse: Warehouse, landing_folder: str, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Run new batches in ``landing_folder`` through the standard batch loader on each trigger.

    The stream keeps no event IDs in state. It deduplicates against the event table and skips
    audited batches, so it can take over from other jobs. Each trigger reads all new files, so a
    batch is never split.
    """
    stream = Stream(warehouse, "ingest", trigger)
    warehouse.create(RAW_EVENTS, QUARANTINE, INGEST_RUNS)

    def write_batch(lines: DataFrame, epoch_id: int) -> None:
        validated_df = load.drop_valid_line_text(
            validate_all_lines(landing.with_position(lines))
        )
        with materialized(validated_df) as lines_df:
            file_names = {
                name for (name,) in lines_df.select("origin").distinct().collect()
            }
            if pending_batches := _list_pending_batches(
                warehouse, landing_folder, file_names
            ):
                # Safe to broadcast: the manifest is no larger than the batch list on the driver.
                manifest_df = broadcast(
                    load.build_batch_manifest(warehouse, pending_batches)
                )
                pending_df = lines_df.join(
                    manifest_df,
                    lines_df.origin == landing.base_name(manifest_df.source_file),
                )
                load.load_validated_lines(
                    warehouse, pending_df, pending_batches, stream.load_id(epoch_id)
                )

    return stream.start(
        landing.read_lines_stream(warehouse.spark, landing_folder),
        "append",
        write_batch,
    )


def ingest_available_now(warehouse: Warehouse, landing_folder: str) -> None:
    """Run the stream until all available batches are processed, then stop."""
    start_ingest(warehouse, landing_folder, AVAILABLE_NOW).awaitTermination()
    load.ingest_batches(
        warehouse, _list_pending_batches(warehouse, landing_folder, arrived=())
    )


def _list_pending_batches(
    warehouse: Warehouse, landing_folder: str, arrived: Collection[str]
) -> list[Batch]:
    """List unaudited batches that are in ``arrived`` or empty. Streams never see empty files."""
    fs = FileSystem(warehouse.spark, landing_folder)
    batches = landing.list_batches(warehouse.spark, landing_folder)
    candidates = load.exclude_retracted(
        warehouse, load.filter_unaudited_batches(warehouse, batches)
    )
    return [
        batch
        for batch in candidates
        if batch.file_name in arrived or not fs.size(batch.path)
    ]
