"""Write feed records, valid or not, to the landing zone as immutable JSON Lines batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    format_string,
    json_tuple,
    lit,
    struct,
    to_json,
)

from tillhouse.functions.measures import checksum_agg
from tillhouse.functions.times import ISO_UTC_FORMAT, parse_iso, utc_now
from tillhouse.sources import landing
from tillhouse.sources.feed import ARRIVAL_ORDER
from tillhouse.sources.landing import BATCH_FILE_FORMAT, Batch
from tillhouse.vocabulary import TEXT_KEYS


def to_json_line() -> Column:
    """Serialize a feed record as a JSON line, omitting null fields."""
    fields = struct(*TEXT_KEYS, col("event_ts").alias("timestamp"), "price", "quantity")
    return to_json(
        fields, {"timestampNTZFormat": ISO_UTC_FORMAT, "ignoreNullFields": "true"}
    )


def current_batch_id() -> str:
    """Return an id for an intraday batch, based on the current UTC time."""
    return f"{utc_now():%Y%m%dT%H%M%S}"


def land_feed(
    feed_df: DataFrame, landing_dir: str, batch_id: str | None = None
) -> list[Batch]:
    """Land ``feed_df`` in arrival order, as one batch per received date or all under ``batch_id``.

    Existing batches are never overwritten. A batch that already contains the same lines is
    skipped, which makes retries idempotent. If its lines differ, ``FileExistsError`` is raised and
    nothing is written.
    """
    daily_batch_id = expr("replace(string(date(received_at)), '-', '')")
    records_df = feed_df.withColumn(
        "batch_id", lit(batch_id) if batch_id else daily_batch_id
    )
    already_landed = _find_already_landed(
        records_df, landing.list_batches(feed_df.sparkSession, landing_dir)
    )
    pending_df = records_df.filter(
        ~col("batch_id").isin([batch.batch_id for batch in already_landed])
    )
    output_df = pending_df.withColumn(
        "file_name", format_string(BATCH_FILE_FORMAT, "batch_id")
    )
    file_names = landing.publish_files(
        output_df, ARRIVAL_ORDER, landing_dir, to_json_line()
    )
    batches = [
        *already_landed,
        *(Batch(landing.safe_join_path(landing_dir, name)) for name in file_names),
    ]
    return sorted(batches, key=lambda batch: batch.batch_id)


def describe_batches(spark: SparkSession, batches: Sequence[Batch]) -> DataFrame:
    """Read the landed files and return summary statistics for each batch."""
    json_fields = json_tuple("line_text", "event_id", "price", "timestamp")
    return (
        landing.read_lines(spark, batches)
        .select("batch_id", json_fields.alias("event_id", "price", "timestamp"))
        .withColumn("event_at", parse_iso("timestamp"))
        .groupBy("batch_id")
        .agg(
            format_string(BATCH_FILE_FORMAT, "batch_id").alias("file_name"),
            count("*").alias("line_count"),
            count_distinct("event_id").alias("distinct_event_ids"),
            count("price").alias("lines_with_price"),
            F.min("event_at").alias("first_event_at"),
            F.max("event_at").alias("last_event_at"),
        )
    )


def _find_already_landed(
    records_df: DataFrame, existing_batches: Sequence[Batch]
) -> list[Batch]:
    """Return existing batches whose id is in ``records_df``, reading only those to verify checksums."""
    if not existing_batches:
        return []
    incoming_ids = {
        batch_id for (batch_id,) in records_df.select("batch_id").distinct().collect()
    }
    matching_batches = [
        batch for batch in existing_batches if batch.batch_id in incoming_ids
    ]
    if not matching_batches:
        return []
    matching_df = records_df.filter(
        col("batch_id").isin([batch.batch_id for batch in matching_batches])
    )
    incoming_checksums = _batch_checksums(matching_df, to_json_line())
    stored_checksums = _batch_checksums(
        landing.read_lines(records_df.sparkSession, matching_batches), "line_text"
    )
    for batch in matching_batches:
        if stored_checksums.get(batch.batch_id) != incoming_checksums[batch.batch_id]:
            raise FileExistsError(f"{batch.path} has already landed with other lines")
    return matching_batches


def _batch_checksums(df: DataFrame, line_col: Column | str) -> dict:
    """Map each batch id to an order-independent checksum of its lines."""
    return dict(df.groupBy("batch_id").agg(checksum_agg(line_col)).collect())
