"""In-place compaction of the small files produced by repeated loads.

Loads automatically compact small parts once enough have accumulated. This job compacts on demand
and also covers bucketed parts. Every row keeps its load number, so subsequent loads, streams and
mart refreshes resume where they left off.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_distinct, when, xxhash64

from tillhouse.functions.measures import all_not_null, sum_or_zero
from tillhouse.operators.bloom import BloomFilter
from tillhouse.sources.scratch import materialized
from tillhouse.sources.tables import (
    INGEST_RUNS,
    QUARANTINE,
    RAW_EVENTS,
    create_literal_df,
)
from tillhouse.sources.warehouse import TARGET_FILE_BYTES, Warehouse

_ID_COLUMNS = {RAW_EVENTS: "event_id", QUARANTINE: "event_id", INGEST_RUNS: "batch_id"}


def compact(warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact the event, quarantine and audit tables into files of about ``target_bytes``.

    Row data is unchanged. Compaction is atomic per table, and rerunning it is a no-op. Superseded
    files are deleted only if this run wrote them. Files from earlier runs are left for their owner
    to clean up: see :meth:`Warehouse.superseded`.
    """
    for table in _ID_COLUMNS:
        warehouse.compact(table, target_bytes)


def describe_storage(
    warehouse: Warehouse, count_cache: dict | None = None
) -> DataFrame:
    """Return current row, distinct id and file counts for the event, quarantine and audit tables.

    Parts are immutable, so calls that share ``count_cache`` rescan only tables whose parts differ.
    """
    table_stats = []
    count_cache = {} if count_cache is None else count_cache
    for table, id_col in _ID_COLUMNS.items():
        manifest = warehouse.manifest(table)
        cache_key = (table.name, *(part.location for part in manifest.parts))
        if cache_key not in count_cache:
            count_cache[cache_key] = _count_rows_and_distinct_ids(
                warehouse.read(table, manifest), id_col
            )
        table_stats.append(
            (
                table.name,
                *count_cache[cache_key],
                sum(part.files for part in manifest.parts),
            )
        )
    schema = (
        "table_name string, row_count bigint, distinct_ids bigint, data_files bigint"
    )
    return create_literal_df(warehouse.spark, table_stats, schema)


def _count_rows_and_distinct_ids(df: DataFrame, id_col: str) -> tuple[int, int]:
    """Return exact row and distinct id counts. Only ids that may share a hash need comparing."""
    ids_df = df.select(
        id_col, when(all_not_null(id_col), xxhash64(id_col)).alias("id_hash")
    )
    hash_counts_df = ids_df.groupBy("id_hash").count()
    observation = Observation()
    # Observe the totals in the final stage, where retried tasks are counted only once.
    observed_df = hash_counts_df.observe(
        observation,
        sum_or_zero("count").alias("rows"),
        sum_or_zero(when(all_not_null("id_hash"), col("count"))).alias("ids"),
        count("id_hash").alias("hashes"),
    )
    with materialized(
        observed_df.filter("count > 1").drop("count").dropna()
    ) as duplicate_hashes_df:
        row_count = observation.get["rows"]
        non_null_count = observation.get["ids"]
        if observation.get["hashes"] == non_null_count:
            return row_count, non_null_count
        candidates_df = BloomFilter(duplicate_hashes_df, ["id_hash"]).possible_hits(
            ids_df.dropna()
        )
        (duplicate_count,) = candidates_df.agg(
            count("*") - count_distinct(id_col)
        ).first()
    return row_count, non_null_count - duplicate_count
