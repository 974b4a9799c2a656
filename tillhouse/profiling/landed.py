"""Landing zone profiling: file inventory and JSON schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length, when, zeroifnull

from tillhouse.functions.json_text import (
    is_blank,
    member_key,
    member_type,
    parse_object_members,
)
from tillhouse.functions.measures import safe_divide
from tillhouse.operators.ordered import Ordered
from tillhouse.sources.landing import base_name, parse_batch_id


def build_file_inventory(
    files: DataFrame, lines: DataFrame, ingest_runs: DataFrame
) -> DataFrame:
    """Return each file's size and ingest count, plus the batch id and replay position of batches."""
    file_sizes = lines.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(is_blank("line_text")).alias("blank_lines"),
        F.sum(octet_length("line_text") + 1).alias("size_bytes"),
    )
    ingest_counts = ingest_runs.groupBy(
        base_name(col("source_file")).alias("file_name")
    ).agg(count("*").alias("times_ingested"))
    file_listing = files.select(
        "file_name", parse_batch_id("file_name").alias("batch_id")
    )
    is_batch = col("batch_id").isNotNull()
    return (
        Ordered(file_listing, [], ["batch_id", "file_name"])
        .sum_before("replay_position", is_batch.cast("int"))
        .rows()
        .withColumn("replay_position", when(is_batch, col("replay_position") + 1))
        .join(file_sizes, "file_name", "left")
        .join(ingest_counts, "file_name", "left")
        .fillna(0, ["line_count", "blank_lines", "size_bytes", "times_ingested"])
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Return each batch's top-level JSON keys and types, with the batch where each first appeared.

    Objects are counted through their first member (a null member for empty objects), so the lines
    are parsed only once. The window functions run on the aggregated counts, not on the lines.
    """
    members = parse_object_members(lines, "line_text").selectExpr(
        "batch_id", "posexplode_outer(members) AS (place, member)"
    )
    key_and_type = [
        member_key("member").alias("json_key"),
        member_type("member").alias("json_type"),
    ]
    counts = members.groupBy("batch_id", *key_and_type).agg(
        count("*").alias("line_count"),
        count_if(zeroifnull("place") == 0).alias("objects"),
    )
    objects_per_batch = F.sum("objects").over(Window.partitionBy("batch_id"))
    first_batch = F.min("batch_id").over(Window.partitionBy("json_key", "json_type"))
    return (
        counts.withColumn("line_share", safe_divide("line_count", objects_per_batch))
        .filter(col("json_key").isNotNull())
        .withColumn("first_batch_id", first_batch)
        .drop("objects")
    )
