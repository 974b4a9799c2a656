"""Queries over the audit and quarantine tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    regexp_replace,
    when,
)

from tillhouse.functions.measures import all_not_null, sum_or_zero
from tillhouse.functions.times import to_utc_date
from tillhouse.operators.ordered import Ordered
from tillhouse.sources.tables import COUNTER_COLUMNS


def get_ingest_attempts(runs_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Return each batch's audit rows with an attempt number and cumulative quarantined row count."""
    reject_counts_df = quarantine_df.groupBy(
        "batch_id", col("quarantined_at").alias("at")
    ).count()
    history_df = runs_df.withColumns(
        {"at": col("ingested_at"), "is_run": lit(1)}
    ).unionByName(reject_counts_df, allowMissingColumns=True)
    return (
        Ordered(history_df, ["batch_id"], ["at", "is_run"])
        .sum_before("earlier_runs", col("is_run"))
        .sum_before("quarantined_rows", col("count"))
        .rows()
        .filter(col("is_run") == 1)
        .withColumn("attempt", (col("earlier_runs") + 1).cast("int"))
        .select("batch_id", "attempt", *COUNTER_COLUMNS, "quarantined_rows")
    )


def find_retried_batches(runs_df: DataFrame) -> DataFrame:
    """Return the batches that were ingested more than once.

    An attempt is idle (a no-op) if it loaded nothing and every line was a duplicate or rejected.
    A batch is flagged ``harmless`` if at most one attempt was not idle. The legacy ``events_``
    prefix is stripped from batch ids before grouping.
    """
    read, loaded, duplicates, rejected = map(col, COUNTER_COLUMNS)
    is_idle = (loaded == 0) & (duplicates + rejected == read)
    return (
        runs_df.filter(all_not_null("batch_id"))
        .groupBy(regexp_replace("batch_id", "^events_", "").alias("batch_id"))
        .agg(
            count("*").alias("attempts"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            sum_or_zero(loaded).alias("events_loaded"),
            count_if(is_idle).alias("idle_attempts"),
        )
        .filter(col("attempts") > 1)
        .withColumn("harmless", col("attempts") - col("idle_attempts") <= 1)
    )


def rejections_by_reason(quarantine_df: DataFrame) -> DataFrame:
    """Count rejections and distinct raw events by quarantine date and failed validation rule."""
    message = col("error_message")
    reason = (
        when(message.startswith("unknown event_type: "), "unknown_event_type")
        .when(message.contains(" missing fields: "), "missing_fields")
        .when(message.endswith("but missing price/quantity"), "missing_price_quantity")
        .when(message.endswith("has negative price"), "negative_price")
        .when(message.endswith("has non-positive quantity"), "non_positive_quantity")
        .otherwise("other")
    )
    quarantine_date = to_utc_date("quarantined_at").alias("quarantine_date")
    return quarantine_df.groupBy(quarantine_date, reason.alias("reason")).agg(
        count("*").alias("rejections"),
        count_distinct("raw_event").alias("distinct_events"),
        count_if(col("event_id").isNull()).alias("without_event_id"),
    )


def verdicts_by_batch(validated_df: DataFrame) -> DataFrame:
    """Return the line count, share of lines and an example error message per batch and verdict."""
    counts_df = validated_df.groupBy("batch_id", "verdict").agg(
        count("*").alias("line_count"), F.min("error_message").alias("example_message")
    )
    batch_line_count = F.sum("line_count").over(Window.partitionBy("batch_id"))
    return counts_df.withColumn("line_share", col("line_count") / batch_line_count)
