"""Read-only overview of the stored tables that does not require the marts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    lit,
)


def build_overview(
    events: DataFrame, quarantined: DataFrame, max_categories: int = 5
) -> DataFrame:
    """Return (section, label, n) rows for totals, event types and the top event categories.

    Rows within each section are sorted by descending count.
    """
    event_totals = events.agg(
        count("*").alias("total_events"),
        count_distinct("user_id").alias("unique_users"),
        count_distinct("session_id").alias("unique_sessions"),
    )
    category_counts = _counts(events, "top_category", "product_category")
    count_desc = [desc("n"), asc_nulls_last("label")]
    section_order = lit(["total", "event_type", "top_category"])
    return (
        _unpivot_totals(event_totals)
        .unionByName(_unpivot_totals(quarantined.agg(count("*").alias("quarantined"))))
        .unionByName(_counts(events, "event_type", "event_type"))
        .unionByName(category_counts.orderBy(*count_desc).limit(max_categories))
        .orderBy(array_position(section_order, col("section")), *count_desc)
    )


def _unpivot_totals(totals: DataFrame) -> DataFrame:
    return totals.withColumn("section", lit("total")).unpivot(
        "section", None, "label", "n"
    )


def _counts(events: DataFrame, section: str, column: str) -> DataFrame:
    counts = events.groupBy(col(column).alias("label")).agg(count("*").alias("n"))
    return counts.withColumn("section", lit(section))
