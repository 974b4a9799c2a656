"""Approximate aggregations that use fixed-size sketches to avoid shuffling every key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.analytics.merchandise import filter_valid_purchases
from tillhouse.functions.measures import all_not_null, category_or_other
from tillhouse.functions.times import to_utc_date
from tillhouse.sources.tables import Table

DAILY_SKETCHES = Table(
    "daily_sketches",
    {"event_date": "date", "events": "bigint", "users": "binary", "sessions": "binary"},
    date_column="event_date",
)

# 2**15 registers take 16 kB and give a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 2_000
_MERGE_GROUPS = 256


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Compute each day's event count and HyperLogLog sketches of its users and sessions."""

    def hll_sketch(column: str) -> Column:
        # Hash first: the sketch ignores empty strings, which count as IDs here.
        return hll_sketch_agg(
            when(all_not_null(column), xxhash64(column)), _HLL_LG_CONFIG_K
        )

    return (
        events.filter(all_not_null("event_at"))
        .groupBy(to_utc_date("event_at").alias("event_date"))
        .agg(
            count("*").alias("events"),
            hll_sketch("user_id").alias("users"),
            hll_sketch("session_id").alias("sessions"),
        )
    )


def estimate_window_uniques(
    sketches: DataFrame, windows: Sequence[int] = (1, 14, 30)
) -> DataFrame:
    """Merge daily sketches to estimate distinct users and sessions per trailing window."""
    return (
        sketches.withColumn("window_days", explode(lit(sorted(set(windows)))))
        .withColumn("ahead", explode(sequence(lit(0), col("window_days") - 1)))
        .groupBy(date_add("event_date", "ahead").alias("event_date"), "window_days")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
            hll_sketch_estimate(hll_union_agg("sessions")).alias("approx_sessions"),
            (F.min("ahead") == 0).alias("ends_on_active_date"),
        )
        .filter("ends_on_active_date")
        .drop("ends_on_active_date")
    )


def estimate_purchase_quantiles(events: DataFrame) -> DataFrame:
    """Estimate purchase amount quantiles per event category and for 'all' (0.05% rank error)."""
    estimates = percentile_approx(
        "amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_valid_purchases(events)
        .withColumn("category_group", explode(array(category_or_other(), lit("all"))))
        .groupBy("category_group")
        .agg(
            count("*").alias("purchases"),
            *[estimates[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def find_heavy_hitters(
    events: DataFrame,
    columns: Sequence[str] = ("user_id", "session_id", "product_id"),
    min_share: float = 0.002,
) -> DataFrame:
    """Find values that account for at least ``min_share`` of a column's non-null rows.

    Values below half of ``min_share`` are never reported. A frequent-items sketch tracking k
    values has an error below 3/k of the row count. Here that is under a sixth of ``min_share``,
    and the threshold lies midway between the two bounds. Only sketches are shuffled, and they are
    merged in two stages so that no single task receives all of them.
    """
    max_tracked = int(20 / min_share)
    top_k = int(2 / min_share)
    values = events.unpivot([], list(columns), "key_column", "value").filter(
        all_not_null("value")
    )
    partial_sketches = values.groupBy(
        "key_column", spark_partition_id() % _MERGE_GROUPS
    ).agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
    )
    top = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        partial_sketches.groupBy("key_column")
        .agg(top.alias("top"), F.sum("rows").alias("total_events"))
        .select(
            "key_column",
            inline("top").alias("key_value", "approx_events"),
            "total_events",
        )
        .filter(col("approx_events") >= 0.75 * min_share * col("total_events"))
    )
