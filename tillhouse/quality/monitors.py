"""Freshness and volume monitors. Results depend only on the data, not on the current time."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    get,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from tillhouse.functions.measures import all_not_null
from tillhouse.functions.times import to_utc_date
from tillhouse.operators.calendar import fill_missing_dates
from tillhouse.sources.landing import is_batch_name
from tillhouse.sources.tables import Table

_BASELINE_DAYS = 7


def mart_freshness(
    marts: Mapping[Table, DataFrame],
    events: DataFrame,
    landing_files: DataFrame,
    max_lag_days: int = 1,
) -> DataFrame:
    """Compute each mart's lag in days behind the stored events and the landing zone.

    A mart is stale if its lag behind the latest batch exceeds ``max_lag_days`` or is
    unknown.
    """
    batches = landing_files.filter(is_batch_name("file_name"))
    latest_event_date = events.agg(F.max("event_at").cast("date")).scalar()
    latest_batch_date = batches.agg(F.max("landed_at").cast("date")).scalar()
    latest_mart_dates = [
        df.agg(
            lit(table.name).alias("model"),
            F.max(table.date_column).alias("newest_date"),
        )
        for table, df in marts.items()
    ]
    landing_lag = col("days_behind_landing")
    return (
        reduce(DataFrame.unionByName, latest_mart_dates)
        .withColumn("days_behind_events", datediff(latest_event_date, "newest_date"))
        .withColumn("days_behind_landing", datediff(latest_batch_date, "newest_date"))
        .withColumn("stale", landing_lag.isNull() | (landing_lag > max_lag_days))
    )


def detect_volume_anomalies(events: DataFrame, factor: float = 2.0) -> DataFrame:
    """Compare each calendar date's event count with the median of the previous seven days.

    A day is 'low' or 'high' if it deviates by more than ``factor``. Days without events count as
    0, so outages are detected. The unpartitioned windows run over only one row per date.
    """
    day = col("event_date")
    count = col("events")
    baseline = col("baseline")
    by_date = events.filter(all_not_null("event_at")).groupBy(
        to_utc_date("event_at").alias("event_date")
    )
    daily_counts = fill_missing_dates(
        by_date.agg(F.count("*").alias("events")), "event_date"
    )
    baseline_window = Window.orderBy(day).rowsBetween(-_BASELINE_DAYS, -1)
    has_full_window = F.count("*").over(baseline_window) == _BASELINE_DAYS
    median = get(
        sort_array(collect_list(count).over(baseline_window)), _BASELINE_DAYS // 2
    )
    status = (
        when(zeroifnull(baseline) == 0, "unknown")
        .when(count * factor < baseline, "low")
        .when(count > baseline * factor, "high")
        .otherwise("normal")
    )
    with_baseline = daily_counts.withColumn(
        "baseline", when(has_full_window, median.cast("double"))
    )
    return with_baseline.withColumn("volume_status", status)
