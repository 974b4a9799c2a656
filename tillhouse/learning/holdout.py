"""Time-based train/test split that keeps evaluation data from leaking into training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub

from tillhouse.functions.times import to_utc_date

HOLDOUT_DAYS = 14


def with_holdout_flag(events: DataFrame, holdout_days: int) -> DataFrame:
    """Add ``held_out``, which is true for events in the last ``holdout_days`` dates of the data."""
    max_date = events.agg(F.max("event_at").cast("date")).scalar()
    return events.withColumn(
        "held_out", to_utc_date("event_at") > date_sub(max_date, holdout_days)
    )
