"""Operators for DataFrames with one row per date, whose size is bounded by the date range."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lag, least, sequence, when


def fill_missing_dates(
    daily_df: DataFrame, date_column: str, at_least: int = 1
) -> DataFrame:
    """Zero-fill missing dates, covering at least ``at_least`` days up to the latest date."""
    day = col(date_column)
    date_window = Window.orderBy(date_column)
    max_date = F.max(day).over(Window.partitionBy())
    gap_start = coalesce(
        lag(day).over(date_window) + 1, least(day, max_date - (at_least - 1))
    )
    measures = [
        when(col("_day") == day, col(name)).otherwise(0).alias(name)
        for name in daily_df.columns
        if name != date_column
    ]
    return (
        daily_df.withColumn("_from", gap_start)
        .withColumn("_day", explode(sequence("_from", day)))
        .select(col("_day").alias(date_column), *measures)
    )
