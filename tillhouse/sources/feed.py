"""The live feed: a directory where chunks of typed events arrive as Parquet.

Chunks are published atomically and in arrival order. Delivery is at-least-once.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, percentile_approx

from tillhouse.functions.times import time_literal
from tillhouse.sources.files import FileSystem
from tillhouse.sources.tables import EVENT_FEED

ARRIVAL_ORDER = ("received_at", "feed_id")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read feed events from a Parquet file or directory."""
    return spark.read.schema(EVENT_FEED.ddl).parquet(path, recursiveFileLookup=True)


def read_feed_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read feed events from ``feed_dir`` as a streaming DataFrame."""
    reader = spark.readStream.schema(EVENT_FEED.ddl).option("maxFileAge", "36500d")
    return reader.parquet(feed_dir, recursiveFileLookup=True)


def replay_feed(
    recorded_df: DataFrame, feed_dir: str, num_chunks: int
) -> Iterator[str]:
    """Replay a recorded feed in roughly equal chunks, yielding ``feed_dir`` after each one."""
    quantiles = [n / num_chunks for n in range(1, num_chunks + 1)]
    bounds = (
        recorded_df.agg(percentile_approx("received_at", quantiles)).first()[0] or []
    )
    past_bounds = [
        (col("received_at") > time_literal(ts)).cast("int") for ts in bounds[:-1]
    ]
    chunk_id = format_string("%06d", sum(past_bounds, lit(0)))
    fs = FileSystem(recorded_df.sparkSession, feed_dir)
    with fs.workspace(feed_dir) as temp_dir:
        staging_dir = f"{temp_dir}/waiting"
        recorded_df.withColumn("portion", chunk_id).write.parquet(
            staging_dir, partitionBy="portion"
        )
        for entry in fs.entries(staging_dir):
            fs.move(entry.path, f"{feed_dir}/{entry.name}")
            yield feed_dir
