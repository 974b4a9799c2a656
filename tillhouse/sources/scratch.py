"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local
from tillhouse.sources.files import FileSystem


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a directory on shared storage that is deleted when the application exits."""
    root = _get_scratch_root(spark)
    return FileSystem(spark, root).lasting_workspace(root, f"tillhouse-{label}")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating the lineage.

    Unlike a checkpoint, the Parquet copy has size statistics and supports column pruning, so Spark
    optimizes downstream queries as well as it would on a stored table.
    """
    return _stored(rows, create_scratch_folder(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Context manager version of :func:`materialize` that deletes the copy on exit."""
    root = _get_scratch_root(rows.sparkSession)
    with FileSystem(rows.sparkSession, root).workspace(root) as temp_dir:
        yield _stored(rows, temp_dir)


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, keeping only the latest checkpoint."""

    def __init__(self, spark: SparkSession, label: str):
        self._root = create_scratch_folder(spark, label)
        self._files = FileSystem(spark, self._root)
        self._latest = None

    def store(self, rows: DataFrame) -> DataFrame:
        previous_dir, self._latest = self._latest, self._files.new_folder(
            self._root, "pass"
        )
        checkpoint_df = _stored(rows, self._latest)
        self._files.discard(previous_dir)
        return checkpoint_df


def _stored(rows: DataFrame, directory: str) -> DataFrame:
    rows.write.parquet(f"{directory}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{directory}/rows")


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"
