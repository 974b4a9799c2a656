"""The landing zone: an append-only directory of JSON Lines batches, ``events_<batch_id>.jsonl``.

This library writes each batch as a directory of that name, with part files in line order, so no
batch has to go through a single task. Single-file batches from other producers are read the same
way. Sorting batch IDs lexicographically puts them in chronological order.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    left,
    length,
    lit,
    split_part,
    substring_index,
    when,
)

from tillhouse.sources.files import FileSystem, escape_glob, is_hidden
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import create_literal_df

_PREFIX, _SUFFIX = "events_", ".jsonl"
BATCH_FILE_FORMAT = f"{_PREFIX}%s{_SUFFIX}"


@dataclass(frozen=True)
class Batch:
    """A file or directory of part files to ingest, with an optional producer-assigned ID."""

    path: str
    given_id: str | None = None

    @property
    def file_name(self) -> str:
        return self.path.rstrip("/").rsplit("/", 1)[-1]

    @property
    def has_landing_name(self) -> bool:
        return self.file_name.startswith(_PREFIX) and self.file_name.endswith(_SUFFIX)

    @property
    def batch_id(self) -> str:
        """``given_id`` if set, else the ID in a landing file name, else the file stem."""
        if self.given_id is not None:
            return self.given_id
        stem = PurePosixPath(self.file_name).stem
        return stem.removeprefix(_PREFIX) if self.has_landing_name else stem


def is_batch_name(column: str) -> Column:
    """Check whether the file name in ``column`` follows the batch naming convention."""
    return expr(
        f"startswith({column}, '{_PREFIX}') AND endswith({column}, '{_SUFFIX}')"
    )


def parse_batch_id(column: str) -> Column:
    """Extract the batch ID from a file name, or return null if it is not a batch file name."""
    id_expr = f"substr({column}, {len(_PREFIX) + 1}, length({column}) - {len(_PREFIX + _SUFFIX)})"
    return when(is_batch_name(column), expr(id_expr))


def base_name(path: Column) -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)


def validate_source(spark: SparkSession, batch: Batch) -> None:
    """Raise unless ``batch`` is a file or a directory containing only part files."""
    fs = FileSystem(spark, batch.path)
    if not fs.exists(batch.path):
        raise FileNotFoundError(f"{batch.path} does not exist")
    if fs.is_folder(batch.path):
        if not all(entry.name.startswith("part-") for entry in fs.entries(batch.path)):
            raise ValueError(
                f"{batch.path} is a folder, but not one of a batch's parts"
            )


def list_batches(
    spark: SparkSession, landing_dir: str, since: str | None = None
) -> list[Batch]:
    """List the batches in ``landing_dir`` whose ID is at least ``since``, oldest first."""
    candidates = [
        Batch(entry.path)
        for entry in FileSystem(spark, landing_dir).entries(landing_dir)
    ]
    batches = [
        b for b in candidates if b.has_landing_name and b.batch_id >= (since or "")
    ]
    return sorted(batches, key=lambda batch: batch.batch_id)


def read_lines(spark: SparkSession, batches: Sequence[Batch]) -> DataFrame:
    """Read ``batches`` as rows of batch_id and line_text, with source and position as sort keys.

    ``source`` is the index of the line's batch in ``batches``.
    """
    paths = _resolve_readable_paths(spark, batches)
    batch_rows = [
        (path, i, batch.batch_id) for i, (path, batch) in enumerate(zip(paths, batches))
    ]
    batches_df = create_literal_df(
        spark, batch_rows, "path string, source int, batch_id string"
    )
    text_df = spark.read.text(sorted(set(map(escape_glob, paths))), lineSep="\n")
    file = col("file")
    parent_dir = left(file, length(file) - length(base_name(file)) - 1)
    lines_df = with_position(
        _with_origin(text_df, when(file.isin(paths), file).otherwise(parent_dir))
    )
    # Safe to broadcast: the lookup table is no larger than the caller's in-memory batch list.
    return lines_df.join(broadcast(batches_df), col("origin") == col("path")).drop(
        "origin", "path"
    )


def read_lines_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the lines of batches as they land, with the batch's file name in ``origin``.

    Pass each micro-batch to :func:`with_position`.
    """
    landing_dir = FileSystem(spark, landing_dir).qualify(landing_dir).rstrip("/")
    # The default maxFileAge would skip backfilled files with old modification times.
    reader = spark.readStream.option("maxFileAge", "36500d")
    text_df = reader.text(
        f"{escape_glob(landing_dir)}/{_PREFIX}*{_SUFFIX}", lineSep="\n"
    )
    batch_name = split_part("file", lit("/"), lit(landing_dir.count("/") + 2))
    return _with_origin(text_df, batch_name)


def with_position(lines_df: DataFrame) -> DataFrame:
    """Add a ``position`` sort key for line order within a batch. Apply directly after the scan.

    A single task reads each file split sequentially, so the monotonically increasing ID orders a
    split's lines deterministically, regardless of task assignment or retries.
    """
    position = "struct(length(part) AS width, part, split_start, monotonically_increasing_id())"
    return lines_df.selectExpr("origin", f"{position} AS position", "line_text")


def publish_files(
    df: DataFrame,
    order_by: Sequence[str],
    landing_dir: str,
    line_col: Column | str = "line_text",
) -> list[str]:
    """Write ``line_col`` in ``order_by`` order to one directory per ``file_name``; return the names.

    Rows are range-partitioned so that many tasks can write a large batch. Each batch is staged in
    a hidden directory and published with a single rename, which never overwrites an existing batch.
    """
    fs = FileSystem(df.sparkSession, landing_dir)
    names = []
    with fs.workspace(landing_dir) as staging_dir:
        (
            df.repartitionByRange("file_name", *order_by)
            .sortWithinPartitions("file_name", *order_by)
            .select("file_name", line_col)
            .write.partitionBy("file_name")
            .text(f"{staging_dir}/files", lineSep="\n")
        )
        for partition in fs.entries(f"{staging_dir}/files"):
            name = unquote(partition.name.removeprefix("file_name="))
            fs.move(partition.path, safe_join_path(landing_dir, name))
            names.append(name)
    return names


def safe_join_path(directory: str, name: str) -> str:
    """Join ``directory`` and a plain file name, rejecting other names to prevent path traversal."""
    if "/" in name or name in ("", ".", ".."):
        raise ValueError(f"not a file name: {name!r}")
    return f"{directory}/{name}"


def _resolve_readable_paths(spark: SparkSession, batches: Sequence[Batch]) -> list[str]:
    """Return each batch's qualified path, copying hidden files that Spark would otherwise skip."""
    qualified_dirs, paths = {}, []
    for batch in batches:
        parent = batch.path.rstrip("/").removesuffix(batch.file_name) or "."
        if parent not in qualified_dirs:
            qualified_dirs[parent] = (
                FileSystem(spark, parent).qualify(parent).rstrip("/")
            )
        path = f"{qualified_dirs[parent]}/{batch.file_name}"
        if is_hidden(batch.file_name):
            original = path
            path = (
                f"{create_scratch_folder(spark, 'source')}/copy{batch.file_name}.jsonl"
            )
            FileSystem(spark, original).copy(original, path)
            path = FileSystem(spark, path).qualify(path)
        paths.append(path)
    return paths


def _with_origin(text_df: DataFrame, origin: Column) -> DataFrame:
    """Add file metadata and ``origin``, which may reference the decoded path in ``file``.

    The ``explode`` generator ensures that the path is URL-decoded only once per row.
    """
    with_metadata_df = text_df.selectExpr(
        "explode(array(url_decode(replace(_metadata.file_path, '+', '%2B')))) AS file",
        "_metadata.file_name AS part",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )
    return with_metadata_df.withColumn("origin", origin).drop("file")
