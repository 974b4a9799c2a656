"""Read, write and compact the Parquet directories (parts) that make up a table."""

import dataclasses
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, least, lit, map_from_arrays

from tillhouse.functions.times import is_in_date_ranges, to_utc_date, is_in_dates
from tillhouse.session import default_settings
from tillhouse.sources.files import FileSystem, escape_glob
from tillhouse.sources.manifest import PART_COLUMN, Part
from tillhouse.sources.tables import Table

# Only compacted parts store this column, which identifies the load each row came from.
LOAD_COLUMN = "stored_load"

# Parquet row group skipping works on date but not timestamp_ntz, so dated files also store a date.
_DATE_COLUMN = "stored_date"
_FOLDER_NAME = "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
_AUTO_BUCKETED_SCAN = "spark.sql.sources.bucketing.autoBucketedScan.enabled"


def part_from_path(files: FileSystem, path: str) -> Part:
    """Describe an existing Parquet file or directory as a part that a table can inherit."""
    return Part(path, size=files.size(path), files=len(files.entries(path)))


def part_name() -> Column:
    """Return the name of the directory that each row was read from."""
    return expr(_FOLDER_NAME).alias(PART_COLUMN)


class TableFolder:
    """Reads and writes the parts of ``table`` under ``path``. Does not track which are current."""

    def __init__(self, spark: SparkSession, files: FileSystem, table: Table, path: str):
        self._spark = spark
        self._files = files
        self._table = table
        self.path = path

    def path_of(self, part: Part) -> str:
        return part.location if part.is_inherited else f"{self.path}/{part.location}"

    def loads_pattern(self) -> str:
        """Return a glob matching the parts written by loads, excluding compacted parts."""
        return f"{escape_glob(self.path)}/{PART_COLUMN}=load-*"

    def write(
        self,
        df: DataFrame,
        kind: str,
        buckets: int | None = None,
        max_files: int | None = None,
    ) -> Part:
        """Write ``df`` as a new part, deleting any partial output on failure."""
        part_dir = self._files.new_folder(self.path, f"{PART_COLUMN}={kind}")
        try:
            self._write_files(df, part_dir, buckets, max_files)
        except BaseException:
            self._files.discard(part_dir)
            raise
        return self._describe(part_dir, buckets)

    def merge_into_files(self, parts: Sequence[Part], num_files: int) -> Part:
        """Compact ``parts`` into one part with ``num_files`` files of similar size.

        Avoids a shuffle when a single scan yields enough splits. Spark balances splits by size
        within one scan, but not across a union of scans.
        """
        if any(part.outdated for part in parts):
            return self.write(
                self.read_with_loads(parts).repartition(num_files), "merged"
            )
        df = _with_load_number(self._scan(parts, f"{LOAD_COLUMN} bigint"), parts)
        if df.rdd.getNumPartitions() < num_files:
            return self.write(df.repartition(num_files), "merged")
        return self.write(df, "merged", max_files=num_files)

    def merge_into_buckets(self, parts: Sequence[Part], buckets: int) -> Part:
        """Compact ``parts`` into one part with a file per bucket, shuffling only unbucketed rows."""
        bucketed = [part for part in parts if part.buckets == buckets]
        unbucketed = [part for part in parts if part.buckets != buckets]
        if not bucketed:
            return self.write(self.read_with_loads(unbucketed), "merged", buckets)
        # By default Spark only uses a bucketed scan below a join or an aggregation.
        with default_settings(self._spark, {_AUTO_BUCKETED_SCAN: "false"}):
            if self._spark.conf.get(_AUTO_BUCKETED_SCAN) != "false":
                return self.write(self.read_with_loads(parts), "merged", buckets)
            df = _with_load_number(
                self.read_bucketed(bucketed, f"{LOAD_COLUMN} bigint"), bucketed
            )
            if unbucketed:
                shuffled_df = self.read_with_loads(unbucketed).repartition(
                    buckets, self._table.bucket_by
                )
                # Union order matters: if reversed, Spark misses that both sides are co-partitioned.
                df = shuffled_df.union(df)
            return self.write(df, "merged", buckets)

    def write_load_once(self, df: DataFrame, load_name: str) -> Part:
        """Write a load atomically and idempotently, since streams see new directories at once."""
        part_dir = f"{self.path}/{PART_COLUMN}=load-{load_name}"
        with self._files.workspace(self.path) as staging_dir:
            self._write_files(df, f"{staging_dir}/load", None)
            with suppress(FileExistsError):
                self._files.move(f"{staging_dir}/load", part_dir)
        return self._describe(part_dir, None)

    def read(self, parts: Sequence[Part], *extra_columns: str) -> DataFrame:
        """Read ``parts``, excluding outdated rows. ``extra_columns`` are DDL column definitions."""
        parts_by_outdated = defaultdict(list)
        for part in parts:
            parts_by_outdated[tuple(part.outdated)].append(part)
        scans = [self._scan(parts_by_outdated.pop((), []), *extra_columns)]
        for outdated_dates, group in parts_by_outdated.items():
            is_outdated = _date_key(self._table.date_column).isin(*outdated_dates)
            scans.append(self._scan(group, *extra_columns).filter(~is_outdated))
        return reduce(DataFrame.union, scans)

    def read_on(
        self, parts: Sequence[Part], dates: Collection[date | None]
    ) -> DataFrame:
        """Read the rows for ``dates``, pruning parts and row groups that cannot match."""
        dated = [part for part in parts if part.dates and part.may_hold(dates)]
        pruned_df = self.read(dated, f"{_DATE_COLUMN} date").filter(
            is_in_date_ranges(_DATE_COLUMN, dates)
        )
        df = pruned_df.drop(_DATE_COLUMN)
        if undated := [part for part in parts if part.dates is None]:
            df = df.union(self.read(undated))
        return df.filter(is_in_dates(f"date({self._table.dated_by})", dates))

    def read_with_loads(self, parts: Sequence[Part]) -> DataFrame:
        """Read ``parts`` with a column holding each row's load number."""

        def read_part(part: Part) -> DataFrame:
            if part.first_load < part.last_load:
                return self.read([part], f"{LOAD_COLUMN} bigint")
            return self.read([part]).withColumn(
                LOAD_COLUMN, lit(part.first_load).cast("long")
            )

        return reduce(DataFrame.union, map(read_part, parts))

    def read_bucketed(self, parts: Sequence[Part], *extra_columns: str) -> DataFrame:
        """Read bucketed ``parts`` through a catalog table so that Spark can use the bucketing."""
        with self._table_name() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({', '.join([self._table.ddl, *extra_columns])}) USING parquet "
                "OPTIONS (recursiveFileLookup 'true') "
                f"CLUSTERED BY ({self._table.bucket_by}) INTO {parts[0].buckets} BUCKETS "
                "LOCATION {path}",
                path=self.path,
            )
            is_in_parts = expr(_FOLDER_NAME).isin([part.location for part in parts])
            return self._spark.table(table_name).filter(is_in_parts)

    def locate(
        self, parts: Sequence[Part], condition: Column, *columns: str
    ) -> DataFrame:
        """Return ``columns`` and the part directory name for each row matching ``condition``."""
        matched_df = self._scan(parts).filter(condition)
        return matched_df.selectExpr(*columns, f"{_FOLDER_NAME} AS {PART_COLUMN}")

    def parts_with(self, parts: Sequence[Part], matched_df: DataFrame) -> list[Part]:
        """Return the parts containing rows of ``matched_df``. Inherited parts match as a group."""
        names = {
            name for (name,) in matched_df.select(PART_COLUMN).distinct().collect()
        }
        external_names = names - {part.location for part in parts}
        return [
            p
            for p in parts
            if p.location in names or (p.is_inherited and external_names)
        ]

    def _scan(self, parts: Sequence[Part], *extra_columns: str) -> DataFrame:
        reader = self._spark.read.schema(", ".join([self._table.ddl, *extra_columns]))
        return reader.parquet(*[escape_glob(self.path_of(part)) for part in parts])

    def _write_files(
        self,
        df: DataFrame,
        part_dir: str,
        buckets: int | None,
        max_files: int | None = None,
    ) -> None:
        table = self._table
        if table.dated_by:
            df = df.withColumn(_DATE_COLUMN, to_utc_date(table.dated_by))
        if buckets:
            writer = df.repartition(buckets, table.bucket_by).write.format("parquet")
            writer = writer.bucketBy(buckets, table.bucket_by).sortBy(*table.sort_by)
            with self._table_name() as table_name:
                writer.saveAsTable(table_name, path=part_dir)
        else:
            sorted_df = df.sortWithinPartitions(*table.sort_by) if table.sort_by else df
            # Sorted runs still allow page skipping, and sorting whole files would spill.
            coalesced_df = sorted_df.coalesce(max_files) if max_files else sorted_df
            coalesced_df.write.parquet(part_dir, mode="append")

    def _describe(self, part_dir: str, buckets: int | None) -> Part:
        name = part_dir.rpartition("/")[2]
        part = dataclasses.replace(
            part_from_path(self._files, part_dir), location=name, buckets=buckets
        )
        if not self._table.dated_by:
            return part
        dates_df = (
            self._scan([part], f"{_DATE_COLUMN} date")
            .select(_date_key(_DATE_COLUMN))
            .distinct()
        )
        return dataclasses.replace(
            part, dates=sorted(key for (key,) in dates_df.collect())
        )

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary external table name. Spark only supports bucketing via the catalog."""
        table_name = f"tillhouse_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _with_load_number(scan_df: DataFrame, parts: Sequence[Part]) -> DataFrame:
    """Set each row's load number in ``scan_df``, which must be a single scan of all ``parts``."""
    locations = [p.location for p in parts]
    last_loads = [p.last_load for p in parts]
    location = expr(f"url_decode(replace({_FOLDER_NAME}, '+', '%2B'))")
    last_load = map_from_arrays(lit(locations), lit(last_loads))[location]
    # Single-load parts store no load number. Inherited rows are load 0 regardless of stored value.
    return scan_df.withColumn(
        LOAD_COLUMN, least(LOAD_COLUMN, coalesce(last_load, lit(0)))
    )


def _date_key(column: str) -> Column:
    return expr(f"coalesce(string({column}), '')")
