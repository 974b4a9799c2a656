"""A warehouse directory with one table per subdirectory, each made of immutable Parquet *parts*.

Jobs never modify a file in place. They stage new parts and then commit a manifest that lists the
table's current parts, so changes are atomic and a failed job leaves the table unchanged. Parts
dropped from a manifest are deleted only by the run that wrote them; those from earlier runs are
listed by :meth:`Warehouse.superseded` for their owner to delete.
"""

import dataclasses
import io
import threading
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import suppress
from datetime import date
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.session import get_partition_count
from tillhouse.sources.files import FileSystem, escape_glob
from tillhouse.sources.manifest import PART_COLUMN, Manifest, Part, to_date_keys
from tillhouse.sources.parts import LOAD_COLUMN, TableFolder
from tillhouse.sources.tables import Table, ddl_to_arrow_schema, create_literal_df

MIN_BUCKET_BYTES_SETTING = "spark.tillhouse.minBucketBytes"
TARGET_FILE_BYTES = 128 * 2**20

_MIN_BUCKET_BYTES = 8 * 2**20
_BYTES_PER_ROW = 48
_PARTS_PER_TIER = 16

_publish_lock = threading.RLock()


class ConcurrentLoad(RuntimeError):
    """Another job modified a table while a write that depends on its contents was in progress."""


class LoadId(NamedTuple):
    """Idempotency key for an append. Each writer has at most one load in progress at a time."""

    writer: str
    token: str


class Warehouse:
    """Read and write the tables under ``root``.

    A table can start with ``inherited`` parts from another location. They are read in place and
    never modified, which makes a trial run on top of production data cheap and safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inherited: Mapping[Table, Sequence[Part]] | None = None,
    ):
        self.spark = spark
        self.files = FileSystem(spark, str(root))
        self.root = self.files.qualify(str(root))
        self.inherited = inherited or {}
        self._manifests = f"{self.root}/_manifests"
        self._dropped: dict[Table, Sequence[Part]] = {}

    def folder(self, table: Table) -> TableFolder:
        return TableFolder(self.spark, self.files, table, f"{self.root}/{table.name}")

    def manifest(self, table: Table) -> Manifest:
        """Return the latest manifest. Pass it to the read methods for a consistent snapshot."""
        if manifest_files := self.files.entries(f"{self._manifests}/{table.name}"):
            return Manifest.from_bytes(self.files.read(manifest_files[-1].path))
        return Manifest(parts=self.inherited.get(table, ()))

    def exists(self, table: Table) -> bool:
        return table in self.inherited or self.manifest(table).version > 0

    def require(self, *tables: Table) -> None:
        """Raise if any of ``tables`` is missing. Use when an empty result would be misleading."""
        for table in tables:
            if not self.exists(table):
                raise FileNotFoundError(f"{self.root} has no table {table.name} yet")

    def create(self, *tables: Table) -> None:
        """Create any missing ``tables`` as empty tables with a schema file."""
        for table in tables:
            schema_file = f"{self.folder(table).path}/_common_metadata"
            with _publish_lock:
                if not self.files.exists(schema_file):
                    footer = io.BytesIO()
                    pq.write_metadata(
                        ddl_to_arrow_schema(f"{table.ddl}, {PART_COLUMN} string"),
                        footer,
                    )
                    self._publish(table, lambda _: {})
                    self.files.write(schema_file, footer.getvalue())

    def read(self, table: Table, manifest: Manifest | None = None) -> DataFrame:
        """Read the table. A missing table yields an empty DataFrame."""
        return self.folder(table).read((manifest or self.manifest(table)).parts)

    def read_on(
        self,
        table: Table,
        dates: Collection[date | None],
        manifest: Manifest | None = None,
    ) -> DataFrame:
        """Read the rows for ``dates``, pruning parts that contain none of them."""
        return self.folder(table).read_on(
            (manifest or self.manifest(table)).parts, dates
        )

    def read_loads(
        self, table: Table, first: int, last: int, manifest: Manifest | None = None
    ) -> DataFrame:
        """Read loads ``first`` through ``last``, inclusive. Inherited rows belong to load 0."""
        all_parts = (manifest or self.manifest(table)).parts
        parts = [
            part
            for part in all_parts
            if part.last_load >= first and part.first_load <= last
        ]
        if all(first <= part.first_load and part.last_load <= last for part in parts):
            return self.folder(table).read(parts)
        df = self.folder(table).read_with_loads(parts)
        return df.filter(col(LOAD_COLUMN).between(first, last)).drop(LOAD_COLUMN)

    def read_bucketed(self, table: Table) -> tuple[DataFrame | None, DataFrame | None]:
        """Return the bucketed and unbucketed rows, each ``None`` if there are no such parts.

        They are returned separately because bucketing lets Spark join or group the table's full
        history by its key without a shuffle.
        """
        folder = self.folder(table)
        parts = self.manifest(table).parts
        bucketed = [part for part in parts if part.buckets]
        unbucketed = [part for part in parts if not part.buckets]
        return (
            folder.read_bucketed(bucketed) if bucketed else None,
            folder.read(unbucketed) if unbucketed else None,
        )

    def as_sql(self, table: Table, columns: Sequence[str]) -> str:
        """Build SQL for an append-only table that resolves its current parts at query time."""
        self.create(table)
        latest = "max_by(value, _metadata.file_name)"
        schema = "parts array<struct<location string>>"
        manifest_dir = _quote_path(f"{self._manifests}/{table.name}")
        locations_sql = f"(SELECT from_json({latest}, '{schema}').parts.location FROM text.{manifest_dir})"
        location_exprs = {
            self.folder(table).path: f"concat('{PART_COLUMN}=', {PART_COLUMN})"
        }
        for part in self.inherited.get(table, ()):
            location_exprs[part.location] = f"string(X'{part.location.encode().hex()}')"
        return " UNION ALL ".join(
            f"SELECT {', '.join(columns)} FROM parquet.{_quote_path(path)} "
            f"WHERE array_contains({locations_sql}, {location_expr})"
            for path, location_expr in location_exprs.items()
        )

    def superseded(self) -> list[str]:
        """List the paths of unreferenced parts and old manifests.

        They are safe to delete when no job is running and the streams have caught up.
        """
        paths = []
        for name, manifest_dir in self.files.entries(self._manifests):
            active_locations = {
                part.location for part in self.manifest(Table(name, {})).parts
            }
            entries = self.files.entries(f"{self.root}/{name}")
            part_dirs = [
                entry for entry in entries if entry.name.startswith(f"{PART_COLUMN}=")
            ]
            paths += [
                entry.path for entry in part_dirs if entry.name not in active_locations
            ]
            paths += [entry.path for entry in self.files.entries(manifest_dir)[:-1]]
        return paths

    def load_number(self, table: Table, load_id: LoadId) -> int | None:
        """Return the load number if ``load_id`` is its writer's latest commit, else ``None``."""
        token, load_number = self.manifest(table).writers.get(
            load_id.writer, (None, None)
        )
        return load_number if token == load_id.token else None

    def append(
        self,
        table: Table,
        df: DataFrame,
        load_id: LoadId | None = None,
        based_on: int | None = None,
        expected_rows: int = 0,
    ) -> DataFrame:
        """Append ``df`` as one load, unless ``load_id`` is already committed, and return its rows.

        If ``based_on`` is given, the write fails unless the table is still at that version.
        A load is bucketed if ``expected_rows`` is enough to fill the buckets. Smaller loads are
        written as a few files and compacted later, so file count scales with rows, not loads.
        """
        if load_id and (load_number := self.load_number(table, load_id)):
            return self.read_loads(table, load_number, load_number)
        self.create(table)
        folder, df = self.folder(table), table.conform(df)
        if table.is_followed:
            part = folder.write_load_once(df.hint("rebalance"), "-".join(load_id))
        elif buckets := self._buckets_for(table, expected_rows * _BYTES_PER_ROW):
            part = folder.write(df, "load", buckets)
        else:
            part = folder.write(df.hint("rebalance"), "load")

        def add_part(manifest: Manifest) -> dict:
            if based_on is not None and based_on != manifest.version:
                raise ConcurrentLoad(
                    f"{table.name} changed during the load; run it again"
                )
            load_number = manifest.version + 1
            new_part = dataclasses.replace(
                part, first_load=load_number, last_load=load_number
            )
            writer_entry = (
                {load_id.writer: (load_id.token, load_number)} if load_id else {}
            )
            parts = manifest.parts if part.dates == [] else [*manifest.parts, new_part]
            return {"parts": parts, "writers": {**manifest.writers, **writer_entry}}

        manifest = self._publish(table, add_part, part)
        self._merge_tiers(
            table, [p for p in manifest.parts if p.location != part.location]
        )
        return self.read_loads(table, manifest.version, manifest.version, manifest)

    def record(self, table: Table, rows: Iterable[Sequence]) -> DataFrame:
        """Append a few literal rows to a log table as a new load and return them as stored."""
        return self.append(
            table, create_literal_df(self.spark, rows, table.ddl).coalesce(1)
        )

    def stage(self, table: Table, df: DataFrame, expected_rows: int = 0) -> Part:
        """Write ``df`` as an uncommitted part for :meth:`replace` to commit later."""
        buckets = self._buckets_for(table, expected_rows * _BYTES_PER_ROW)
        return self.folder(table).write(table.conform(df), "whole", buckets)

    def replace(
        self, table: Table, data: DataFrame | Part, note: Mapping | None = None
    ) -> None:
        """Overwrite the entire table and its ``note`` metadata."""
        part = data if isinstance(data, Part) else self.stage(table, data)

        def overwrite_parts(manifest: Manifest) -> dict:
            return {
                "parts": [part],
                "note": note or {},
                "rewritten": manifest.version + 1,
            }

        self._publish(table, overwrite_parts, part)

    def replace_dates(
        self, table: Table, df: DataFrame, dates: Collection[date | None], note: Mapping
    ) -> None:
        """Overwrite a mart's rows for ``dates`` with ``df`` without rewriting other dates."""
        part = self.folder(table).write(table.conform(df), "dates")

        def overwrite_dates(manifest: Manifest) -> dict:
            existing_parts = [
                dataclasses.replace(
                    p, outdated=sorted({*p.outdated, *to_date_keys(dates)})
                )
                for p in manifest.parts
            ]
            return {
                "parts": [*existing_parts, part],
                "note": note,
                "rewritten": manifest.version + 1,
            }

        self._merge_tiers(table, self._publish(table, overwrite_dates, part).parts)

    def annotate(self, table: Table, note: Mapping) -> None:
        """Set the table's ``note`` metadata without changing its data."""
        self._publish(table, lambda _: {"note": note})

    def delete(
        self,
        table: Table,
        condition: Column,
        adding: DataFrame | None = None,
        touched: Sequence[Part] | None = None,
    ) -> None:
        """Atomically delete the rows matching ``condition`` and insert the rows in ``adding``.

        Only parts with matching rows are rewritten. If there are none, the whole call is a no-op.
        Pass the affected parts as ``touched``, if already known, to skip scanning for them.
        """
        folder = self.folder(table)
        if touched is None:
            parts = self.manifest(table).parts
            touched = folder.parts_with(parts, folder.locate(parts, condition))
        if touched:
            df = folder.read_with_loads(touched).filter(~condition.eqNullSafe(True))
            if adding is not None:
                latest_load = lit(max(part.last_load for part in touched)).cast("long")
                df = df.union(
                    table.conform(adding).withColumn(LOAD_COLUMN, latest_load)
                )
            self._merge(
                table, touched, self._buckets_filled(table, touched), changed_rows=df
            )

    def compact(self, table: Table, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Merge parts whose files average under half of ``target_bytes``, if fewer files result.

        Bucketed and unbucketed parts are compacted separately to avoid a shuffle. They are
        combined only if either group is too small to fill the buckets.
        """
        while self._compact_once(table, target_bytes):
            pass
        self._release(table, [])

    def _compact_once(self, table: Table, target_bytes: int) -> bool:
        """Run at most one merge that reduces the file count, and return whether one ran."""
        small_parts = [
            p for p in self.manifest(table).parts if 2 * p.size < p.files * target_bytes
        ]
        groups = [
            [p for p in small_parts if p.buckets],
            [p for p in small_parts if not p.buckets],
        ]
        compact_separately = all(self._buckets_filled(table, group) for group in groups)
        for source_parts in groups if compact_separately else [small_parts]:
            buckets = self._buckets_filled(
                table, [part for part in source_parts if part.buckets]
            )
            num_files = buckets or _target_file_count(source_parts, target_bytes)
            is_compacted = len(source_parts) == 1 and source_parts[0].tier > 0
            if (
                num_files < sum(part.files for part in source_parts)
                and not is_compacted
            ):
                self._merge(table, source_parts, buckets, target_bytes)
                return True
        return False

    def _merge_tiers(self, table: Table, parts: Sequence[Part]) -> None:
        """Bucket the unbucketed parts once they fill the buckets; otherwise compact a full tier.

        A large history that predates the first load is not bucketed, whether inherited or compacted.
        """
        unbucketed = [
            part for part in parts if not part.buckets and not part.is_inherited
        ]
        parts_by_tier = defaultdict(list)
        for part in unbucketed:
            if 2 * part.size < part.files * TARGET_FILE_BYTES:
                parts_by_tier[part.tier].append(part)
        to_merge = next(
            (tier for tier in parts_by_tier.values() if len(tier) >= _PARTS_PER_TIER),
            [],
        )
        bucketable = [
            p
            for p in unbucketed
            if p.first_load > 0 or not self._buckets_filled(table, [p])
        ]
        if buckets := self._buckets_filled(table, bucketable):
            to_merge = bucketable
        if to_merge:
            # A concurrent writer may have already merged these parts.
            with suppress(ConcurrentLoad):
                self._merge(table, to_merge, buckets)

    def _merge(
        self,
        table: Table,
        source_parts: Sequence[Part],
        buckets: int | None,
        target_bytes: int = TARGET_FILE_BYTES,
        changed_rows: DataFrame | None = None,
    ) -> None:
        """Replace ``source_parts`` with one part holding their rows, or ``changed_rows`` if given."""
        folder = self.folder(table)
        num_files = _target_file_count(source_parts, target_bytes)
        if changed_rows is not None:
            df = changed_rows if buckets else changed_rows.repartition(num_files)
            staged_part = folder.write(df, "merged", buckets)
        elif buckets:
            staged_part = folder.merge_into_buckets(source_parts, buckets)
        else:
            staged_part = folder.merge_into_files(source_parts, num_files)
        merged_part = dataclasses.replace(
            staged_part,
            first_load=min(part.first_load for part in source_parts),
            last_load=max(part.last_load for part in source_parts),
            tier=max(part.tier for part in source_parts) + 1,
        )
        source_locations = {part.location for part in source_parts}

        def replace_parts(manifest: Manifest) -> dict:
            retained_parts = [
                part for part in manifest.parts if part.location not in source_locations
            ]
            if len(retained_parts) + len(source_locations) != len(manifest.parts):
                raise ConcurrentLoad(
                    f"{table.name} changed while it was rewritten; run it again"
                )
            rewrite_version = (
                manifest.rewritten if changed_rows is None else manifest.version + 1
            )
            return {
                "parts": [*retained_parts, merged_part],
                "rewritten": rewrite_version,
            }

        self._publish(table, replace_parts, merged_part)

    def _publish(
        self,
        table: Table,
        get_updates: Callable[[Manifest], dict],
        staged_part: Part | None = None,
    ) -> Manifest:
        """Commit the next manifest version, applying the fields returned by ``get_updates``."""
        with _publish_lock:
            current = self.manifest(table)
            updated = dataclasses.replace(
                current, version=current.version + 1, **get_updates(current)
            )
            path = f"{self._manifests}/{table.name}/{updated.version:012d}.json"
            try:
                self.files.write(path, updated.to_bytes())
            except FileExistsError:
                return self._publish(table, get_updates, staged_part)
            active_locations = {part.location for part in updated.parts}
            if dropped := [
                p
                for p in [*current.parts, staged_part]
                if p and p.location not in active_locations
            ]:
                self._release(table, dropped)
            return updated

    def _release(self, table: Table, dropped: Sequence[Part]) -> None:
        """Discard previously dropped parts. Defer ``dropped``, which may still have readers."""
        for part in self._dropped.get(table, []):
            if not part.is_inherited:
                self.files.discard(self.folder(table).path_of(part))
        self._dropped[table] = dropped

    def _buckets_for(self, table: Table, size: int) -> int | None:
        """Return the table's bucket count if ``size`` bytes meet the minimum size per bucket.

        The count is fixed by the session that writes the table's first bucketed part.
        """
        if not table.bucket_by:
            return None
        buckets = self.manifest(table).buckets or get_partition_count(self.spark)
        min_bucket_bytes = int(
            self.spark.conf.get(MIN_BUCKET_BYTES_SETTING, str(_MIN_BUCKET_BYTES))
        )
        return buckets if size >= buckets * min_bucket_bytes else None

    def _buckets_filled(self, table: Table, parts: Sequence[Part]) -> int | None:
        """Return the table's bucket count if ``parts`` together meet the minimum size per bucket."""
        return (
            self._buckets_for(table, sum(part.size for part in parts))
            if parts
            else None
        )


def _target_file_count(parts: Sequence[Part], target_bytes: int) -> int:
    return sum(part.size for part in parts) // target_bytes + 1


def _quote_path(path: str) -> str:
    return f"`{escape_glob(path).replace('`', '``')}`"
