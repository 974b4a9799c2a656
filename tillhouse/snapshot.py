"""Access to snapshots: folders that archive a deployment as ``<table>.parquet`` files.

A snapshot holds the warehouse tables, the recorded feed, and the contents of the landing zone and
catalog file, one row per line. Every function in a ``queries`` module takes a snapshot folder.
Snapshots are read-only; jobs write to scratch space layered on top of them.

A warehouse folder can also be used as a snapshot for queries that need only its tables.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.build import PRODUCT_MART, Mart, build_marts
from tillhouse.models.products import load_products
from tillhouse.models.staging import STG_EVENTS
from tillhouse.operators.skew import ensure_parallelism
from tillhouse.sources import landing, tables
from tillhouse.sources.files import FileSystem
from tillhouse.sources.lookup import repeated_keys
from tillhouse.sources.manifest import Part
from tillhouse.sources.parts import part_from_path
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.warehouse import Warehouse


class Snapshot:
    """Reads the snapshot in ``folder`` and restores its archived files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._stored = Warehouse(spark, str(folder))
        self._files, self.folder = self._stored.files, self._stored.root

    def read(self, table: tables.Table) -> DataFrame:
        if archive_path := self._archive_of(table):
            return (
                self.spark.read.schema(table.ddl)
                .parquet(archive_path)
                .selectExpr(*table.columns)
            )
        return self._stored.read(table)

    def mart(self, mart: Mart) -> DataFrame:
        """Read the mart from the warehouse folder, or build it in scratch space if it is missing."""
        mart_exists = self._stored.exists(mart.table)
        return (self._stored if mart_exists else self.warehouse_with(mart)).read(
            mart.table
        )

    def has(self, table: tables.Table) -> bool:
        return self._files.exists(self._archive_path(table)) or self._stored.exists(
            table
        )

    @cached_property
    def events(self) -> DataFrame:
        """The stored events, read through the staging view."""
        return STG_EVENTS.over(self.read(tables.RAW_EVENTS))

    def repeated_event_ids(self) -> DataFrame:
        """Return duplicate event ids. In a warehouse folder, bucketing avoids the shuffle."""
        archive_path = self._archive_of(tables.RAW_EVENTS)
        return repeated_keys(
            self.warehouse() if archive_path else self._stored, tables.RAW_EVENTS
        )

    @cached_property
    def products(self) -> DataFrame:
        return self.read(tables.PRODUCTS)

    @cached_property
    def feed(self) -> DataFrame:
        return self.read(tables.EVENT_FEED)

    @cached_property
    def batch_lines(self) -> DataFrame:
        """The archived batch file lines, with columns batch_id, line_id and line_text."""
        lines = ensure_parallelism(self._of_batches(tables.LANDING_LINES))
        return lines.select("batch_id", "line_id", "line_text")

    def warehouse(self) -> Warehouse:
        """Create a scratch warehouse that inherits the events, quarantine and audit trail."""
        base_tables = (tables.RAW_EVENTS, tables.QUARANTINE, tables.INGEST_RUNS)
        inherited_parts = {table: self._parts(table) for table in base_tables}
        return Warehouse(
            self.spark, create_scratch_folder(self.spark, "warehouse"), inherited_parts
        )

    def warehouse_with(self, *marts: Mart) -> Warehouse:
        """Create a scratch warehouse as in :meth:`warehouse` and build ``marts`` in it."""
        warehouse = self.warehouse()
        if PRODUCT_MART in marts:
            load_products(warehouse, self.products)
        build_marts(warehouse, marts)
        return warehouse

    def empty_warehouse(self) -> Warehouse:
        """Create an empty scratch warehouse."""
        return Warehouse(self.spark, create_scratch_folder(self.spark, "warehouse"))

    def restore_landed_files(self) -> str:
        """Restore every batch with archived lines to a scratch folder and return its path."""
        folder = create_scratch_folder(self.spark, "landing")
        landing.publish_files(
            self._of_batches(tables.LANDING_LINES), ["line_id"], folder
        )
        return folder

    def restore_landing_zone(self) -> str:
        """Restore only the batches in the archived listing, even empty ones, to a scratch folder."""
        return self.restore_files(self._of_batches(tables.LANDING_FILES))

    def restore_files(self, listing: DataFrame) -> str:
        """Restore each ``file_name`` in ``listing``, batch or not, to a scratch folder."""
        folder = create_scratch_folder(self.spark, "landing")
        file_names = listing.select("file_name")
        lines = self.read(tables.LANDING_LINES).join(
            file_names, "file_name", "left_semi"
        )
        written_names = set(landing.publish_files(lines, ["line_id"], folder))
        fs = FileSystem(self.spark, folder)
        for (name,) in file_names.collect():
            if name not in written_names:
                fs.write(landing.safe_join_path(folder, name), b"")
        return folder

    def restore_catalog_file(self) -> str:
        """Restore the catalog CSV file to a scratch folder and return the file's path."""
        path = f"{create_scratch_folder(self.spark, 'catalog')}/products.csv"
        lines = self.read(tables.CATALOG_LINES).orderBy("line_no").select("line_text")
        FileSystem(self.spark, path).write_lines(path, lines)
        return path

    def _archive_path(self, table: tables.Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def _archive_of(self, table: tables.Table) -> str | None:
        """Return the table's archive path, or ``None`` if it is stored as a warehouse table."""
        if self._files.exists(self._archive_path(table)):
            return self._archive_path(table)
        self._stored.require(table)
        return None

    def _parts(self, table: tables.Table) -> list[Part]:
        """Return the table's parts for a scratch warehouse to inherit. Only events are required."""
        if table is not tables.RAW_EVENTS and not self.has(table):
            return []
        if archive_path := self._archive_of(table):
            return [part_from_path(self._files, archive_path)]
        folder = self._stored.folder(table)
        parts = self._stored.manifest(table).parts
        return [
            Part(folder.path_of(part), size=part.size, files=part.files)
            for part in parts
        ]

    def _of_batches(self, table: tables.Table) -> DataFrame:
        """Return the rows whose ``file_name`` is a batch file, with the parsed ``batch_id``."""
        batch_rows = self.read(table).filter(landing.is_batch_name("file_name"))
        return batch_rows.withColumn("batch_id", landing.parse_batch_id("file_name"))
