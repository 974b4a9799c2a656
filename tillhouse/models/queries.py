"""Queries that build the product dimension, staging views and marts from a snapshot directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.ingestion.load import load_feed
from tillhouse.models import build, marts, products, refresh, staging
from tillhouse.snapshot import Snapshot
from tillhouse.sources import catalog
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import (
    DAILY_REVENUE,
    FUNNEL_CONVERSION,
    PRODUCTS,
    TOP_PRODUCTS,
    Table,
)
from tillhouse.sources.warehouse import Warehouse


def load_product_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog's CSV file and return the typed dimension."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse()
    products.load_seed(warehouse, snapshot.restore_catalog_file())
    return warehouse.read(PRODUCTS)


def export_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dimension as a CSV seed file and return the file's lines."""
    path = f"{create_scratch_folder(spark, 'export')}/products.csv"
    return catalog.export_seed(Snapshot(spark, data_dir).products, path)


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view over stored events."""
    return _read_staging_view(spark, data_dir, staging.STG_EVENTS)


def stg_quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view over the quarantine table."""
    return _read_staging_view(spark, data_dir, staging.STG_QUARANTINED_EVENTS)


def stg_ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view over the ingestion audit log, with each run's reject rate."""
    return _read_staging_view(spark, data_dir, staging.STG_INGEST_RUNS)


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its start time and the funnel stages it reached."""
    return marts.aggregate_sessions(Snapshot(spark, data_dir).events)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue mart and return it ordered by date."""
    return build.REVENUE_MART.read(
        Snapshot(spark, data_dir).warehouse_with(build.REVENUE_MART)
    )


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel mart and return it ordered by date."""
    return build.FUNNEL_MART.read(
        Snapshot(spark, data_dir).warehouse_with(build.FUNNEL_MART)
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product mart and return it ordered by date, then by revenue descending."""
    return build.PRODUCT_MART.read(
        Snapshot(spark, data_dir).warehouse_with(build.PRODUCT_MART)
    )


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full build and return a summary of the seven models."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    build.build_models(warehouse, snapshot.products)
    return build.describe_models(warehouse)


def incremental_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the revenue mart and return it with each row's refresh status."""
    snapshot = Snapshot(spark, data_dir)
    df = _merge_feed(
        snapshot.warehouse(), snapshot.feed, DAILY_REVENUE, refresh.refresh_revenue
    )
    return df.fillna({"row_status": "unchanged"})


def incremental_funnel_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the funnel mart and return it with the moved-session count per date."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    df = _merge_feed(
        warehouse, snapshot.feed, FUNNEL_CONVERSION, refresh.refresh_funnel
    )
    return df.fillna({"sessions_moved_in": 0})


def incremental_product_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the product mart and return it with each date's refresh status."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    products.load_products(warehouse, snapshot.products)
    df = _merge_feed(warehouse, snapshot.feed, TOP_PRODUCTS, refresh.refresh_products)
    return df.fillna({"row_status": "unchanged"})


def _read_staging_view(
    spark: SparkSession, data_dir: str, view: staging.StagingView
) -> DataFrame:
    view.define(Snapshot(spark, data_dir).warehouse())
    return spark.table(view.name)


def _merge_feed(
    warehouse: Warehouse,
    feed: DataFrame,
    table: Table,
    refresh_mart: Callable[[Warehouse], DataFrame],
) -> DataFrame:
    """Build the mart, load the feed and refresh; return the mart joined to the refresh report."""
    refresh_mart(warehouse)
    load_feed(warehouse, feed)
    report = refresh_mart(warehouse).withColumnRenamed(
        table.date_column, "patched_date"
    )
    join_condition = col(table.date_column).eqNullSafe(col("patched_date"))
    return (
        warehouse.read(table).join(report, join_condition, "left").drop("patched_date")
    )
