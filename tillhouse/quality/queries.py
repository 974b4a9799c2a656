"""Queries that run data tests, monitors and reconciliations on a snapshot folder."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.ingestion import load
from tillhouse.ingestion.validate import is_valid, validate_lines
from tillhouse.models.build import MARTS, PRODUCT_MART
from tillhouse.operators.ranking import first_per_key
from tillhouse.quality import checks, freshness, monitors, reconcile, suite
from tillhouse.snapshot import Snapshot
from tillhouse.sources import catalog, tables
from tillhouse.sources.landing import base_name


def data_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models, run all declared tests and return each one's failure count."""
    return suite.run_tests(Snapshot(spark, data_dir).warehouse_with(*MARTS)).results


def failures_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed batches and count the stored events that fail data tests, per batch."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse()
    load.replay(warehouse, snapshot.restore_landed_files())
    return suite.count_failures_by_batch(
        warehouse.read(tables.RAW_EVENTS), snapshot.products
    )


def dq_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate event and product ids, with their total and distinct row counts."""
    snapshot = Snapshot(spark, data_dir)
    event_duplicates = checks.summarize_duplicates(
        snapshot.events, "event_id", snapshot.repeated_event_ids()
    )
    product_duplicates = checks.summarize_duplicates(snapshot.products, "product_id")
    return event_duplicates.selectExpr("'stg_events' AS model", "*").union(
        product_duplicates.selectExpr("'products'", "*")
    )


def dq_null_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored events that fail a not-null test, with the names of the null columns."""
    failing_rows = checks.find_rows_with_nulls(
        Snapshot(spark, data_dir).events, suite.NOT_NULL["stg_events"]
    )
    return failing_rows.select("event_id", "null_columns", "event_at")


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event types and catalog categories that are not accepted values."""
    models = _load_events_and_products(spark, data_dir)
    violations = [
        checks.find_unaccepted_values(models[model], column, accepted_values).select(
            lit(model).alias("model"), lit(column).alias("column_name"), "*"
        )
        for model, (column, accepted_values) in suite.ACCEPTED_VALUES.items()
    ]
    return reduce(DataFrame.unionByName, violations)


def dq_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored events that reference a product missing from the catalog."""
    snapshot = Snapshot(spark, data_dir)
    events = snapshot.events.select("event_id", "event_type", "product_id", "event_at")
    return checks.find_orphans(events, snapshot.products, "product_id")


def dq_cart_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored cart and purchase events whose invalid price or quantity bypassed validation."""
    return Snapshot(spark, data_dir).events.filter(checks.HAS_BAD_CART_VALUES)


def dq_category_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose event category differs from their catalog category."""
    snapshot = Snapshot(spark, data_dir)
    return checks.find_category_mismatches(snapshot.events, snapshot.products)


def dq_top_products_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product mart and return its duplicate (date, product) keys."""
    mart_df = (
        Snapshot(spark, data_dir).warehouse_with(PRODUCT_MART).read(tables.TOP_PRODUCTS)
    )
    return checks.find_duplicate_keys(mart_df, suite.PRODUCT_MART_GRAIN)


def mart_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each mart's lag behind the stored events and the landed batches."""
    snapshot = Snapshot(spark, data_dir)
    if snapshot.has(tables.LANDING_FILES):
        landing_files = snapshot.read(tables.LANDING_FILES)
    else:
        # A warehouse has no landing zone listing, so derive one from its audit trail.
        runs = snapshot.warehouse().read(tables.INGEST_RUNS)
        landing_files = runs.select(
            base_name(runs.source_file).alias("file_name"),
            runs.ingested_at.alias("landed_at"),
        )
    mart_dfs = {mart.table: snapshot.mart(mart) for mart in MARTS}
    return monitors.mart_freshness(mart_dfs, snapshot.events, landing_files)


def catch_up_stale_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check mart freshness after the build, after ingestion and after refreshing stale marts."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse_with(*MARTS)
    landing_folder = snapshot.restore_landing_zone()
    results = {"built": freshness.check_freshness(warehouse, landing_folder)}
    load.replay(warehouse, landing_folder)
    results["ingested"] = freshness.check_freshness(warehouse, landing_folder)
    freshness.refresh_stale_marts(warehouse, results["ingested"])
    results["refreshed"] = freshness.check_freshness(warehouse, landing_folder)
    reports = [
        result.report.select(lit(stage).alias("stage"), "*")
        for stage, result in results.items()
    ]
    return reduce(DataFrame.union, reports)


def stale_mart_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, load the feed, and list the mart dates that no longer match the events."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse_with(*MARTS)
    load.load_feed(warehouse, snapshot.feed)
    return reconcile.find_stale_dates(warehouse)


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's event count with the median of the previous seven days."""
    return monitors.detect_volume_anomalies(Snapshot(spark, data_dir).events)


def rebuild_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events a rebuild from the landing zone would remove, add or change (dry run)."""
    snapshot = Snapshot(spark, data_dir)
    valid_events = validate_lines(snapshot.batch_lines).filter(is_valid())
    rebuilt = first_per_key(
        valid_events, "event_id", ["batch_id", "line_id"], tables.EVENT_COLUMNS
    )
    return reconcile.diff_event_tables(snapshot.read(tables.RAW_EVENTS), rebuilt)


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the stored product dimension and the current seed file."""
    snapshot = Snapshot(spark, data_dir)
    seed_products = catalog.parse_seed_lines(snapshot.read(tables.CATALOG_LINES))
    return reconcile.catalog_drift(snapshot.products, seed_products)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily totals between the revenue mart and the product mart."""
    snapshot = Snapshot(spark, data_dir)
    return reconcile.reconcile_revenue(snapshot.events, snapshot.products)


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the audit trail's reject counts with the quarantine table."""
    snapshot = Snapshot(spark, data_dir)
    runs = snapshot.read(tables.INGEST_RUNS)
    quarantined = snapshot.read(tables.QUARANTINE)
    return reconcile.reconcile_quarantine_counts(runs, quarantined)


def _load_events_and_products(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    snapshot = Snapshot(spark, data_dir)
    return {"stg_events": snapshot.events, "products": snapshot.products}
