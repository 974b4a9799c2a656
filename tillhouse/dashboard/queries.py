"""Dashboard queries. Marts are read from a warehouse, or built first if the input is a snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dashboard import panels, preview
from tillhouse.dashboard.panels import DEFAULT_DAYS
from tillhouse.models.build import FUNNEL_MART, PRODUCT_MART, REVENUE_MART
from tillhouse.models.staging import STG_INGEST_RUNS
from tillhouse.snapshot import Snapshot
from tillhouse.sources.tables import INGEST_RUNS, QUARANTINE


def revenue_window(
    spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Return daily revenue in the trailing window."""
    return panels.revenue_window(Snapshot(spark, data_dir).mart(REVENUE_MART), days)


def funnel_window(
    spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Return daily funnel counts and conversion rates in the trailing window."""
    return panels.funnel_window(Snapshot(spark, data_dir).mart(FUNNEL_MART), days)


def funnel_totals(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = (0, 3, 14, 30)
) -> DataFrame:
    """Compute funnel stage totals and conversion rates for each window length."""
    return panels.funnel_totals(Snapshot(spark, data_dir).mart(FUNNEL_MART), windows)


def dashboard_headline(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = (3, 14, 30)
) -> DataFrame:
    """Compute revenue, purchases, sessions and session purchase rate for each window length."""
    snapshot = Snapshot(spark, data_dir)
    return panels.headline_metrics(
        snapshot.mart(REVENUE_MART), snapshot.mart(FUNNEL_MART), windows
    )


def top_products_window(
    spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS, limit: int = 10
) -> DataFrame:
    """Return the top products by revenue in the trailing window."""
    return panels.top_products_window(
        Snapshot(spark, data_dir).mart(PRODUCT_MART), days, limit
    )


def recent_runs(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the latest ingest runs with their reject rates."""
    runs = STG_INGEST_RUNS.over(Snapshot(spark, data_dir).read(INGEST_RUNS))
    return panels.recent_runs(runs, limit)


def preview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals, event counts by type and the top five categories by event count."""
    snapshot = Snapshot(spark, data_dir)
    return preview.build_overview(snapshot.events, snapshot.read(QUARANTINE))
