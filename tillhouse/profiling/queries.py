"""Entry points that run the profiling queries against a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.profiling import deliveries, landed, traffic
from tillhouse.snapshot import Snapshot
from tillhouse.sources.tables import INGEST_RUNS, LANDING_FILES, LANDING_LINES


def session_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with multiple users or too many events."""
    return traffic.find_anomalous_sessions(Snapshot(spark, data_dir).events)


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of events per session."""
    return traffic.session_length_distribution(Snapshot(spark, data_dir).events)


def user_activity_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of traffic generated by the most active users."""
    return traffic.activity_tiers(Snapshot(spark, data_dir).events)


def user_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top category and their affinity for it."""
    return traffic.top_category_per_user(Snapshot(spark, data_dir).events)


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that appear under more than one category in the events."""
    return traffic.find_category_conflicts(Snapshot(spark, data_dir).events)


def event_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event type's share of traffic per day and overall."""
    return traffic.event_type_distribution(Snapshot(spark, data_dir).events)


def out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries that arrived out of event-time order within their session."""
    return deliveries.find_out_of_order_deliveries(Snapshot(spark, data_dir).feed)


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event date coverage of each daily batch."""
    return deliveries.date_coverage(Snapshot(spark, data_dir).feed)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event ids that were redelivered with a different payload."""
    return deliveries.find_conflicting_duplicates(Snapshot(spark, data_dir).feed)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts and revenue by arrival delay in days."""
    return deliveries.profile_lateness(Snapshot(spark, data_dir).feed)


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing zone's files with their replay order, size and ingest count."""
    read_table = Snapshot(spark, data_dir).read
    return landed.build_file_inventory(
        read_table(LANDING_FILES), read_table(LANDING_LINES), read_table(INGEST_RUNS)
    )


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's JSON keys and types, to detect added, removed or retyped fields."""
    return landed.detect_schema_drift(Snapshot(spark, data_dir).batch_lines)
