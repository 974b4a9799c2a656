"""Entry points that train and apply each model on a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import (
    anomalies,
    forecast,
    propensity,
    recommendations,
    segments,
)
from tillhouse.snapshot import Snapshot


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase probability and actual outcome of sessions in the last two weeks."""
    snapshot = Snapshot(spark, data_dir)
    return propensity.score_sessions(snapshot.events, snapshot.products)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per user, holding out the last two weeks."""
    return recommendations.recommend(Snapshot(spark, data_dir).events)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six segments by the categories they browse and buy."""
    return segments.segment_users(Snapshot(spark, data_dir).events)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily revenue per category for the last two weeks."""
    return forecast.forecast_revenue(Snapshot(spark, data_dir).events)


def abnormal_session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's anomaly score and, if it is abnormal, the reason."""
    return anomalies.score_sessions(Snapshot(spark, data_dir).events)
