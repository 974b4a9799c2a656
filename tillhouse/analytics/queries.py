"""Shopper, journey and product analytics queries over a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import journeys, merchandise, shoppers, sketches
from tillhouse.models import marts
from tillhouse.snapshot import Snapshot


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per day that view, add to cart and purchase, in that order."""
    return journeys.strict_funnel(Snapshot(spark, data_dir).events)


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cart abandonment and lost value per product."""
    return journeys.abandoned_carts(Snapshot(spark, data_dir).events)


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last view of the product in the preceding week."""
    return journeys.last_view_attribution(Snapshot(spark, data_dir).events)


def sessionize_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events with a 30-minute inactivity gap to cross-check the session IDs."""
    return journeys.visits(Snapshot(spark, data_dir).events)


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users by revenue."""
    return shoppers.top_users(Snapshot(spark, data_dir).events)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and purchasing users per weekly cohort and week since first activity."""
    return shoppers.weekly_retention(Snapshot(spark, data_dir).events)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of active and purchasing users over trailing windows."""
    return shoppers.rolling_active_users(Snapshot(spark, data_dir).events)


def linked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs that are connected by shared sessions."""
    return shoppers.linked_users(Snapshot(spark, data_dir).events)


def category_revenue_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, seven-day and month-to-date revenue per catalog category."""
    snapshot = Snapshot(spark, data_dir)
    product_mart = marts.top_products(snapshot.events, snapshot.products)
    return merchandise.category_revenue_to_date(product_mart)


def list_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices paid for each product with its list price."""
    snapshot = Snapshot(spark, data_dir)
    return merchandise.list_price_gap(snapshot.events, snapshot.products)


def category_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top five products of the last week, with their prior-week rank."""
    snapshot = Snapshot(spark, data_dir)
    return merchandise.category_best_sellers(snapshot.events, snapshot.products)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs purchased in the same sessions, with confidence and lift."""
    return merchandise.product_co_purchases(Snapshot(spark, data_dir).events)


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank from within-session product transitions."""
    return merchandise.product_pagerank(Snapshot(spark, data_dir).events)


def approx_window_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily HyperLogLog sketches and estimate distinct users and sessions per window."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse()
    warehouse.replace(
        sketches.DAILY_SKETCHES, sketches.build_daily_sketches(snapshot.events)
    )
    return sketches.estimate_window_uniques(warehouse.read(sketches.DAILY_SKETCHES))


def approx_purchase_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 purchase amount, per category and overall."""
    return sketches.estimate_purchase_quantiles(Snapshot(spark, data_dir).events)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent users, sessions and products by event count."""
    return sketches.find_heavy_hitters(Snapshot(spark, data_dir).events)
