"""Tests that queries with an exact SQL equivalent match the DuckDB reference results."""

import pytest

from tests.support import assert_matches_sql
from tillhouse.registry import QUERIES

# Approximations, ML outputs and file counts are tested separately.
QUERIES_WITHOUT_SQL = {
    "compact_warehouse",
    "product_browse_rank",
    "approx_window_uniques",
    "approx_purchase_quantiles",
    "approx_heavy_hitters",
    "purchase_propensity",
    "product_recommendations",
    "user_segments",
    "revenue_forecast",
    "abnormal_session_scores",
}
SQL_STATEMENT_NAMES = {
    **{name: name for name in QUERIES if name not in QUERIES_WITHOUT_SQL},
    "stream_ingest": "first_valid_lines",
    "stream_dedup_events": "clean_events",
    "stream_reject_alerts": "reject_alerts",
    "stream_daily_revenue": "live_daily_revenue",
    "stream_session_funnel": "live_funnel_conversion",
    "stream_top_products": "live_top_products",
    "stream_cart_to_purchase": "cart_outcomes",
}


@pytest.mark.parametrize(
    "name", ["daily_run", "rebuild_from_landing", "validate_events"]
)
def test_query_matches_sql_on_sample_data(spark, sample_data, name):
    snapshot_dir = sample_data / "sf0.01"
    assert_matches_sql(
        QUERIES[name](spark, str(snapshot_dir)), SQL_STATEMENT_NAMES[name], snapshot_dir
    )
