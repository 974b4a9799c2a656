"""Dashboard panels computed from the stored marts.

A trailing window ends on the latest date in its own mart rather than today, so data that lags by
a day still fills the chart. It covers at most ``days`` dates and excludes null dates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    date_sub,
    datediff,
    desc_nulls_last,
    inline,
    zeroifnull,
)

from tillhouse.functions.measures import revenue_desc, safe_divide, sum_columns
from tillhouse.models.marts import SALES_MEASURES
from tillhouse.operators.ranking import top_n
from tillhouse.sources.tables import COUNTER_COLUMNS
from tillhouse.vocabulary import ADD_TO_CART, EVENT_TYPES, PAGE_VIEW, PURCHASE

DEFAULT_DAYS = 14


def build_panels(
    models: Mapping[str, DataFrame], days: int = DEFAULT_DAYS
) -> dict[str, DataFrame]:
    """Build all panels from a warehouse's ``models``, keyed by title."""
    revenue = models["daily_revenue"]
    funnel = models["funnel_conversion"]
    return {
        "Headline": headline_metrics(revenue, funnel, [days]),
        "Revenue by day": revenue_window(revenue, days),
        "Funnel totals": funnel_totals(funnel, [days]),
        "Funnel by day": funnel_window(funnel, days),
        "Best sellers": top_products_window(models["top_products"], days),
        "Recent ingests": recent_runs(models["stg_ingest_runs"]),
    }


def revenue_window(revenue: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Return the revenue mart rows in the trailing window, ordered by date."""
    return _filter_trailing_window(revenue, "event_date", days).orderBy("event_date")


def funnel_window(funnel: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Return the funnel mart rows in the trailing window, ordered by date."""
    return _filter_trailing_window(funnel, "session_date", days).orderBy("session_date")


def funnel_totals(
    funnel: DataFrame, windows: Sequence[int] = (DEFAULT_DAYS,)
) -> DataFrame:
    """Compute funnel stage totals and conversion rates for each window length.

    Rates are computed from the totals because averaging daily rates would weight low- and
    high-traffic days equally. An empty window has zero totals and null rates.
    """
    measures = {
        "sessions": "total_sessions",
        **{s: f"sessions_with_{s}" for s in EVENT_TYPES},
    }
    rates = {
        "view_to_cart_rate": safe_divide(ADD_TO_CART, PAGE_VIEW),
        "cart_to_purchase_rate": safe_divide(PURCHASE, ADD_TO_CART),
    }
    return _sum_trailing_windows(funnel, "session_date", windows, measures).withColumns(
        rates
    )


def headline_metrics(
    revenue: DataFrame, funnel: DataFrame, windows: Sequence[int] = (DEFAULT_DAYS,)
) -> DataFrame:
    """Compute revenue, purchases, sessions and session purchase rate for each window length."""
    measures = {"gross_revenue": "gross_revenue", "purchases": "num_purchases"}
    sessions = funnel_totals(funnel, windows).select(
        "window_days",
        "sessions",
        safe_divide(PURCHASE, "sessions").alias("session_purchase_rate"),
    )
    return _sum_trailing_windows(revenue, "event_date", windows, measures).join(
        sessions, "window_days"
    )


def top_products_window(
    sales: DataFrame, days: int = DEFAULT_DAYS, limit: int = 10
) -> DataFrame:
    """Return the top products by revenue in the window, rolled up from the product mart."""
    keys = ("product_id", "product_category")
    totals = (
        _filter_trailing_window(sales, "event_date", days)
        .groupBy(*keys)
        .agg(*sum_columns(*SALES_MEASURES))
    )
    order = [revenue_desc(), *map(asc_nulls_last, keys)]
    return top_n(totals, order, limit, "revenue_rank")


def recent_runs(runs: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest staged ingest runs, with a warning flag if any of them rejected events."""
    order = [
        desc_nulls_last("ingested_at"),
        *map(asc_nulls_last, ("batch_id", *COUNTER_COLUMNS)),
    ]
    run_metrics = runs.select(
        "batch_id", *COUNTER_COLUMNS, "reject_rate", "ingested_at"
    )
    return (
        top_n(run_metrics, order, limit, "run_rank")
        .withColumn("max_reject_rate", F.max("reject_rate").over(Window.partitionBy()))
        .withColumn("warning", zeroifnull("max_reject_rate") > 0)
    )


def _latest_date(mart: DataFrame, date_column: str) -> Column:
    return mart.agg(F.max(date_column)).scalar()


def _filter_trailing_window(mart: DataFrame, date_column: str, days: int) -> DataFrame:
    return mart.filter(
        col(date_column) > date_sub(_latest_date(mart, date_column), days)
    )


def _sum_trailing_windows(
    mart: DataFrame, date_column: str, windows: Sequence[int], measures: dict[str, str]
) -> DataFrame:
    """Return one row of sums per window length, computed in a single pass over the mart."""
    with_age = mart.withColumn(
        "age", datediff(_latest_date(mart, date_column), date_column)
    )

    def totals_sql(days: int) -> str:
        sums = [
            f"zeroifnull(sum({c}) FILTER (WHERE age < {days:d}))"
            for c in measures.values()
        ]
        return f"struct({days:d}, {', '.join(sums)})"

    totals = with_age.selectExpr(
        f"array({', '.join(map(totals_sql, dict.fromkeys(windows)))}) AS rows"
    )
    return totals.select(inline("rows").alias("window_days", *measures))
