"""Daily revenue forecast per category.

    revenue = (level + slope * day) * weekday factor * the category's revenue per purchase

Trend and weekday factors are fitted to the purchase count across all categories, which is far less
noisy than one category's revenue. The full history is used, weighted by recency. The fit is
iteratively reweighted to downweight outliers, such as a sale, an outage, or the empty months
between a reset clock's timestamps and the shop's launch. The events are aggregated once to one row
per date, so the window sizes here are bounded by the number of dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from tillhouse.learning.holdout import HOLDOUT_DAYS
from tillhouse.models.marts import select_purchases
from tillhouse.operators.calendar import fill_missing_dates
from tillhouse.vocabulary import CATEGORIES

# Age at which a day has 1/4 of the latest day's weight. Weights decay slowly and never reach zero.
_DECAY_DAYS = 42
# A residual of this many standard deviations also scales a day's weight by 1/4.
_OUTLIER_THRESHOLD = 3
# Distant outliers have high leverage on the slope, so the first iterations fit only the level.
_SLOPE_SCHEDULE = (False, False, False, True, True, True)


def forecast_revenue(events: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Forecast the last ``holdout_days`` dates from all earlier ones, alongside the actuals."""
    fitted = _build_daily_history(events, holdout_days)
    for has_slope in _SLOPE_SCHEDULE:
        fitted = _update_robust_weights(_fit_trend_and_seasonality(fitted, has_slope))

    def build_forecast_sql(category: str) -> str:
        revenue_per_purchase = (
            f"try_divide({_weighted_sum(category)}, {_weighted_sum('purchases')})"
        )
        return f"struct('{category}', {category} AS actual, expected * {revenue_per_purchase})"

    return (
        fitted.selectExpr(
            "*", f"array({', '.join(map(build_forecast_sql, CATEGORIES))}) AS rows"
        )
        .filter("held_out")
        .selectExpr(
            "event_date", "inline(rows) AS (product_category, actual_revenue, forecast)"
        )
        .selectExpr(
            "product_category",
            "event_date",
            "actual_revenue",
            "if(forecast > 0 AND forecast < double('inf'), forecast, 0) AS forecast_revenue",
        )
    )


def _build_daily_history(events: DataFrame, holdout_days: int) -> DataFrame:
    """Return daily purchases, revenue by category and a ``recency`` weight (0 if held out)."""
    revenue_aggs = [
        expr(
            f"zeroifnull(sum(amount) FILTER (WHERE product_category = '{name}')) AS {name}"
        )
        for name in CATEGORIES
    ]
    daily = (
        select_purchases(events)
        .filter(f"event_at IS NOT NULL AND product_category IN {CATEGORIES}")
        .groupBy("event_date")
        .agg(count("*").alias("purchases"), *revenue_aggs)
    )
    return (
        fill_missing_dates(daily, "event_date", at_least=holdout_days)
        .selectExpr(
            "*",
            f"double(datediff(event_date, max(event_date) OVER ()) + {holdout_days}) AS day",
        )
        .selectExpr("*", "day > 0 AS held_out")
        .selectExpr(
            "*", f"if(held_out, 0, pow(1 + pow(day / {_DECAY_DAYS}, 2), -2)) AS recency"
        )
        .selectExpr("*", "recency AS weight", "1D AS factor")
    )


def _fit_trend_and_seasonality(history: DataFrame, has_slope: bool) -> DataFrame:
    """Fit the trend given the weekday factors, then the factors given the trend."""
    exposure = _weighted_sum("factor")
    centred = history.withColumns(
        {
            "level": expr(f"try_divide({_weighted_sum('purchases')}, {exposure})"),
            "offset": expr(
                f"day - try_divide({_weighted_sum('factor * day')}, {exposure})"
            ),
        }
    )
    sum_of_squares = _weighted_sum("factor * offset * offset")
    slope = f"zeroifnull(try_divide({_weighted_sum('purchases * offset')}, {sum_of_squares}))"
    by_weekday = "PARTITION BY weekday(event_date)"
    factor = f"try_divide({_weighted_sum('purchases', by_weekday)}, {_weighted_sum('trend', by_weekday)})"
    if not has_slope:
        return centred.withColumn("expected", col("level"))
    return (
        centred.withColumn("trend", expr(f"greatest(level + offset * {slope}, 0)"))
        .withColumn("factor", expr(f"coalesce({factor}, 1)"))
        .withColumn("expected", expr("trend * factor"))
    )


def _update_robust_weights(fitted: DataFrame) -> DataFrame:
    """Downweight outlier days, assuming at least Poisson variance and allowing overdispersion."""
    # The geometric mean of the squared residuals is robust to outliers, unlike the arithmetic mean.
    dispersion = (
        f"expm1(try_divide({_weighted_sum('log1p(miss)')}, {_weighted_sum('1')}))"
    )
    robust_weight = f"pow(1 + pow(miss / ({_OUTLIER_THRESHOLD**2} * greatest({dispersion}, 1)), 4), -2)"
    with_residuals = fitted.withColumn(
        "miss", expr("pow(purchases - expected, 2) / (expected + 1)")
    )
    return with_residuals.withColumn("weight", expr(f"recency * {robust_weight}"))


def _weighted_sum(value: str, window: str = "") -> str:
    return f"sum(if(held_out, NULL, weight * {value})) OVER ({window})"
