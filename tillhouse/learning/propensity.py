"""Purchase propensity: the probability that a purchase follows a session's first event.

The model is a logistic regression on the first event, the product's list price and the user's cart
and purchase rates on earlier days. No later activity can leak into a session's score.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, min_by, struct, when

from tillhouse.functions.measures import all_not_null, is_event_type
from tillhouse.functions.times import to_utc_date
from tillhouse.learning.holdout import HOLDOUT_DAYS, with_holdout_flag
from tillhouse.models.products import deduplicate_products
from tillhouse.operators.skew import HotKeys
from tillhouse.sources.scratch import materialize
from tillhouse.vocabulary import CART_EVENT_TYPES, CATEGORIES, PURCHASE

# Smoothing pseudo-counts: a user's own rate gets half weight at this many events.
# Each value yields separate features, so the regression learns how to weight them.
_PRIOR_EVENTS = (8, 64)
_L2_PENALTY = 1e-3
_FIRST_EVENT_COLUMNS = (
    "day",
    "held_out",
    "event_type",
    "user_id",
    "product_id",
    "product_category",
    "price",
)


def score_sessions(
    events: DataFrame, products: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Score the sessions that start in the last ``holdout_days`` dates, training on the rest."""
    flagged = with_holdout_flag(
        events.filter(all_not_null("session_id", "event_at")), holdout_days
    )
    sessions = materialize(
        _build_labeled_sessions(flagged, products), "session-features"
    )
    probability = _fit_probability_model(sessions.filter("NOT held_out"))
    return sessions.filter("held_out").select(
        "session_id", "purchased", probability.alias("score")
    )


def _build_labeled_sessions(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return each session's first event, its outcome, and a ``label`` from pre-holdout events."""
    daily_events = events.withColumn("day", to_utc_date("event_at"))
    is_training = ~col("held_out")
    sessions = (
        daily_events.groupBy("session_id")
        .agg(
            min_by(struct(*_FIRST_EVENT_COLUMNS), struct("event_at", "event_id")).alias(
                "opening"
            ),
            count_if(is_event_type(PURCHASE)).alias("purchases"),
            count_if(is_training).alias("known_events"),
            *[
                count_if(is_training & is_event_type(t)).alias(f"known_{t}")
                for t in CART_EVENT_TYPES
            ],
        )
        .select("*", "opening.*")
        .drop("opening")
    )
    starts_with_purchase = when(is_event_type(PURCHASE), 1).otherwise(0)
    list_prices = deduplicate_products(products).select("product_id", "list_price")
    with_history = HotKeys(daily_events, ["user_id", "day"]).join(
        sessions, _cumulative_user_activity(daily_events), "left"
    )
    return (
        HotKeys(daily_events, ["product_id"])
        .join(with_history, list_prices, "left")
        .withColumn("purchased", col("purchases") > starts_with_purchase)
        .withColumn(
            "label", (col(f"known_{PURCHASE}") > starts_with_purchase).cast("double")
        )
        .drop("user_id", "product_id")
    )


def _cumulative_user_activity(events: DataFrame) -> DataFrame:
    """Count the events, cart adds and purchases on all earlier days, per user and active day."""
    counts = {
        "past_events": count("*"),
        **{
            f"past_{event_type}": count_if(is_event_type(event_type))
            for event_type in CART_EVENT_TYPES
        },
    }
    prior_days = (
        Window.partitionBy("user_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily = events.groupBy("user_id", "day").agg(
        *[n.alias(name) for name, n in counts.items()]
    )
    return daily.withColumns({name: F.sum(name).over(prior_days) for name in counts})


def _feature_expressions(totals: Row) -> list[str]:
    """Return the model's features as SQL expressions.

    History features are the user's smoothed rate minus the global rate. They average 0 for any
    history length, so scores stay calibrated on histories longer than those seen in training.
    """
    history_features = [
        f"(past_{event_type} - {totals[event_type] / totals.events}D * past_events) / (past_events + {prior})"
        for event_type in CART_EVENT_TYPES
        for prior in _PRIOR_EVENTS
    ]
    features = [
        *(f"event_type = '{event_type}'" for event_type in CART_EVENT_TYPES),
        *(f"product_category = '{category}'" for category in CATEGORIES),
        "if(list_price < double('inf'), log1p(list_price), NULL)",
        "list_price IS NULL",
        "price < list_price",
        *history_features,
    ]
    return [f"zeroifnull(double({feature}))" for feature in features]


def _fit_probability_model(training: DataFrame) -> Column:
    """Fit the model and return the predicted probability as a column expression.

    Falls back to a smoothed base rate if either class is absent from the training data.
    """
    totals = training.selectExpr(
        "count(*) AS sessions",
        "count_if(label = 1) AS buyers",
        "sum(known_events) AS events",
        *(
            f"sum(known_{event_type}) AS {event_type}"
            for event_type in CART_EVENT_TYPES
        ),
    ).first()
    if totals.buyers in (0, totals.sessions):
        return lit((totals.buyers + 1) / (totals.sessions + 2))
    features = _feature_expressions(totals)
    vector = array_to_vector(expr(f"array({', '.join(features)})")).alias("features")
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_L2_PENALTY, tol=1e-3
    )
    model = regression.fit(training.select("label", vector))
    terms = " + ".join(
        f"{float(w)}D * {feature}" for w, feature in zip(model.coefficients, features)
    )
    return expr(f"1 / (1 + exp(-({model.intercept}D + {terms})))")
