"""Tests for ML model accuracy on the holdout period and for data leakage from that period."""

import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests.support import (
    assert_same_rows,
    time_at,
    event,
    make_df,
    make_product,
    make_staged_events,
    values,
)
from tillhouse.learning import (
    anomalies,
    forecast,
    propensity,
    queries,
    recommendations,
    segments,
)
from tillhouse.models import marts
from tillhouse.snapshot import Snapshot
from tillhouse.sources.tables import EVENT_COLUMNS, PRODUCTS
from tillhouse.vocabulary import CATEGORIES

DAYS = 56
HOLDOUT_START = time_at(days=DAYS - 14, hours=-12)


@pytest.fixture(scope="module")
def shoppers():
    """Generate synthetic shopper events.

    Each user prefers one category. Purchases are more likely for every fifth user and for
    sessions that start with an add-to-cart event.
    """
    rng, events = random.Random(1), []
    for session in range(3000):
        user = rng.randrange(240)
        category = (
            CATEGORIES[user % 6] if rng.random() < 0.85 else rng.choice(CATEGORIES)
        )
        first_event_type = rng.choice(["page_view", "page_view", "add_to_cart"])
        purchase_prob = (
            0.05 + 0.4 * (user % 5 == 0) + 0.3 * (first_event_type == "add_to_cart")
        )
        session_fields = {
            "user_id": f"u{user}",
            "session_id": f"s{session}",
            "product_id": f"{category}-{int(rng.expovariate(0.1))}",
            "product_category": category,
        }
        for step, event_type in enumerate(
            [first_event_type, "purchase"][: 1 + (rng.random() < purchase_prob)]
        ):
            event_ts = time_at(days=session % DAYS, minutes=step)
            events.append(
                event(
                    f"{session}-{step}", event_type, **session_fields, event_ts=event_ts
                )
            )
    _, *nullable_columns = EVENT_COLUMNS
    return events + [
        event(f"odd-{name}", "purchase") | {name: None} for name in nullable_columns
    ]


def test_propensity_ranks_holdout_buyers_higher_without_leakage(spark, shoppers):
    products_df = make_df(
        spark, PRODUCTS, [make_product("books-0"), make_product("books-0", None, -3.0)]
    )
    scored = propensity.score_sessions(
        make_staged_events(spark, shoppers), products_df
    ).collect()

    positive_scores = np.array([row.score for row in scored if row.purchased])
    negative_scores = np.array([row.score for row in scored if not row.purchased])
    assert (positive_scores[:, None] > negative_scores).mean() > 0.7
    assert np.mean([row.score - row.purchased for row in scored]) == pytest.approx(
        0, abs=0.05
    )

    last_session_start = time_at(days=DAYS - 1)
    truncated_events = [
        row
        for row in shoppers
        if not row["event_ts"] or row["event_ts"] <= last_session_start
    ]
    rescored_df = propensity.score_sessions(
        make_staged_events(spark, truncated_events), products_df
    )
    assert len(truncated_events) < len(shoppers)
    assert_same_rows(
        values(rescored_df, "session_id", "score"), [(r[0], r.score) for r in scored]
    )


def test_recommendations_exclude_seen_items_and_beat_popularity_baseline(
    spark, shoppers, either_slicing
):
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    for row in shoppers:
        if row["user_id"] and row["product_id"] and row["event_ts"]:
            split = train_items if row["event_ts"] < HOLDOUT_START else holdout_items
            split[row["user_id"]].add(row["product_id"])
    user_counts = Counter(
        item for items in train_items.values() for item in sorted(items)
    )
    recs_by_user = defaultdict(list)
    for user, rank, item, score in values(
        recommendations.recommend(make_staged_events(spark, shoppers))
    ):
        recs_by_user[user].append((rank, item, score))

    assert recs_by_user.keys() == train_items.keys()
    hits = baseline_hits = 0
    for user, rows in recs_by_user.items():
        ranks, items, scores = map(list, zip(*rows))
        assert ranks == list(range(1, 11)) and scores == sorted(scores, reverse=True)
        assert len(set(items) & user_counts.keys() - train_items[user]) == 10
        popular_items = [
            item
            for item, _ in user_counts.most_common()
            if item not in train_items[user]
        ][:10]
        hits += bool(holdout_items[user].intersection(items))
        baseline_hits += bool(holdout_items[user].intersection(popular_items))
    assert hits > 1.5 * baseline_hits


def test_recommends_remaining_items_when_few_are_unseen(spark):
    events = [event(f"e{n}", user_id="keen", product_id=f"p{n}") for n in range(30)]
    events += [
        event("x", user_id="new", product_id="rare"),
        event("y", event_ts=time_at(days=14)),
    ]
    recs = values(
        recommendations.recommend(make_staged_events(spark, events)),
        "user_id",
        "product_id",
    )
    assert recs[0] == ("keen", "rare")
    assert Counter(user for user, _ in recs) == {"keen": 1, "new": 10}


def test_segments_match_preferred_categories(spark, shoppers):
    rows = segments.segment_users(make_staged_events(spark, shoppers)).collect()
    counts = Counter((row["user_id"], row["product_category"]) for row in shoppers)
    profiles = np.array(
        [[counts[r.user_id, c] / r.events for c in CATEGORIES] for r in rows]
    )
    labels = np.array([row.segment for row in rows])
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(6)]
    )

    assert sorted(centroids.argmax(axis=1)) == list(range(6))
    assert profiles.sum(axis=1) == pytest.approx(1)
    distances = np.linalg.norm(profiles - centroids[labels], axis=1)
    assert [row.distance for row in rows] == pytest.approx(distances.tolist())


def test_forecast_fits_trend_and_weekly_seasonality_despite_outliers(spark):
    def get_purchase_count(day):
        base_count = round(
            (20 + 0.25 * day) * (1.5 if time_at(days=day).weekday() >= 5 else 1)
        )
        return {20: 4 * base_count, 33: 0}.get(day, base_count)

    history = [
        event(f"{day}-{n}", "purchase", event_ts=time_at(days=day))
        for day in range(DAYS)
        for n in range(get_purchase_count(day))
    ]
    history += [
        event(f"reset-{n}", "purchase", event_ts=time_at(days=-200)) for n in range(800)
    ]
    history += [event("stray-clock", "purchase", event_ts=time_at(days=-20))]
    holdout_outlier = event("surprise", "purchase", price=1e6, event_ts=HOLDOUT_START)

    forecast_df = forecast.forecast_revenue(make_staged_events(spark, history))
    outlier_forecast_df = forecast.forecast_revenue(
        make_staged_events(spark, [*history, holdout_outlier])
    )

    assert len(rows := values(forecast_df)) == 84
    for _, _, actual, predicted in rows:
        assert predicted == pytest.approx(actual, rel=0.06)
    assert_same_rows(
        values(outlier_forecast_df.drop("actual_revenue")),
        [(*r[:2], r[3]) for r in rows],
    )


def make_synthetic_sales(spark, days, per_day):
    """Generate purchases with an upward trend, weekend peaks, a sale, an outage and varying prices."""
    weekend_factor = "if(weekday(DATE '2025-03-03' + int(id)) >= 5, 1.4, 1)"
    anomaly_factor = (
        f"CASE id WHEN {days - 25} THEN 3 WHEN {days - 20} THEN 0.2 ELSE 1 END"
    )
    noise_factor = "(0.95 + pmod(hash(id), 100) / 1000)"
    count_expr = f"int({per_day} * (1 + id / {days} / 2) * {weekend_factor} * {anomaly_factor} * {noise_factor})"
    return (
        spark.range(days)
        .selectExpr("id AS day", f"explode(sequence(1, {count_expr})) AS n")
        .selectExpr(
            "day",
            "'purchase' AS event_type",
            f"array{CATEGORIES}[pmod(hash(day, n), 6)] AS product_category",
            "double(5 + pmod(hash(n, day, 1), 50)) AS price",
            "1 AS quantity",
            "TIMESTAMP_NTZ '2025-03-03' + make_dt_interval(day) AS event_at",
        )
    )


def relative_forecast_error(events_df):
    """Return the forecast's total absolute error relative to a per-category 28-day mean baseline."""
    rows = forecast.forecast_revenue(events_df).collect()
    start_date = min(row.event_date for row in rows)
    recent_df = events_df.where(
        f"datediff(DATE '{start_date}', event_at) BETWEEN 1 AND 28"
    )
    totals = dict(
        values(
            marts.select_purchases(recent_df).groupBy("product_category").sum("amount")
        )
    )
    baseline_error = sum(
        abs(row.actual_revenue - totals[row.product_category] / 28) for row in rows
    )
    return (
        sum(abs(row.actual_revenue - row.forecast_revenue) for row in rows)
        / baseline_error
    )


def test_forecast_beats_mean_baseline_at_high_volume(spark):
    events_df = make_synthetic_sales(spark, days=70, per_day=600)
    assert events_df.count() > 50_000 and relative_forecast_error(events_df) < 0.8


def test_forecast_uses_oldest_month_of_one_year_history(spark):
    events_df = make_synthetic_sales(spark, days=365, per_day=40)
    inflated_df = events_df.withColumn("price", expr("if(day < 30, 50 * price, price)"))
    before = values(forecast.forecast_revenue(events_df), "forecast_revenue")
    after = values(forecast.forecast_revenue(inflated_df), "forecast_revenue")
    assert 1.0001 < sum(after) / sum(before) < 1.1


def test_forecast_and_propensity_accuracy_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    assert relative_forecast_error(Snapshot(spark, data_dir).events) <= 1.1

    scored = values(queries.purchase_propensity(spark, data_dir), "score", "purchased")
    scores, labels = np.array(scored).T
    negative_scores = scores[labels == 0]
    roc_auc = np.searchsorted(negative_scores, scores[labels == 1]).mean() / len(
        negative_scores
    )
    assert roc_auc >= 0.64 and abs(scores.mean() - labels.mean()) <= 0.05


def test_recommendations_are_comparable_to_popularity_baseline_on_sample_data(
    spark, sample_data
):
    events = pd.read_parquet(sample_data / "sf0.1/raw_events.parquet")
    events = events.dropna(subset=["user_id", "product_id", "event_ts"])
    dates = events.event_ts.dt.normalize()
    is_holdout = (dates.max() - dates).dt.days < 14
    train_items = events[~is_holdout].groupby("user_id").product_id.apply(set).to_dict()
    holdout_items = (
        events[is_holdout].groupby("user_id").product_id.apply(set).to_dict()
    )
    relevant_items = {
        user: holdout_items[user] - train_items[user]
        for user in holdout_items.keys() & train_items.keys()
    }
    user_counts = Counter(item for items in train_items.values() for item in items)
    popular_items = sorted(user_counts, key=lambda item: (-user_counts[item], item))

    recs_pdf = queries.product_recommendations(
        spark, str(sample_data / "sf0.1")
    ).toPandas()

    recs_by_user = recs_pdf.groupby("user_id").product_id.apply(set).to_dict()
    assert all(
        len(recs_by_user[user] - train_items[user]) == len(recs_by_user[user]) == 10
        for user in train_items
    )
    hits = sum(
        bool(items & recs_by_user[user]) for user, items in relevant_items.items()
    )
    baseline_hits = sum(
        bool(
            items.intersection(
                islice((p for p in popular_items if p not in train_items[user]), 10)
            )
        )
        for user, items in relevant_items.items()
    )
    assert hits >= 0.85 * baseline_hits > 0
    assert (
        recs_pdf[recs_pdf.recommendation_rank == 1].product_id.value_counts().max()
        <= len(train_items) / 2
    )


def test_segments_converge_to_compact_clusters_on_sample_data(spark, sample_data):
    events = pd.read_parquet(sample_data / "sf0.1/raw_events.parquet")
    events = events[events.product_category.isin(CATEGORIES)]
    counts = (
        events.groupby(["user_id", "product_category"]).size().unstack(fill_value=0)
    )
    counts = counts[counts.sum(axis=1) >= 5]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    segments_pdf = queries.user_segments(spark, str(sample_data / "sf0.1")).toPandas()

    assert sorted(segments_pdf.user_id) == sorted(profiles.index)
    segments_pdf = segments_pdf.set_index("user_id").loc[profiles.index]
    centroids = profiles.groupby(segments_pdf.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert (
        len(centroids) == 6
        and (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.98
    )
    assert np.allclose(
        segments_pdf.distance,
        distances[np.arange(len(segments_pdf)), segments_pdf.segment],
    )
    assert (segments_pdf.distance**2).mean() <= 0.55 * profiles.var(ddof=0).sum()


def test_crawler_and_shared_sessions_have_highest_anomaly_scores(spark, shoppers):
    crawler_events = [
        event(f"c{n}", session_id="crawler", event_ts=time_at(seconds=n))
        for n in range(200)
    ]
    shared_events = [
        event(f"z{n}", session_id="shared", user_id=f"z{n}") for n in range(9)
    ]
    normal_events = [row for row in shoppers if not row["event_id"].startswith("odd")]
    scored_df = anomalies.score_sessions(
        make_staged_events(spark, normal_events + crawler_events + shared_events)
    )
    assert values(scored_df.where("is_abnormal"), "session_id") == ["crawler", "shared"]
    assert (
        min(values(scored_df.where("is_abnormal"), "score"))
        > values(scored_df, "score")[-3]
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.purchase_propensity,
        queries.product_recommendations,
        queries.user_segments,
        queries.revenue_forecast,
        queries.abnormal_session_scores,
    ],
    ids=lambda query: query.__name__,
)
def test_edge_case_rows_produce_no_nulls(spark, awkward_snapshot, query):
    result_pdf = query(spark, str(awkward_snapshot)).drop("reason").toPandas()
    assert len(result_pdf) and result_pdf.notna().all(axis=None)
