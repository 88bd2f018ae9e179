"""Tests for model quality on holdout data and for data leakage into training."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.jobs import learning
from footfall.models import anomalies, classifier, forecast, recommendations, segments
from footfall.plans.models import HOLD_OUT
from footfall.sources.warehouse import Warehouse
from tests.comparison import connect
from tests.rows import events, make_paths, collect_tuples, table

CUTOFF = (HOLD_OUT - date(1970, 1, 1)).days * 86400
ITEM_SCHEMA = "user_id bigint, item_id bigint, category_id int, behavior string"


@pytest.fixture(scope="module")
def feeds(spark, data_dir):
    return Warehouse(spark, f"{data_dir}/sf0.01")


@pytest.fixture
def duck(feeds):
    with connect(feeds.folder) as connection:
        yield connection


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    score_diffs = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def export_query(connection, sql, path):
    connection.sql(sql).write_parquet(str(path))
    return str(path)


def test_takeover_scores(spark, feeds, duck, tmp_path):
    paths = make_paths(tmp_path / "full", "model", "output", "quality")
    logins_path = feeds.path("login_events")
    reviews_path = feeds.path("account_reviews")
    scores_df = learning.train_takeover_model(
        spark, logins_path, reviews_path, HOLD_OUT, **paths
    )
    duck.register("scores", scores_df.toArrow())
    labeled_pdf = duck.sql(
        "SELECT score, arg_max(taken_over, review_id) AS label FROM scores JOIN account_reviews "
        f"USING (user_id, login_date) WHERE login_date >= '{HOLD_OUT}' AND taken_over IS NOT NULL "
        "GROUP BY user_id, login_date, score"
    ).df()
    auc = area_under_curve(labeled_pdf.label, labeled_pdf.score)
    assert auc >= 0.9
    assert spark.read.parquet(paths["quality"]).first().auc == pytest.approx(auc)

    rescored_df = learning.score_takeovers(
        spark, logins_path, paths["model"], str(tmp_path / "again")
    )
    assert collect_tuples(rescored_df) == collect_tuples(scores_df)

    train_scores_df = learning.train_takeover_model(
        spark,
        export_query(
            duck, f"FROM login_events WHERE event_time < {CUTOFF}", tmp_path / "logins"
        ),
        export_query(
            duck,
            f"FROM account_reviews WHERE login_date < '{HOLD_OUT}'",
            tmp_path / "judged",
        ),
        HOLD_OUT,
        **make_paths(tmp_path / "past", "model", "output", "quality"),
    )
    assert collect_tuples(train_scores_df) == collect_tuples(
        scores_df.where(F.col("login_date") < HOLD_OUT)
    )


def test_purchase_propensity(spark, feeds, duck, tmp_path):
    train_path = export_query(
        duck, f"FROM item_events WHERE event_time < {CUTOFF}", tmp_path / "events"
    )
    paths = make_paths(tmp_path / "full", "model", "output", "quality")
    scores_df = learning.train_propensity_model(
        spark, feeds.path("item_events"), HOLD_OUT, **paths
    )
    purchases_pdf = duck.sql(
        f"FROM item_events WHERE behavior = 'buy' AND event_time >= {CUTOFF}"
    ).df()
    scores_pdf = scores_df.toPandas()
    auc = area_under_curve(
        scores_pdf.user_id.isin(purchases_pdf.user_id.dropna()), scores_pdf.score
    )
    assert auc >= 0.75
    assert spark.read.parquet(paths["quality"]).first().auc == pytest.approx(auc)

    paths = make_paths(tmp_path / "past", "model", "output", "quality")
    learning.train_propensity_model(spark, train_path, HOLD_OUT, **paths)
    rescored_df = learning.score_propensity(
        spark, train_path, HOLD_OUT, paths["model"], paths["output"]
    )
    assert collect_tuples(rescored_df) == collect_tuples(scores_df)


def test_classifier_predicts_even_odds_without_training_data(spark):
    df = spark.range(2).selectExpr("array(double(id), 1D) AS features", "true AS label")
    model = classifier.fit(df.limit(0), feature_count=2, regularization=0.1)
    assert collect_tuples(classifier.with_score(df, model), "score") == [(0.5,), (0.5,)]


def test_recommendations_beat_popularity_baseline(spark, feeds, duck, tmp_path):
    paths = make_paths(tmp_path, "output", "quality")
    recommendations_df = learning.recommend_items(
        spark, feeds.path("item_events"), HOLD_OUT, **paths
    )
    views = duck.sql(
        f"SELECT DISTINCT user_id, item_id, event_time < {CUTOFF} FROM item_events "
        "WHERE behavior = 'pv' AND user_id + item_id + event_time IS NOT NULL"
    ).fetchall()
    train_pairs = {(user, item) for user, item, is_train in views if is_train}
    holdout_pairs = {(user, item) for user, item, is_train in views if not is_train}
    viewer_counts = Counter(item for _, item in train_pairs)
    popular_items = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))
    baseline = {
        pair
        for user in {user for user, _ in train_pairs}
        for pair in [
            (user, item) for item in popular_items if (user, item) not in train_pairs
        ][:10]
    }
    recommended = set(collect_tuples(recommendations_df, "user_id", "item_id"))
    assert len(recommended) == len(baseline) and not recommended & train_pairs
    hits = (len(recommended & holdout_pairs), len(baseline & holdout_pairs))
    assert hits[0] > hits[1]
    assert collect_tuples(spark.read.parquet(paths["quality"])) == [hits]


def test_recommendations_match_brute_force_scoring(spark, as_if_huge):
    rng = random.Random(0)
    category = {item: rng.choice([1, 1, 2, 3, None]) for item in range(40)}
    user_items = {
        user: rng.sample(range(40), rng.choice([1, 3, 8, 38, 40])) for user in range(25)
    }
    rows = [
        (user, item, category[item], "pv", 5)
        for user in user_items
        for item in user_items[user] * 2
    ]
    viewer_counts = Counter(item for viewed in user_items.values() for item in viewed)
    category_totals = Counter(category[item] for item in viewer_counts.elements())

    def score(user, item):
        affinity = sum(category[other] == category[item] for other in user_items[user])
        return viewer_counts[item] * (
            affinity / category_totals[category[item]] + 15 / viewer_counts.total()
        )

    scored_df = recommendations.score_candidates(
        events(spark, ITEM_SCHEMA, rows), HOLD_OUT, n=4, prior=15
    )
    actual_scores = defaultdict(list)
    for user, _, item, value in collect_tuples(
        recommendations.rank_top_candidates(scored_df, 4)
    ):
        assert item not in user_items[user] and value == pytest.approx(
            score(user, item)
        )
        actual_scores[user].append(value)
    for user, viewed in user_items.items():
        all_scores = sorted(
            (score(user, item) for item in viewer_counts if item not in viewed)
        )
        assert actual_scores[user] == pytest.approx(all_scores[::-1][:4])


def test_candidates_are_bounded_for_shopper_with_many_categories(spark):
    rows = [(1, item, item % 10, "pv", 5) for item in range(50)]
    rows += [(2, item, item, "pv", 5) for item in range(10)]
    scored_df = recommendations.score_candidates(
        events(spark, ITEM_SCHEMA, rows), HOLD_OUT, n=3
    )
    assert collect_tuples(scored_df, "user_id", "item_id", "is_popular") == [
        (2, item, is_popular) for item in (10, 11, 12) for is_popular in (False, True)
    ]


def test_segments_converge_with_low_within_cluster_variance(spark, feeds, tmp_path):
    paths = make_paths(tmp_path, "output", "centres")
    shoppers_pdf = learning.segment_shoppers(
        spark, feeds.path("item_events"), **paths
    ).toPandas()
    points = np.log1p(shoppers_pdf[list(segments.COUNT_COLUMNS)].to_numpy())
    labels = shoppers_pdf.segment.values
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * points.var(
        axis=0
    ).sum() * len(points)
    stored_centroids = np.array(collect_tuples(spark.read.parquet(paths["centres"])))
    np.testing.assert_allclose(
        stored_centroids[:, 1:], np.c_[np.bincount(labels), centroids]
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_feature_vectors_get_separate_segments(spark, kinds):
    schema = ", ".join(
        f"{name} bigint" for name in ("user_id", *segments.COUNT_COLUMNS)
    )
    rows = [(user, 3 ** min(user, kinds - 1), 0, 0, 0) for user in range(50)]
    segmented_df = segments.with_segment(table(spark, schema, rows))
    assert set(collect_tuples(segmented_df, "views", "segment")) == {
        (3**segment, segment) for segment in range(kinds)
    }


def test_forecast_beats_mean_baseline_without_data_leakage(feeds, duck):
    forecast_df = forecast.category_views(feeds.item_events(), HOLD_OUT)
    rows = collect_tuples(forecast_df)
    view_events = duck.sql(
        f"SELECT category_id, (event_time - {CUTOFF}) / 3600 FROM item_events "
        "WHERE behavior = 'pv' AND category_id + event_time IS NOT NULL"
    ).fetchall()
    recent_counts = Counter(
        category for category, hour in view_events if -264 <= hour < 0
    )
    actual_counts = Counter(
        (category, CUTOFF + hour // 1 * 3600) for category, hour in view_events
    )
    assert len(rows) == 72 * len(
        {category for category, hour in view_events if hour < 0}
    )
    assert all(
        views == actual_counts[category, start] for category, start, _, views in rows
    )
    model_error = sum((predicted - views) ** 2 for _, _, predicted, views in rows)
    baseline_error = sum(
        (recent_counts[category] / 264 - views) ** 2 for category, _, _, views in rows
    )
    assert model_error < baseline_error

    train_df = feeds.item_events().where(F.unix_seconds("ts") < CUTOFF)
    assert collect_tuples(
        forecast.category_views(train_df, HOLD_OUT).drop("actual")
    ) == [r[:3] for r in rows]


def test_crawler_and_password_sprayer_rank_as_top_anomalies(spark):
    # Synthetic traffic: many ordinary clients, one crawler and one password sprayer.
    rng = random.Random(0)
    clients = [f"198.51.100.{host}" for host in range(200)]
    requests = [
        (ip, "GET", rng.choice(["/", "/cart", "/app.js"]), rng.randrange(600))
        for ip in clients
        for _ in range(rng.randrange(1, 9))
    ]
    requests += [("crawler", "GET", f"/item/{i}", i) for i in range(300)]
    logins = [
        (ip, user, rng.choice(["success", "error"]), 5)
        for user, ip in enumerate(clients)
    ]
    logins += [
        (ip, user, "error", 7)
        for user in range(60)
        for ip in ("sprayer", "unknown", None)
    ]
    features_df = anomalies.client_traits(
        events(spark, "ip string, method string, url string", requests),
        events(spark, "ip string, user_id bigint, status string", logins),
    )
    ranked = collect_tuples(
        anomalies.rank_anomalous_clients(features_df), "rank", "ip", "score"
    )
    assert [rank for rank, _, _ in ranked] == list(range(1, 203))
    assert {ip for _, ip, _ in ranked[:2]} == {"crawler", "sprayer"}
    scores = [score for _, _, score in ranked]
    assert scores == sorted(scores, reverse=True)


def test_malicious_ips_score_higher_than_benign_ips(feeds):
    scores_df = anomalies.rank_anomalous_clients(
        anomalies.client_traits(feeds.requests(), feeds.logins())
    )
    labeled_pdf = pd.read_parquet(feeds.path("address_reviews")).merge(
        scores_df.toPandas(), on="ip"
    )
    malicious_scores = labeled_pdf.score[
        labeled_pdf.verdict.isin(["sprayer", "crawler"])
    ].to_numpy()
    benign_scores = labeled_pdf.score[labeled_pdf.verdict == "ordinary"].to_numpy()
    assert (malicious_scores[:, None] > benign_scores).mean() > 0.8
