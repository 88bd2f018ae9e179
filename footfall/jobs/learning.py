"""Batch jobs for model training, scoring and evaluation that read typed records and write tables.

Saved models are never overwritten: train into a new folder, then score from it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.models import (
    classifier,
    forecast,
    propensity,
    recommendations,
    segments,
    takeover,
)
from footfall.sinks.tables import write_table
from footfall.sources import records
from footfall.storage import materialize


def _load_account_day_features(spark: SparkSession, source: str) -> DataFrame:
    login_records = records.read_records(spark, source, records.LOGIN_EVENTS_SCHEMA)
    return takeover.build_account_day_features(
        records.filter_valid_events(login_records, "user_id")
    )


def train_takeover_model(
    spark: SparkSession,
    source: str,
    verdicts: str,
    cutoff: date,
    model: str,
    output: str,
    quality: str,
) -> DataFrame:
    """Train and save a takeover model on labels before the cutoff, and score every account-day.

    The quality table evaluates the scores against the holdout labels from the cutoff onward.
    """
    features = materialize(_load_account_day_features(spark, source))
    reviews = records.read_records(spark, verdicts, records.ACCOUNT_REVIEWS_SCHEMA)
    fitted_model = takeover.train(features, reviews, cutoff)
    fitted_model.save(model)
    scores = write_table(classifier.with_score(features, fitted_model), output)
    write_table(takeover.evaluate_holdout(scores, reviews, cutoff), quality)
    return scores


def score_takeovers(
    spark: SparkSession, source: str, model: str, output: str
) -> DataFrame:
    """Score every account-day in the login records with a saved takeover model."""
    fitted_model = classifier.Model.load(model)
    return write_table(
        classifier.with_score(_load_account_day_features(spark, source), fitted_model),
        output,
    )


def train_propensity_model(
    spark: SparkSession,
    source: str,
    cutoff: date,
    model: str,
    output: str,
    quality: str,
    days: int = propensity.HORIZON_DAYS,
) -> DataFrame:
    """Train and save a purchase propensity model on events before the cutoff, and score shoppers.

    The quality table evaluates the scores against purchases in the given number of days starting
    at the cutoff.
    """
    events = records.read_item_events(spark, source)
    fitted_model = propensity.train(events, cutoff, days)
    fitted_model.save(model)
    scores = write_table(
        classifier.with_score(
            propensity.build_shopper_features(events, cutoff), fitted_model
        ),
        output,
    )
    write_table(
        classifier.evaluate_auc(
            propensity.with_purchase_label(scores, events, cutoff, days)
        ),
        quality,
    )
    return scores


def score_propensity(
    spark: SparkSession, source: str, cutoff: date, model: str, output: str
) -> DataFrame:
    """Score every shopper seen before the cutoff with a saved propensity model."""
    features = propensity.build_shopper_features(
        records.read_item_events(spark, source), cutoff
    )
    return write_table(
        classifier.with_score(features, classifier.Model.load(model)), output
    )


def recommend_items(
    spark: SparkSession,
    source: str,
    cutoff: date,
    output: str,
    quality: str,
    top: int = recommendations.NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend unseen items to every shopper with a view before the cutoff.

    The quality table compares the recommendations' holdout hits against a popularity baseline.
    """
    events = records.read_item_events(spark, source)
    candidates = materialize(recommendations.score_candidates(events, cutoff, top))
    top_candidates = write_table(
        recommendations.rank_top_candidates(candidates, top), output
    )
    write_table(
        recommendations.evaluate_hits(top_candidates, candidates, events, cutoff),
        quality,
    )
    return top_candidates


def segment_shoppers(
    spark: SparkSession,
    source: str,
    output: str,
    centres: str,
    count: int = segments.NUM_SEGMENTS,
) -> DataFrame:
    """Cluster shoppers by their activity, and write each segment's centroid and size."""
    action_counts = segments.count_shopper_actions(
        records.read_item_events(spark, source)
    )
    segmented = write_table(segments.with_segment(action_counts, count), output)
    write_table(segments.compute_centroids(segmented), centres)
    return segmented


def forecast_category_views(
    spark: SparkSession,
    source: str,
    cutoff: date,
    output: str,
    hours: int = forecast.FORECAST_HOURS,
    history_hours: int = forecast.HISTORY_HOURS,
) -> DataFrame:
    """Forecast hourly views per category, starting at the cutoff."""
    events = records.read_item_events(spark, source)
    return write_table(
        forecast.category_views(events, cutoff, hours, history_hours), output
    )
