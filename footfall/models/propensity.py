"""Purchase propensity: the probability that a known shopper buys within the next few days."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import (
    is_cart,
    is_favourite,
    is_purchase,
    is_view,
    all_not_null,
)
from footfall.functions.time import DAY, start_of_day, seconds_between
from footfall.models import classifier
from footfall.storage import materialize

HORIZON_DAYS = 3

_REGULARIZATION = 0.003
# An event's recency weight decays to 1/e after this many days.
_DECAY_DAYS = 1.5


def _build_daily_aggregates() -> dict[str, Column]:
    recency_weight = F.exp(-F.col("age") / _DECAY_DAYS)
    return {
        "views": F.count_if(is_view()),
        "favourites": F.count_if(is_favourite()),
        "carts": F.count_if(is_cart()),
        "purchases": F.count_if(is_purchase()),
        "recent_carts": F.sum(F.when(is_cart(), recency_weight).otherwise(0)),
        "active_days": F.lit(1),
    }


def build_shopper_features(events: DataFrame, cutoff: date) -> DataFrame:
    """Compute ``past_events`` and ``features`` for every shopper seen before ``cutoff``."""
    aggregates = _build_daily_aggregates()
    daily_stats = (
        events.where(all_not_null("user_id") & (F.col("ts") < start_of_day(cutoff)))
        .withColumn("age", seconds_between("ts", start_of_day(cutoff)) / DAY)
        .groupBy("user_id", F.ceil("age"))
        .agg(
            F.count("*").alias("events"),
            F.min("age").alias("age"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
    )
    features = F.array(
        F.log1p(F.min("age")), *(F.log1p(F.sum(name)) for name in aggregates)
    )
    return daily_stats.groupBy("user_id").agg(
        F.sum("events").alias("past_events"), features.alias("features")
    )


def with_purchase_label(
    shoppers: DataFrame, events: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Add ``label``: whether the shopper purchased in the ``horizon_days`` starting at ``cutoff``."""
    start = start_of_day(cutoff)
    end = start_of_day(cutoff + timedelta(horizon_days))
    purchases = events.where(
        is_purchase() & (F.col("ts") >= start) & (F.col("ts") < end)
    )
    buyers = purchases.select("user_id", F.lit(True).alias("label")).distinct()
    return shoppers.join(buyers, "user_id", "left").fillna(False, "label")


def train(
    events: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> classifier.Model:
    """Fit on labels from the ``horizon_days`` before ``cutoff`` and features from earlier events."""
    feature_cutoff = cutoff - timedelta(horizon_days)
    examples = with_purchase_label(
        build_shopper_features(events, feature_cutoff),
        events,
        feature_cutoff,
        horizon_days,
    )
    return classifier.fit(
        materialize(examples), 1 + len(_build_daily_aggregates()), _REGULARIZATION
    )
