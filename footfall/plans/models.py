"""Named queries that train models. Data from ``HOLD_OUT`` onward is used only for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import learning
from footfall.models import anomalies, forecast
from footfall.plans.workspace import create_output_paths
from footfall.sources.warehouse import Warehouse

HOLD_OUT = date(2025, 2, 28)


def account_takeover_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Predict the takeover probability for each account and day."""
    feeds = Warehouse(spark, warehouse)
    return learning.train_takeover_model(
        spark,
        feeds.path("login_events"),
        feeds.path("account_reviews"),
        HOLD_OUT,
        **create_output_paths(spark, "model", "output", "quality"),
    )


def purchase_propensity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Predict the probability that each known shopper makes a purchase in the next three days."""
    source = Warehouse(spark, warehouse).path("item_events")
    paths = create_output_paths(spark, "model", "output", "quality")
    return learning.train_propensity_model(spark, source, HOLD_OUT, **paths)


def item_recommendations(spark: SparkSession, warehouse: str) -> DataFrame:
    """Generate ten personalized item recommendations per shopper."""
    source = Warehouse(spark, warehouse).path("item_events")
    return learning.recommend_items(
        spark, source, HOLD_OUT, **create_output_paths(spark, "output", "quality")
    )


def shopper_segments(spark: SparkSession, warehouse: str) -> DataFrame:
    """Cluster shoppers into five segments and return each shopper's activity and segment."""
    source = Warehouse(spark, warehouse).path("item_events")
    return learning.segment_shoppers(
        spark, source, **create_output_paths(spark, "output", "centres")
    )


def category_view_forecast(spark: SparkSession, warehouse: str) -> DataFrame:
    """Forecast hourly views per category for the next three days, alongside the actual counts."""
    return forecast.category_views(Warehouse(spark, warehouse).item_events(), HOLD_OUT)


def client_anomaly_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank client IP addresses by the anomaly score of their web and login traffic."""
    feeds = Warehouse(spark, warehouse)
    return anomalies.rank_anomalous_clients(
        anomalies.client_traits(feeds.requests(), feeds.logins())
    )
