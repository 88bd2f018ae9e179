"""Forecast hourly views per category as the category's mean level times shop-wide seasonality.

Seasonality is an hour-of-day factor times a weekday/weekend factor. It is fitted on all categories
pooled together, because most have too little traffic for their own estimate.
"""

from collections.abc import Callable, Mapping
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import is_view, all_not_null
from footfall.functions.time import HOUR, start_of_day, seconds_between
from footfall.storage import materialize

HISTORY_HOURS = 264
FORECAST_HOURS = 72

# Additive smoothing shrinks factors estimated from few views towards 1.
_SMOOTHING_VIEWS = 20


def _fit_seasonality(
    hourly_totals: Mapping[int, int], cutoff: date, history_hours: int
) -> Callable[[int], float]:
    """Fit a function from an hour offset from ``cutoff`` to traffic relative to the hourly mean."""
    history = range(-history_hours, 0)
    mean_views = sum(hourly_totals.values()) / history_hours

    def hour_of_day(hour: int) -> int:
        return hour % 24

    def is_weekend(hour: int) -> bool:
        return (cutoff.weekday() + hour // 24) % 7 >= 5

    def compute_factor(hour: int, group_key: Callable[[int], int]) -> float:
        group_views = [
            hourly_totals.get(past, 0)
            for past in history
            if group_key(past) == group_key(hour)
        ]
        return (sum(group_views) + _SMOOTHING_VIEWS) / (
            mean_views * len(group_views) + _SMOOTHING_VIEWS
        )

    def combine_factors(hour: int) -> float:
        return compute_factor(hour, hour_of_day) * compute_factor(hour, is_weekend)

    scale = fmean(map(combine_factors, history))
    return lambda hour: combine_factors(hour) / scale


def category_views(
    events: DataFrame,
    cutoff: date,
    hours: int = FORECAST_HOURS,
    history_hours: int = HISTORY_HOURS,
) -> DataFrame:
    """Forecast views for ``hours`` hours from ``cutoff`` for each category viewed before it.

    ``actual`` is the number of views observed in ``events`` for each forecast hour.
    """
    hour = F.col("hour")
    hourly_views = materialize(
        events.where(is_view() & all_not_null("category_id"))
        .withColumn("hour", F.floor(seconds_between(start_of_day(cutoff), "ts") / HOUR))
        .where(hour < hours)
        .groupBy("category_id", "hour")
        .agg(F.count("*").alias("views"))
    )
    in_history = hour.between(-history_hours, -1)
    hourly_totals = dict(
        hourly_views.where(in_history).groupBy("hour").agg(F.sum("views")).collect()
    )
    seasonality = _fit_seasonality(hourly_totals, cutoff, history_hours)

    actuals = F.map_from_entries(
        F.collect_list(F.when(hour >= 0, F.struct("hour", "views")))
    )
    category_stats = hourly_views.groupBy("category_id").agg(
        (F.sum(F.when(in_history, F.col("views")).otherwise(0)) / history_hours).alias(
            "level"
        ),
        F.min("hour").alias("first_hour"),
        actuals.alias("actuals"),
    )
    factors = F.posexplode(F.lit([seasonality(offset) for offset in range(hours)]))
    return (
        category_stats.where(F.col("first_hour") < 0)
        .select("*", factors.alias("hour", "factor"))
        .select(
            "category_id",
            F.timestamp_seconds(
                F.unix_seconds(start_of_day(cutoff)) + hour * HOUR
            ).alias("hour_start"),
            (F.col("level") * F.col("factor")).alias("forecast"),
            F.coalesce(
                F.try_element_at("actuals", hour.cast("bigint")), F.lit(0)
            ).alias("actual"),
        )
    )
