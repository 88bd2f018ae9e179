"""Approximate audience metrics using mergeable sketches of bounded size.

Distinct users are tracked in theta sketches. A merged sketch retains the smallest hashes of its set,
so the estimate depends only on the set of users, not on row order, duplicates or partitioning.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.analytics.items import DEFAULT_WINDOW, page_views
from footfall.functions.events import all_not_null
from footfall.functions.time import SlidingWindow, utc_date
from footfall.operators.sliding import per_slide, explode_windows

# 2**13 hashes per sketch: 64 KB, with a standard error of about 1.1%.
LG_NOMINAL_ENTRIES = 13


def estimate_window_visitors(
    events: DataFrame,
    window: SlidingWindow = DEFAULT_WINDOW,
    lg_entries: int = LG_NOMINAL_ENTRIES,
) -> DataFrame:
    """Estimate distinct viewers per window by merging per-slide sketches."""
    slide_sketches = per_slide(
        page_views(events).where(all_not_null("user_id")),
        [],
        window,
        views=F.count("*"),
        viewers=F.theta_sketch_agg("user_id", lg_entries),
    )
    return (
        explode_windows(slide_sketches, window)
        .groupBy("window_end")
        .agg(
            F.sum("views").alias("view_count"),
            F.theta_sketch_estimate(F.theta_union_agg("viewers", lg_entries)).alias(
                "visitors_estimate"
            ),
        )
    )


def build_daily_audience_sketches(
    events: DataFrame, lg_entries: int = LG_NOMINAL_ENTRIES
) -> DataFrame:
    """Compute a ``views`` count and a ``viewers`` sketch per category and day."""
    return (
        page_views(events)
        .where(all_not_null("user_id", "category_id"))
        .groupBy("category_id", utc_date("ts").alias("view_date"))
        .agg(
            F.count("*").alias("views"),
            F.theta_sketch_agg("user_id", lg_entries).alias("viewers"),
        )
    )


def merge_audience_sketches(
    sketches: DataFrame, lg_entries: int = LG_NOMINAL_ENTRIES
) -> DataFrame:
    """Merge partial view counts and sketches into one row per category and day."""
    return sketches.groupBy("category_id", "view_date").agg(
        F.sum("views").alias("views"),
        F.theta_union_agg("viewers", lg_entries).alias("viewers"),
    )


def estimate_weekly_reach(
    sketches: DataFrame, lg_entries: int = LG_NOMINAL_ENTRIES
) -> DataFrame:
    """Estimate trailing seven-day distinct viewers for each category and day with views."""
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("category_id", F.date_add("view_date", "age").alias("view_date"))
        .agg(
            F.sum("views").alias("week_views"),
            F.theta_sketch_estimate(F.theta_union_agg("viewers", lg_entries)).alias(
                "reach_estimate"
            ),
            (F.min("age") == 0).alias("is_active"),
        )
        .where("is_active")
        .drop("is_active")
    )


def find_daily_heavy_hitters(
    events: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find items with at least ``share`` of a day's views, without exact per-item counts.

    The estimation error is at most ``tolerance`` of the day's views, and no item below
    ``share - tolerance`` is reported.
    """
    if not 0 < tolerance < share:
        raise ValueError("need 0 < tolerance < share")
    max_items = math.ceil(1 / (share - tolerance))
    # A frequent-items sketch with m counters has an error bound of 3.5 / m, within tolerance / 2.
    num_counters = math.ceil(8 / tolerance)
    top_k = F.call_function(
        "approx_top_k", F.col("item_id"), F.lit(max_items), F.lit(num_counters)
    )
    return (
        page_views(events)
        .where(all_not_null("item_id"))
        .groupBy(utc_date("ts").alias("view_date"))
        .agg(F.count("*").alias("day_views"), top_k.alias("top"))
        .select(
            "view_date", F.inline("top").alias("item_id", "views_estimate"), "day_views"
        )
        .where(F.col("views_estimate") >= (share - tolerance / 2) * F.col("day_views"))
    )
