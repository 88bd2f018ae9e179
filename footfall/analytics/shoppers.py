"""Shopper behaviour and conversion metrics computed from item events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import is_cart, is_purchase, is_view, all_not_null
from footfall.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    seconds_between,
    utc_date,
)
from footfall.operators import sequences
from footfall.operators.paths import find_frequent_paths
from footfall.operators.quantiles import DURATION_PERCENTILES, compute_percentiles
from footfall.operators.timeline import Timeline, nearest_non_null

_USER_ITEM_KEYS = ("user_id", "item_id")


def find_impulse_carts(events: DataFrame, within: int = MINUTE) -> DataFrame:
    """Find views immediately followed by the same shopper adding any item to the cart."""
    pairs = sequences.find_consecutive_pairs(
        events, ["user_id"], is_view(), is_cart(), within, carry=["item_id"]
    )
    return pairs.select(
        "first_seq",
        "second_seq",
        "user_id",
        "first_ts",
        "second_ts",
        "first_item_id",
        "second_item_id",
    )


def find_converting_views(events: DataFrame, within: int = HOUR) -> DataFrame:
    """Match each view to the shopper's next purchase of that item within the conversion window."""
    matches = sequences.match_next_event(
        events, _USER_ITEM_KEYS, is_view(), is_purchase(), within
    )
    return matches.where(all_not_null("second_ts")).select(
        "first_seq", "second_seq", *_USER_ITEM_KEYS, "first_ts", "second_ts"
    )


def find_abandoned_carts(events: DataFrame, within: int = DAY) -> DataFrame:
    """Find add-to-cart events with no matching purchase before ``deadline_ts``."""
    carts = sequences.find_unmatched_events(
        events, _USER_ITEM_KEYS, is_cart(), is_purchase(), within
    )
    return carts.select(
        F.col("first_seq").alias("seq"),
        *_USER_ITEM_KEYS,
        F.col("first_ts").alias("cart_ts"),
        add_seconds("first_ts", within).alias("deadline_ts"),
    )


def conversion_funnel(events: DataFrame, within: int = DAY) -> DataFrame:
    """Compute the daily view-cart-purchase funnel from each shopper's first view of an item.

    The steps must occur in that order, less than ``within`` seconds after the first view.
    """
    sort_key = F.struct("ts", "seq")
    timeline = (
        Timeline.of(
            events.where(is_view() | is_cart() | is_purchase()), _USER_ITEM_KEYS
        )
        .after(buy_ts=nearest_non_null(F.when(is_purchase(), F.col("ts"))))
        .after(cart=nearest_non_null(F.when(is_cart(), F.struct("ts", "buy_ts"))))
    )
    first_views = (
        timeline.rows.where(is_view())
        .groupBy(*_USER_ITEM_KEYS)
        .agg(F.min("ts").alias("view_ts"), F.min_by("cart", sort_key).alias("cart"))
    )
    return (
        first_views.groupBy(utc_date("view_ts").alias("view_date"))
        .agg(
            F.count("*").alias("viewed"),
            F.count_if(seconds_between("view_ts", "cart.ts") < within).alias("carted"),
            F.count_if(seconds_between("view_ts", "cart.buy_ts") < within).alias(
                "bought"
            ),
        )
        .withColumn("conversion", F.col("bought") / F.col("viewed"))
    )


def summarize_sessions(events: DataFrame, gap: int = 30 * MINUTE) -> DataFrame:
    """Summarize each shopper's sessions, which end after more than ``gap`` seconds of inactivity."""
    return (
        sequences.with_session_start(events, ["user_id"], gap)
        .groupBy("user_id", "start_ts")
        .agg(
            F.max("ts").alias("end_ts"),
            F.count("*").alias("event_count"),
            F.count_if(is_view()).alias("views"),
            F.count_if(is_purchase()).alias("purchases"),
            F.count_distinct("item_id").alias("distinct_items"),
        )
    )


def compute_dwell_time_percentiles(
    events: DataFrame, within: int = 30 * MINUTE
) -> DataFrame:
    """Compute per-category percentiles of dwell time, from a view to the shopper's next event.

    Dwell times of ``within`` seconds or more are treated as exits and excluded. With so few possible
    values, a histogram is smaller than a sketch and gives exact percentiles.
    """
    dwell_times = (
        Timeline.of(events, ["user_id"])
        .after(next_ts=nearest_non_null(F.col("ts")))
        .rows.withColumn("dwell", seconds_between("ts", "next_ts"))
        .where(is_view() & all_not_null("category_id") & (F.col("dwell") < within))
    )
    count_conditions = {"dwell_count": F.lit(True)}
    return compute_percentiles(
        dwell_times, ["category_id"], "dwell", DURATION_PERCENTILES, count_conditions
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of shoppers grouped by first active date."""
    active_days = events.where(all_not_null("user_id")).select(
        "user_id", utc_date("ts").alias("date")
    )
    cohort_activity = (
        active_days.distinct()
        .withColumn("cohort_date", F.min("date").over(Window.partitionBy("user_id")))
        .groupBy("cohort_date", F.datediff("date", "cohort_date").alias("day_offset"))
        .agg(F.count("*").alias("active_users"))
    )
    # The whole cohort is active on day 0, so the maximum daily count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return cohort_activity.withColumns(
        {"cohort_size": cohort_size, "retention": F.col("active_users") / cohort_size}
    )


def traffic_rollup(events: DataFrame) -> DataFrame:
    """Aggregate views, visitors, purchases and buyers by day and category, with all subtotals."""
    sum_exprs = (F.sum("views").alias("views"), F.sum("purchases").alias("purchases"))
    day = "event_date"
    category = "category_id"
    user = "user_id"
    by_day = F.grouping(day) == 0
    by_category = F.grouping(category) == 0
    grain = (
        F.when(by_day & by_category, "day_category")
        .when(by_day, "day")
        .when(by_category, "category")
        .otherwise("total")
    )
    user_totals = (
        events.where((is_view() | is_purchase()) & all_not_null(category))
        .select(
            utc_date("ts").alias(day),
            category,
            user,
            is_view().cast("int").alias("views"),
            is_purchase().cast("int").alias("purchases"),
        )
        .groupingSets(
            [(day, category, user), (day, user), (category, user), (user,)],
            day,
            category,
            user,
        )
        .agg(grain.alias("grain"), *sum_exprs)
    )
    return (
        user_totals.groupBy("grain", day, category)
        .agg(
            F.count_if(all_not_null(user) & (F.col("views") > 0)).alias("visitors"),
            F.count_if(all_not_null(user) & (F.col("purchases") > 0)).alias("buyers"),
            *sum_exprs,
        )
        .select("grain", day, category, "views", "visitors", "purchases", "buyers")
    )


def find_frequent_browse_paths(
    events: DataFrame, min_count: int = 5, min_support: float = 0.005
) -> DataFrame:
    """Find frequent category sequences in shoppers' daily views, such as ``12>7>40``."""
    views = events.where(is_view()).withColumn("date", utc_date("ts"))
    return find_frequent_paths(
        views, ["user_id", "date"], "category_id", min_count, min_support
    ).select(
        F.array_join(F.col("path").cast("array<string>"), ">").alias("path"),
        F.size("path").alias("path_length"),
        "support",
    )
