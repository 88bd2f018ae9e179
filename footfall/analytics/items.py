"""Item popularity metrics and rankings computed from item events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import is_view, all_not_null
from footfall.functions.time import HOUR, MINUTE, SlidingWindow, period_index
from footfall.operators.ranking import rank_levels, top_n, top_n_per_window
from footfall.operators.sequences import find_consecutive_pairs
from footfall.operators.sliding import (
    WeightedInterval,
    event_count_intervals,
    distinct_count_intervals,
    per_slide,
    sum_overlapping_intervals,
    window_counts,
)
from footfall.operators.timeline import Timeline, nearest_non_null, total

DEFAULT_WINDOW = SlidingWindow(HOUR, 5 * MINUTE)
TOP_N_ITEMS = 3


def page_views(events: DataFrame) -> DataFrame:
    """Filter events to page views."""
    return events.where(is_view())


def count_item_views(
    events: DataFrame, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count views per item and window."""
    return window_counts(page_views(events), ["item_id"], window)


def rank_top_items(
    events: DataFrame, window: SlidingWindow = DEFAULT_WINDOW, n: int = TOP_N_ITEMS
) -> DataFrame:
    """Rank the most viewed items in each window."""
    return top_n_per_window(page_views(events), "item_id", window, n)


def rank_top_items_per_category(
    events: DataFrame, window: SlidingWindow = DEFAULT_WINDOW, n: int = TOP_N_ITEMS
) -> DataFrame:
    """Rank the most viewed items per category, using the category recorded on each view."""
    count_intervals = event_count_intervals(
        page_views(events), ["category_id", "item_id"], window
    )
    return rank_levels(
        count_intervals, window, "view_count", "item_id", n, within=["category_id"]
    )


def rank_top_items_by_viewers(
    events: DataFrame, window: SlidingWindow = DEFAULT_WINDOW, n: int = TOP_N_ITEMS
) -> DataFrame:
    """Rank items by distinct ``viewers``, so page reloads cannot inflate an item's rank."""
    count_intervals = distinct_count_intervals(
        page_views(events), ["item_id"], "user_id", window
    )
    return rank_levels(count_intervals, window, "members", "item_id", n).select(
        "window_end", "rank", "item_id", F.col("members").alias("viewers"), "view_count"
    )


def trending_items(
    events: DataFrame, window: SlidingWindow = DEFAULT_WINDOW, n: int = TOP_N_ITEMS
) -> DataFrame:
    """Rank items by their ``gain`` in views over the preceding non-overlapping window."""
    shift, remainder = divmod(window.size, window.slide)
    if remainder:
        raise ValueError("the window size must be a multiple of the slide")
    first = F.col("first")
    last = F.col("last")
    views = F.col("views")
    count_intervals = sum_overlapping_intervals(
        per_slide(page_views(events), ["item_id"], window, views=F.count("*")),
        ["item_id"],
        WeightedInterval(first, last, {"view_count": views}),
        WeightedInterval(first + shift, last + shift, {"previous_count": views}),
    ).withColumn("gain", F.col("view_count") - F.col("previous_count"))
    return rank_levels(
        count_intervals.where(F.col("gain") > 0), window, "gain", "item_id", n
    )


def find_ranking_streaks(
    ranking: DataFrame, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Summarize each item's streaks of consecutive windows in a top-N ``ranking``."""
    row_number = F.row_number().over(
        Window.partitionBy("item_id").orderBy("window_end")
    )
    return (
        ranking.withColumn(
            "streak", period_index("window_end", window.slide) - row_number
        )
        .groupBy("item_id", "streak")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            F.count("*").alias("window_count"),
            F.min("rank").alias("best_rank"),
            F.max("view_count").alias("peak_views"),
        )
        .drop("streak")
    )


def rank_next_viewed_items(
    events: DataFrame, within: int = 30 * MINUTE, n: int = TOP_N_ITEMS
) -> DataFrame:
    """For each item, rank the other items viewed immediately after it by distinct ``shoppers``."""
    views = page_views(events).where(all_not_null("item_id"))
    any_view = F.lit(True)
    transitions = (
        find_consecutive_pairs(
            views, ["user_id"], any_view, any_view, within, carry=["item_id"]
        )
        .withColumnsRenamed(
            {"first_item_id": "item_id", "second_item_id": "next_item_id"}
        )
        .where(F.col("item_id") != F.col("next_item_id"))
        .groupBy("item_id", "next_item_id")
        .agg(F.count_distinct("user_id").alias("shoppers"), F.count("*").alias("moves"))
    )
    return top_n(transitions, ["item_id"], "shoppers", "next_item_id", n)


def category_versions(events: DataFrame) -> DataFrame:
    """Build each item's SCD Type 2 category history, with a new ``version`` per category change.

    A version is valid from its first event until the first event of the next version, if any.

    To resume from a known version, an item's input may start at that version's first event. That
    row must hold the version number in ``resumed_version`` and the item's event count from that row
    onward in ``events_from_here``. Counted events absent from the input are attributed to the
    resumed version.
    """
    missing_cols = [
        c for c in ("resumed_version", "events_from_here") if c not in events.columns
    ]
    events = events.withColumns(dict.fromkeys(missing_cols, F.lit(None).cast("int")))
    change_flag = (~F.col("category_id").eqNullSafe(F.col("previous"))).cast("int")
    version_increment = F.coalesce("resumed_version", change_flag)
    timeline = (
        Timeline.of(events.where(all_not_null("category_id")), ["item_id"])
        .before(previous=nearest_non_null(F.col("category_id")))
        .before(earlier_changes=total(version_increment))
        .after(
            valid_to=nearest_non_null(F.when(change_flag == 1, F.col("ts"))),
            later_rows=total(F.lit(1)),
        )
    )
    version = (
        (F.col("earlier_changes") + version_increment).cast("int").alias("version")
    )
    row_weight = F.coalesce(F.col("events_from_here") - F.col("later_rows"), F.lit(1))
    return timeline.rows.groupBy("item_id", version, "category_id").agg(
        F.min("ts").alias("valid_from"),
        # A duplicate of the version's first row may treat that row as the next version's start.
        F.min(F.when(change_flag == 1, F.col("valid_to"))).alias("valid_to"),
        F.sum(row_weight).alias("event_count"),
    )
