"""Web log analytics: URL and client rankings, traffic anomalies and page navigation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import is_get
from footfall.functions.time import MINUTE, SlidingWindow, period_index, seconds_between
from footfall.functions.urls import is_static_file, strip_query_string
from footfall.operators import graphs
from footfall.operators.lateness import count_missed_windows, with_max_event_time
from footfall.operators.ranking import rank_levels, top_n_per_window
from footfall.operators.sequences import find_consecutive_pairs
from footfall.operators.skew import lookup
from footfall.operators.sliding import (
    WeightedInterval,
    distinct_count_intervals,
    sum_overlapping_intervals,
    window_counts,
)
from footfall.storage import keeps_only_result, materialize

LAST_MINUTE = SlidingWindow(MINUTE, 5)
TOP_N_URLS = 5
ALLOWED_LATENESS_SECONDS = 10


def get_requests(requests: DataFrame) -> DataFrame:
    """Filter to GET requests, including those for static files."""
    return requests.where(is_get())


def count_url_requests(
    requests: DataFrame, window: SlidingWindow = LAST_MINUTE
) -> DataFrame:
    """Count GET requests per URL and window."""
    return window_counts(get_requests(requests), ["url"], window)


def rank_top_urls(
    requests: DataFrame, window: SlidingWindow = LAST_MINUTE, n: int = TOP_N_URLS
) -> DataFrame:
    """Rank the most requested URLs in each window. URLs are not normalized."""
    return top_n_per_window(get_requests(requests), "url", window, n)


def rank_top_ips(
    requests: DataFrame, window: SlidingWindow = LAST_MINUTE, n: int = TOP_N_URLS
) -> DataFrame:
    """Rank the client IPs with the most GET requests in each window."""
    return top_n_per_window(get_requests(requests), "ip", window, n)


def filter_page_requests(requests: DataFrame) -> DataFrame:
    """Filter to GET requests that are not for static files, and add a ``page`` column."""
    pages = get_requests(requests).withColumn("page", strip_query_string("url"))
    return pages.where(~is_static_file(F.col("page")))


def hot_pages(
    requests: DataFrame, window: SlidingWindow = LAST_MINUTE, n: int = TOP_N_URLS
) -> DataFrame:
    """Rank the most viewed pages in each window, with the distinct IP count as ``addresses``."""
    intervals = distinct_count_intervals(
        filter_page_requests(requests), ["page"], "ip", window
    )
    ranking = rank_levels(intervals, window, "view_count", "page", n)
    return ranking.withColumnRenamed("members", "addresses")


def detect_traffic_spikes(
    requests: DataFrame,
    min_requests: int = 5,
    factor: int = 4,
    baseline_minutes: int = 10,
) -> DataFrame:
    """Flag minutes in which a URL's request count reaches ``factor`` times its trailing mean."""
    minute, count = F.col("minute"), F.col("count")
    intervals = sum_overlapping_intervals(
        get_requests(requests)
        .groupBy("url", period_index("ts", MINUTE).alias("minute"))
        .count(),
        ["url"],
        WeightedInterval(minute, minute, {"view_count": count}),
        WeightedInterval(minute + 1, minute + baseline_minutes, {"earlier": count}),
    )
    return intervals.where(
        (F.col("view_count") >= max(min_requests, 1))
        & (F.col("view_count") * baseline_minutes >= factor * F.col("earlier"))
    ).select(
        "url",
        F.timestamp_seconds(F.col("first") * MINUTE).alias("minute_start"),
        "view_count",
        (F.col("earlier") / baseline_minutes).alias("baseline"),
    )


def detect_crawlers(
    requests: DataFrame, window: SlidingWindow = LAST_MINUTE, min_urls: int = 30
) -> DataFrame:
    """Find IPs that request at least ``min_urls`` distinct URLs in any single window."""
    return (
        distinct_count_intervals(get_requests(requests), ["ip"], "url", window)
        .where(F.col("members") >= min_urls)
        .groupBy("ip")
        .agg(
            F.sum(F.col("last") - F.col("first") + 1).alias("flagged_windows"),
            window.end(F.min("first")).alias("first_window_end"),
            window.end(F.max("last")).alias("last_window_end"),
            F.max("members").alias("peak_urls"),
        )
    )


@keeps_only_result
def late_requests(
    requests: DataFrame,
    window: SlidingWindow = LAST_MINUTE,
    lateness: int = ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """List GET requests that a streaming ranking with this ``lateness`` drops from any window."""
    return (
        get_requests(
            with_max_event_time(
                materialize(requests.select("seq", "ts", "method", "url"))
            )
        )
        .select(
            "seq",
            "url",
            "ts",
            seconds_between("ts", "newest_ts").alias("lateness_seconds"),
            count_missed_windows(window, lateness).alias("windows_missed"),
        )
        .where(F.col("windows_missed") > 0)
    )


def build_navigation_graph(
    requests: DataFrame, max_gap_seconds: int = 30 * MINUTE
) -> tuple[DataFrame, DataFrame]:
    """Return pages as nodes with numeric IDs, and page transitions as weighted edges.

    A transition is a pair of consecutive requests from the same IP for different pages, within
    ``max_gap_seconds`` of each other.
    """
    page_views = materialize(
        filter_page_requests(requests).select("ip", "ts", "seq", "page")
    )
    pages = materialize(
        page_views.groupBy("page")
        .agg(F.count("*").alias("view_count"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    any_page = F.lit(True)
    transitions = materialize(
        find_consecutive_pairs(
            page_views, ["ip"], any_page, any_page, max_gap_seconds, carry=["page"]
        )
        .where(F.col("first_page") != F.col("second_page"))
        .groupBy("first_page", "second_page")
        .agg(F.count("*").alias("weight"))
    )
    for page_col, node_col in (("first_page", "source"), ("second_page", "target")):
        node_ids = pages.select(
            F.col("page").alias(page_col), F.col("node").alias(node_col)
        )
        transitions = lookup(transitions, node_ids, [page_col]).drop(page_col)
    return pages, materialize(transitions)


@keeps_only_result
def page_importance(
    requests: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score each page by running PageRank on the observed page transitions."""
    pages, transitions = build_navigation_graph(requests)
    scores = graphs.page_rank(pages.select("node"), transitions, iterations, damping)
    return pages.join(scores, "node").select("page", "score")


@keeps_only_result
def click_depth(requests: DataFrame, home: str = "/") -> DataFrame:
    """Count the fewest observed transitions from ``home`` to each page; null if unreachable."""
    pages, transitions = build_navigation_graph(requests)
    depths = graphs.compute_hop_distances(
        pages.where(F.col("page") == home), transitions
    )
    return pages.join(depths, "node", "left").select(
        "page", F.col("depth").cast("int"), "view_count"
    )
