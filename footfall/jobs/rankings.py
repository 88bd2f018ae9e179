"""Jobs that rank items, URLs and IP addresses from raw text files and write tables or reports."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import items, web
from footfall.analytics.items import DEFAULT_WINDOW, TOP_N_ITEMS
from footfall.analytics.web import LAST_MINUTE, TOP_N_URLS
from footfall.functions.time import SlidingWindow
from footfall.jobs.ingest import load_valid_item_events, load_valid_requests
from footfall.sinks.reports import prepare_text_output, render_reports
from footfall.sinks.tables import write_table
from footfall.storage import materialize


def hot_items(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    size: int = DEFAULT_WINDOW.size,
    slide: int = DEFAULT_WINDOW.slide,
    top: int = TOP_N_ITEMS,
    strict: bool = False,
) -> DataFrame:
    """Read item event files and write the most viewed items per sliding window to a table."""
    events = load_valid_item_events(spark, source, quarantine, strict)
    return write_table(
        items.rank_top_items(events, SlidingWindow(size, slide), top), output
    )


def hot_items_report(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    zone: str = "UTC",
    size: int = DEFAULT_WINDOW.size,
    slide: int = DEFAULT_WINDOW.slide,
    top: int = TOP_N_ITEMS,
    strict: bool = False,
) -> DataFrame:
    """Write the item ranking as one text block per window, using the given time zone."""
    events = load_valid_item_events(spark, source, quarantine, strict)
    ranking = items.rank_top_items(events, SlidingWindow(size, slide), top)
    reports = materialize(render_reports(ranking, "item_id", zone))
    write_table(prepare_text_output(reports), output, file_format="text")
    return reports


def hot_urls(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    zone: str = "UTC",
    size: int = LAST_MINUTE.size,
    slide: int = LAST_MINUTE.slide,
    top: int = TOP_N_URLS,
    strict: bool = False,
) -> DataFrame:
    """Read web logs and write the most requested URLs per sliding window to a table."""
    requests = load_valid_requests(spark, source, quarantine, zone, strict)
    return write_table(
        web.rank_top_urls(requests, SlidingWindow(size, slide), top), output
    )


def hot_urls_report(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    zone: str = "UTC",
    size: int = LAST_MINUTE.size,
    slide: int = LAST_MINUTE.slide,
    top: int = TOP_N_URLS,
    strict: bool = False,
) -> DataFrame:
    """Write the URL ranking as one text block per window, using the log's time zone."""
    requests = load_valid_requests(spark, source, quarantine, zone, strict)
    ranking = web.rank_top_urls(requests, SlidingWindow(size, slide), top)
    reports = materialize(render_reports(ranking, "url", zone))
    write_table(prepare_text_output(reports), output, file_format="text")
    return reports


def hot_ips(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    zone: str = "UTC",
    size: int = LAST_MINUTE.size,
    slide: int = LAST_MINUTE.slide,
    top: int = TOP_N_URLS,
    strict: bool = False,
) -> DataFrame:
    """Read web logs and write the most active client IPs per sliding window to a table."""
    requests = load_valid_requests(spark, source, quarantine, zone, strict)
    return write_table(
        web.rank_top_ips(requests, SlidingWindow(size, slide), top), output
    )
