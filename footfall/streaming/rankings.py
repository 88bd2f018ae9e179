"""Streaming top-N rankings of items, URLs and IP addresses.

The state store holds one count per key and slide until the slide's last window closes. Closed
windows are ranked from those counts, as in the batch jobs. A late event is therefore still counted
in all of its windows that remain open.

Each window is published once, when it closes, to the ``output`` table. If a ``reports`` directory
is given, it is also written there as a text report.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics.items import DEFAULT_WINDOW, TOP_N_ITEMS
from footfall.analytics.web import LAST_MINUTE, ALLOWED_LATENESS_SECONDS, TOP_N_URLS
from footfall.functions.events import is_get, is_view
from footfall.functions.time import SlidingWindow
from footfall.operators.ranking import rank_levels
from footfall.operators.sliding import WeightedInterval, sum_overlapping_intervals
from footfall.sinks.reports import prepare_text_output, render_reports
from footfall.sinks.tables import batch_folder, read_table, write_batch
from footfall.sources.lines import parse_access_log, parse_item_lines, stream_lines
from footfall.sources.topic import DEFAULT_TOPIC, POSITION_COLUMNS, stream_topic
from footfall.streaming.event_time import (
    END_OF_TIME,
    FEED_LATENESS,
    buffer_in_state,
    with_heartbeat_watermark,
)
from footfall.streaming.feeds import line_feed, topic_feed
from footfall.streaming.job import StreamingJob
from footfall.streaming.steps import (
    Feed,
    MicroBatch,
    closed_window_late_reason,
    process_updated_groups,
)


@dataclass(frozen=True)
class SlidingTopN:
    """Ranks the ``top`` values of a ``key`` per sliding ``window``, using per-slide counts."""

    key: str
    window: SlidingWindow
    top: int

    def slides(
        self, events: DataFrame, *aggregates: Column, once_per: Sequence[str] = ()
    ) -> DataFrame:
        """Count a watermarked stream per key and slide, keeping the counts in the state store."""
        window_bounds = {
            "first": self.window.first("ts"),
            "last": self.window.last("ts"),
        }
        expiry_ts = self.window.end(F.col("last"))
        group_keys = [self.key, *window_bounds]
        return buffer_in_state(
            events.withColumns(window_bounds),
            expiry_ts,
            group_keys,
            *aggregates,
            once_per=once_per,
        )

    def rank(
        self, slide_counts: DataFrame, after: int, up_to: int = END_OF_TIME
    ) -> DataFrame:
        """Rank windows ending between two Unix timestamps. A slide's maximum count is its latest."""
        first_window = F.greatest("first", F.lit(self.window.first_open(after)))
        last_window = F.least("last", F.lit(self.window.first_open(up_to) - 1))
        latest_counts = slide_counts.groupBy(self.key, "first", "last").agg(
            F.max("count").alias("count")
        )
        interval_totals = sum_overlapping_intervals(
            latest_counts,
            [self.key],
            WeightedInterval(first_window, last_window, {"view_count": F.col("count")}),
        )
        return rank_levels(
            interval_totals, self.window, "view_count", self.key, self.top
        )

    def job(
        self,
        feed: Feed,
        slide_counts: DataFrame,
        output: str,
        reports: str | None,
        zone: str = "UTC",
    ) -> StreamingJob:
        """Build a job that publishes each window's ranking when the window closes."""
        spark = slide_counts.sparkSession
        key_type = dict(slide_counts.dtypes)[self.key]
        schema = (
            f"window_end timestamp, rank int, {self.key} {key_type}, view_count bigint"
        )

        def closes_windows(prev_watermark: int, watermark: int) -> bool:
            return self.window.first_open(prev_watermark) < self.window.first_open(
                watermark
            )

        def publish_rankings(batch: MicroBatch) -> None:
            if batch.size == 0 or not closes_windows(batch.before, batch.now):
                return
            write_batch(
                self.rank(batch.rows, batch.before, batch.now), output, batch.batch_id
            )
            if reports:
                ranking = read_table(
                    spark, batch_folder(output, batch.batch_id), schema
                )
                report_text = prepare_text_output(
                    render_reports(ranking, self.key, zone)
                )
                write_batch(report_text, reports, batch.batch_id, "text")

        writer = process_updated_groups(
            feed,
            slide_counts,
            closed_window_late_reason(self.window),
            publish_rankings,
            recall=closes_windows,
        )
        return StreamingJob(
            spark, feed.checkpoint, writer, lambda: read_table(spark, output, schema)
        )


def hot_items(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    lateness: int = FEED_LATENESS,
    size: int = DEFAULT_WINDOW.size,
    slide: int = DEFAULT_WINDOW.slide,
    top: int = TOP_N_ITEMS,
    reports: str | None = None,
    max_files: int | None = None,
) -> StreamingJob:
    """Continuously rank the most viewed items as item event files arrive."""
    parsed = parse_item_lines(stream_lines(spark, source, max_files))
    feed = line_feed(parsed, quarantine, checkpoint)
    views = with_heartbeat_watermark(feed.events, checkpoint, lateness, keep=is_view())
    top_n = SlidingTopN("item_id", SlidingWindow(size, slide), top)
    return top_n.job(feed, top_n.slides(views), output, reports)


def hot_items_from_topic(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    topic: str = DEFAULT_TOPIC,
    starting: str = "earliest",
    lateness: int = FEED_LATENESS,
    size: int = DEFAULT_WINDOW.size,
    slide: int = DEFAULT_WINDOW.slide,
    top: int = TOP_N_ITEMS,
    reports: str | None = None,
    max_per_batch: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> StreamingJob:
    """Continuously rank the most viewed items from the topic, deduplicating redelivered records."""
    stream = stream_topic(
        spark, source, checkpoint, topic, starting, max_per_batch, properties
    )
    feed = topic_feed(stream, quarantine, checkpoint)
    views = with_heartbeat_watermark(feed.events, checkpoint, lateness, keep=is_view())
    top_n = SlidingTopN("item_id", SlidingWindow(size, slide), top)
    return top_n.job(
        feed, top_n.slides(views, once_per=POSITION_COLUMNS), output, reports
    )


def hot_requests(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    by: str = "url",
    lateness: int = ALLOWED_LATENESS_SECONDS,
    zone: str = "UTC",
    size: int = LAST_MINUTE.size,
    slide: int = LAST_MINUTE.slide,
    top: int = TOP_N_URLS,
    reports: str | None = None,
    max_files: int | None = None,
) -> StreamingJob:
    """Continuously rank GET requests by url or by ip as access log files arrive."""
    if by not in ("url", "ip"):
        raise ValueError(f"requests are ranked by 'url' or 'ip', not by {by!r}")
    parsed = parse_access_log(stream_lines(spark, source, max_files), zone)
    feed = line_feed(parsed, quarantine, checkpoint)
    requests = with_heartbeat_watermark(
        feed.events, checkpoint, lateness, keep=is_get()
    )
    top_n = SlidingTopN(by, SlidingWindow(size, slide), top)
    return top_n.job(feed, top_n.slides(requests), output, reports, zone)
