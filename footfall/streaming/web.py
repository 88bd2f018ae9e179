"""Streaming web log jobs: visit sessionization and URL ranking with late-request auditing."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics.web import (
    LAST_MINUTE,
    ALLOWED_LATENESS_SECONDS,
    TOP_N_URLS,
    get_requests,
)
from footfall.functions.events import is_get, all_not_null
from footfall.functions.time import MINUTE, SlidingWindow
from footfall.operators.lateness import count_missed_windows, with_max_event_time
from footfall.operators.ranking import rank_levels
from footfall.operators.sliding import (
    WeightedInterval,
    per_slide,
    explode_windows,
    sum_overlapping_intervals,
)
from footfall.sinks.tables import batch_folder, read_table, write_batch
from footfall.sources.lines import NUMBERED_LINES_SCHEMA, parse_access_log, stream_lines
from footfall.sources.records import stream_records
from footfall.sources.validation import InvalidInput
from footfall.storage import cached
from footfall.streaming.event_time import (
    CLOCK_COLUMN,
    with_heartbeat_watermark,
    with_heartbeats,
)
from footfall.streaming.feeds import build_append_job, line_feed
from footfall.streaming.job import StreamingJob
from footfall.streaming.steps import (
    MicroBatch,
    process_on_arrival,
    closed_window_late_reason,
)

RANKING_SCHEMA = "window_end timestamp, rank int, url string, view_count bigint"
PROGRESS_SCHEMA = (
    "newest_second bigint, last_seq bigint, late_requests bigint, lost_requests bigint"
)
_SLIDES_SCHEMA = "url string, first bigint, last bigint, requests bigint"

# Without this, every request from a hot IP would be shuffled to the task that holds its sessions.
_MERGE_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def visits(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    lateness: int = ALLOWED_LATENESS_SECONDS,
    gap: int = 5 * MINUTE,
    zone: str = "UTC",
    max_files: int | None = None,
) -> StreamingJob:
    """Sessionize requests by IP, appending each visit after more than ``gap`` seconds of inactivity."""
    parsed_df = parse_access_log(stream_lines(spark, source, max_files), zone)
    feed = line_feed(parsed_df, quarantine, checkpoint)
    visits_df = (
        with_heartbeat_watermark(feed.events, checkpoint, lateness)
        # The extra half second keeps a request exactly `gap` seconds later in the same visit.
        .groupBy(
            "ip", F.session_window(CLOCK_COLUMN, f"{gap} seconds 500 milliseconds")
        )
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("requests"),
            F.count_if(is_get()).alias("get_requests"),
        )
        .drop("session_window")
    )
    # A request belongs to any visit that ends within the gap after it.
    job = build_append_job(
        feed, visits_df, closed_window_late_reason(SlidingWindow(gap + 1, 1)), output
    )
    return replace(job, settings={_MERGE_BEFORE_SHUFFLE: True})


@dataclass(frozen=True)
class _AuditedRanking:
    """Micro-batch handler for :func:`audited_hot_urls`. All of its writes are idempotent."""

    spark: SparkSession
    output: str
    checkpoint: str
    window: SlidingWindow
    lateness: int
    top: int

    def add(self, batch: MicroBatch) -> None:
        """Record a batch's late requests, publish closed windows and carry open ones forward."""
        batch_id = batch.batch_id
        prev_progress_dir = batch_folder(f"{self.output}/progress", batch_id - 1)
        prev_progress_df = read_table(self.spark, prev_progress_dir, PROGRESS_SCHEMA)
        combined_df = prev_progress_df.unionByName(batch.rows, allowMissingColumns=True)
        prev_max_event_time, max_event_time, last_seq, is_out_of_order = (
            combined_df.selectExpr(
                "max(newest_second)",
                "greatest(max(newest_second), max(unix_seconds(ts)), 0)",
                "greatest(max(last_seq), max(seq))",
                "min(seq) <= max(last_seq)",
            ).first()
        )
        if is_out_of_order:
            raise InvalidInput(
                f"batch {batch_id} is out of seq order: deliver the files in turn"
            )
        with cached(
            self._judged(batch.rows.where(all_not_null("seq")), prev_max_event_time)
        ) as slides_df:
            write_batch(
                slides_df.where(F.col("missed") > 0), f"{self.output}/late", batch_id
            )
            counts_df = slides_df.withColumn("first", F.col("first") + F.col("missed"))
            self._publish(counts_df.drop("missed"), max_event_time, batch_id)
            self._report(
                prev_progress_df,
                counts_df,
                batch_id,
                newest_second=max_event_time,
                last_seq=last_seq,
            )

    def read(self) -> DataFrame:
        """Return the ranking with the number of requests dropped so far per window and URL."""
        late_df = read_table(
            self.spark, f"{self.output}/late", f"{_SLIDES_SCHEMA}, missed int"
        )
        first_missed = F.col("first")
        last_missed = F.col("first") + F.col("missed") - 1
        missed_interval = WeightedInterval(
            first_missed, last_missed, {"dropped_count": F.col("requests")}
        )
        dropped_df = explode_windows(
            sum_overlapping_intervals(late_df, ["url"], missed_interval), self.window
        )
        ranking_df = read_table(self.spark, f"{self.output}/ranking", RANKING_SCHEMA)
        return ranking_df.join(dropped_df, ["window_end", "url"], "left").select(
            *ranking_df.columns,
            F.coalesce("dropped_count", F.lit(0)).alias("dropped_count"),
        )

    def _judged(
        self, requests_df: DataFrame, prev_max_event_time: int | None
    ) -> DataFrame:
        prev_max_ts = F.timestamp_seconds(F.lit(prev_max_event_time).cast("bigint"))
        lateness_df = (
            get_requests(with_max_event_time(requests_df))
            .withColumn("newest_ts", F.greatest("newest_ts", prev_max_ts))
            .withColumn("missed", count_missed_windows(self.window, self.lateness))
        )
        return per_slide(
            lateness_df, ["url", "missed"], self.window, requests=F.count("*")
        )

    def _publish(
        self, counts_df: DataFrame, max_event_time: int, batch_id: int
    ) -> None:
        # Alternate between two folders so a retried batch can still read the previous batch's state.
        state_df = read_table(
            self.spark, f"{self.checkpoint}/open/{(batch_id - 1) % 2}", _SLIDES_SCHEMA
        )
        pending_df = state_df.unionByName(counts_df)
        first_open = self.window.first(
            F.timestamp_seconds(F.lit(max_event_time - self.lateness))
        )
        last_closed = F.least("last", first_open - 1)
        closed_interval = WeightedInterval(
            F.col("first"), last_closed, {"view_count": F.col("requests")}
        )
        view_counts_df = sum_overlapping_intervals(pending_df, ["url"], closed_interval)
        ranking_df = rank_levels(
            view_counts_df, self.window, "view_count", "url", self.top
        )
        write_batch(ranking_df, f"{self.output}/ranking", batch_id)
        open_df = pending_df.withColumn("first", F.greatest("first", first_open)).where(
            "first <= last"
        )
        open_df.write.parquet(
            f"{self.checkpoint}/open/{batch_id % 2}", mode="overwrite"
        )

    def _report(
        self,
        prev_progress_df: DataFrame,
        counts_df: DataFrame,
        batch_id: int,
        **high_water_marks: int,
    ) -> None:
        delta_df = counts_df.select(
            F.when(F.col("missed") > 0, F.col("requests")).alias("late_requests"),
            F.when(F.col("first") > F.col("last"), F.col("requests")).alias(
                "lost_requests"
            ),
        )
        totals = (
            F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in delta_df.columns
        )
        progress_df = prev_progress_df.unionByName(
            delta_df, allowMissingColumns=True
        ).agg(
            *(
                F.lit(value).cast("bigint").alias(name)
                for name, value in high_water_marks.items()
            ),
            *totals,
        )
        write_batch(progress_df, f"{self.output}/progress", batch_id)


def audited_hot_urls(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    lateness: int = ALLOWED_LATENESS_SECONDS,
    zone: str = "UTC",
    size: int = LAST_MINUTE.size,
    slide: int = LAST_MINUTE.slide,
    top: int = TOP_N_URLS,
    max_files: int | None = None,
) -> StreamingJob:
    """Rank URLs in a stream, evaluating lateness per line and recording dropped requests.

    Spark advances its watermark only between batches, so what it drops depends on the batch
    boundaries. Here a request misses exactly the windows closed by the preceding lines, and still
    counts in the others. The source is Parquet files of seq and raw_line. Files are processed in
    modification-time order, and the job fails if that differs from their seq order.

    The output folder holds three tables: ranking, late (the dropped requests) and progress (running
    totals of the requests that missed any of their windows, and of those that missed all of them).
    """
    lines_df = stream_records(spark, source, NUMBERED_LINES_SCHEMA, max_files)
    parsed_df = parse_access_log(lines_df, zone).drop("ip", "user_id")
    feed = line_feed(with_heartbeats(parsed_df, checkpoint), quarantine, checkpoint)
    ranking = _AuditedRanking(
        spark, output, checkpoint, SlidingWindow(size, slide), lateness, top
    )
    return StreamingJob(
        spark, checkpoint, process_on_arrival(feed, ranking.add), ranking.read
    )
