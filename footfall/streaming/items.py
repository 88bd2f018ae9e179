"""Streaming counts, totals, provisional rankings and blocklists from item events."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from footfall import storage
from footfall.analytics.items import DEFAULT_WINDOW, TOP_N_ITEMS
from footfall.functions.events import is_cart, is_purchase, is_view, all_not_null
from footfall.functions.time import DAY, SlidingWindow, utc_date
from footfall.operators.ranking import rank_windows
from footfall.sinks.accumulating import AccumulatingTable
from footfall.sinks.tables import batch_folder, read_table, write_batch
from footfall.sources.topic import DEFAULT_TOPIC, POSITION_COLUMNS, stream_topic
from footfall.storage import cached
from footfall.streaming import feeds
from footfall.streaming.event_time import (
    FEED_LATENESS,
    clock_window,
    with_heartbeat_watermark,
)
from footfall.streaming.job import StreamingJob
from footfall.streaming.rankings import SlidingTopN
from footfall.streaming.steps import (
    MicroBatch,
    closed_window_late_reason,
    process_updated_groups,
)

BLOCKLIST_SCHEMA = (
    "user_id bigint, item_id bigint, view_date date, blocked_ts timestamp"
)
ITEM_TOTALS_SCHEMA = (
    "item_id bigint, views bigint, carts bigint, purchases bigint, last_ts timestamp"
)
LEADERBOARD_SCHEMA = (
    "revision bigint, as_of timestamp, window_end timestamp, rank int, item_id bigint, "
    "view_count bigint, is_open boolean"
)


def category_counts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    lateness: int = FEED_LATENESS,
    size: int = DEFAULT_WINDOW.size,
    slide: int = DEFAULT_WINDOW.slide,
    rejects: str | None = None,
    max_files: int | None = None,
) -> StreamingJob:
    """Append view counts per category and sliding window once the window closes."""
    feed = feeds.record_feed(
        feeds.stream_item_records(spark, source, max_files), rejects, checkpoint
    )
    window = SlidingWindow(size, slide)
    counts = (
        with_heartbeat_watermark(
            feed.events,
            checkpoint,
            lateness,
            keep=is_view() & all_not_null("category_id"),
        )
        .groupBy(clock_window(window), "category_id")
        .agg(F.count("*").alias("view_count"))
        .select(F.col("window.end").alias("window_end"), "category_id", "view_count")
    )
    return feeds.build_append_job(
        feed, counts, closed_window_late_reason(window), output
    )


def _sum_totals(totals: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("views", "carts", "purchases"))
    return totals.groupBy("item_id").agg(*sums, F.max("last_ts").alias("last_ts"))


def read_item_totals(spark: SparkSession, table: str) -> DataFrame:
    """Read each item's current totals from the table maintained by the item_totals job."""
    return AccumulatingTable(spark, table, ITEM_TOTALS_SCHEMA, _sum_totals).read()


def item_totals(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    topic: str = DEFAULT_TOPIC,
    starting: str = "earliest",
    max_per_batch: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> StreamingJob:
    """Maintain a serving table of each item's views, cart additions and purchases.

    Events are counted regardless of lateness. The table is append-only: each batch writes one delta
    row per changed item, and read_item_totals sums the deltas.
    """
    table = AccumulatingTable(spark, output, ITEM_TOTALS_SCHEMA, _sum_totals)
    aggregates = (
        F.count_if(is_view()).alias("views"),
        F.count_if(is_cart()).alias("carts"),
        F.count_if(is_purchase()).alias("purchases"),
        F.max("ts").alias("last_ts"),
    )

    def append_deltas(events: DataFrame, batch_id: int) -> None:
        table.add(events.groupBy("item_id").agg(*aggregates), batch_id)

    stream = stream_topic(
        spark, source, checkpoint, topic, starting, max_per_batch, properties
    )
    writer = feeds.write_deduplicated_events(
        stream, quarantine, checkpoint, append_deltas
    )
    return StreamingJob(
        spark, checkpoint, writer, lambda: read_item_totals(spark, output)
    )


def early_hot_items(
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
    max_per_batch: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> StreamingJob:
    """Publish a provisional item ranking of the open windows after every batch, for a dashboard.

    The highest revision is the current one, and as_of is the time of its latest view. A window
    appears one last time, with is_open false and its final ranking, in the revision that closes it.
    """
    stream = stream_topic(
        spark, source, checkpoint, topic, starting, max_per_batch, properties
    )
    feed = feeds.topic_feed(stream, quarantine, checkpoint)
    views = with_heartbeat_watermark(feed.events, checkpoint, lateness, keep=is_view())
    top_n = SlidingTopN("item_id", SlidingWindow(size, slide), top)
    slide_counts = top_n.slides(
        views, F.max("ts").alias("newest_ts"), once_per=POSITION_COLUMNS
    )

    def publish_revision(batch: MicroBatch) -> None:
        max_event_time = batch.rows.agg(F.unix_seconds(F.max("newest_ts"))).first()[0]
        if max_event_time is None:
            return
        previous_paths = (
            batch_folder(output, batch_id)
            for batch_id in reversed(range(batch.batch_id))
        )
        latest_path = next(
            (path for path in previous_paths if storage.exists(spark, path)), None
        )
        previous_ranking = spark.read.schema(LEADERBOARD_SCHEMA).parquet(
            *filter(None, [latest_path])
        )
        current_ranking = top_n.rank(batch.rows, batch.before)
        write_batch(
            _update_leaderboard(
                previous_ranking, current_ranking, max_event_time, lateness, top
            ),
            output,
            batch.batch_id,
        )

    late_reason = closed_window_late_reason(top_n.window)
    writer = process_updated_groups(
        feed,
        slide_counts,
        late_reason,
        publish_revision,
        recall=lambda prev_watermark, watermark: True,
    )
    return StreamingJob(
        spark, checkpoint, writer, lambda: read_table(spark, output, LEADERBOARD_SCHEMA)
    )


def _update_leaderboard(
    previous_ranking: DataFrame,
    current_ranking: DataFrame,
    max_event_time: int,
    lateness: int,
    top: int,
) -> DataFrame:
    """Merge ``current_ranking`` with the last published ranking of windows evicted from state."""
    revision, prev_as_of = previous_ranking.selectExpr(
        "coalesce(max(revision) + 1, 0)", "coalesce(unix_seconds(max(as_of)), 0)"
    ).first()
    as_of = max(prev_as_of, max_event_time)
    window_end = F.unix_seconds("window_end")
    counts = (
        current_ranking.unionByName(previous_ranking, allowMissingColumns=True)
        .where(window_end > prev_as_of - lateness)
        .groupBy("window_end", "item_id")
        .agg(F.max("view_count").alias("view_count"))
    )
    return rank_windows(counts, "item_id", top).select(
        F.lit(revision).cast("bigint").alias("revision"),
        F.timestamp_seconds(F.lit(as_of)).alias("as_of"),
        "*",
        (window_end > as_of - lateness).alias("is_open"),
    )


def _earliest_blocklist_entries(entries: DataFrame) -> DataFrame:
    by_day = entries.groupBy("user_id", "item_id", "view_date")
    return by_day.agg(F.min("blocked_ts").alias("blocked_ts"))


def view_flood_blocklist(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    lateness: int = FEED_LATENESS,
    limit: int = 20,
    rejects: str | None = None,
    max_files: int | None = None,
) -> StreamingJob:
    """Blocklist an account as soon as its views of one item reach the limit for a UTC day.

    State holds only each day's earliest view timestamps, up to the limit, and is evicted when the
    day closes. An account that reaches the limit is staged as a candidate in the checkpoint, and is
    blocklisted once the watermark shows that no earlier view is expected.
    """
    if limit < 1:
        raise ValueError(f"limit must be at least 1, got {limit}")
    feed = feeds.record_feed(
        feeds.stream_item_records(spark, source, max_files), rejects, checkpoint
    )
    candidate_table = AccumulatingTable(
        spark, f"{checkpoint}/noted", BLOCKLIST_SCHEMA, _earliest_blocklist_entries
    )
    group_keys = ("user_id", "item_id")
    daily_window = SlidingWindow(DAY, DAY)
    # Spark's bounded heap, the only exact aggregate for the k smallest values, has no public API.
    earliest_views = InternalFunction.collect_top_k(F.col("ts"), limit, True)
    candidates = (
        with_heartbeat_watermark(
            feed.events,
            checkpoint,
            lateness,
            keep=is_view() & all_not_null(*group_keys),
        )
        # This uses sort-based aggregation, which is fast only if the first grouping key is numeric.
        .groupBy(*group_keys, clock_window(daily_window))
        .agg(F.get(F.sort_array(earliest_views), limit - 1).alias("reached_ts"))
        .where(all_not_null("reached_ts"))
        .select(*group_keys, utc_date("reached_ts").alias("view_date"), "reached_ts")
    )

    def update_blocklist(batch: MicroBatch) -> None:
        prev_watermark_ts, watermark_ts = (
            F.timestamp_seconds(F.lit(seconds)) for seconds in (batch.before, batch.now)
        )
        previous_candidates = candidate_table.unmerged(batch.batch_id).where(
            F.col("view_date") >= utc_date(prev_watermark_ts)
        )
        entries = (
            batch.rows.unionByName(previous_candidates, allowMissingColumns=True)
            .groupBy(*group_keys, "view_date")
            .agg(
                F.min("blocked_ts").alias("noted_ts"),
                F.min("reached_ts").alias("reached_ts"),
            )
            .where(F.isnull("noted_ts") | (F.col("noted_ts") > prev_watermark_ts))
            .withColumn("blocked_ts", F.least("noted_ts", "reached_ts"))
            .drop("reached_ts")
        )
        with cached(entries):
            finalized = entries.where(F.col("blocked_ts") <= watermark_ts)
            write_batch(finalized.drop("noted_ts"), output, batch.batch_id)
            changed = entries.where("blocked_ts IS DISTINCT FROM noted_ts")
            candidate_table.add(changed.drop("noted_ts"), batch.batch_id)

    writer = process_updated_groups(
        feed,
        candidates,
        closed_window_late_reason(daily_window),
        update_blocklist,
        recall=lambda prev_watermark, watermark: False,
    )
    return StreamingJob(
        spark, checkpoint, writer, lambda: read_table(spark, output, BLOCKLIST_SCHEMA)
    )
