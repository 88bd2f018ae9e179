"""Streaming feeds, with their ingestion and monitoring jobs."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.time import HOUR, SlidingWindow, period_start, utc_date
from footfall.sinks.accumulating import AccumulatingTable
from footfall.sinks.tables import read_table, write_batch, overwrite_partitions
from footfall.sources import records
from footfall.sources.lines import ITEM_COLUMNS
from footfall.sources.topic import (
    DEFAULT_TOPIC,
    POSITION_COLUMNS,
    RECORD_COLUMNS,
    parse_topic,
    stream_topic,
)
from footfall.sources.validation import filter_valid, rejected
from footfall.storage import cached
from footfall.streaming.event_time import (
    FEED_LATENESS,
    clock_window,
    with_heartbeat_watermark,
)
from footfall.streaming.job import StreamingJob
from footfall.streaming.positions import OffsetTracker, gap_changes, gap_size
from footfall.streaming.steps import (
    Feed,
    LateReason,
    MicroBatch,
    BatchWriter,
    process_on_arrival,
    closed_window_late_reason,
    process_closed_groups,
)

_HEALTH_COUNTS = ("records", "redeliveries", "malformed", "missing_offsets")
TOPIC_HEALTH_SCHEMA = (
    "partition_no int, hour_start timestamp, records bigint, redeliveries bigint, "
    "malformed bigint, missing_offsets bigint, max_delay_seconds bigint"
)


def _make_reject_writer(path: str) -> Callable[[DataFrame | None, int], None]:
    def write(df: DataFrame | None, batch_id: int) -> None:
        if df is not None:
            write_batch(df, path, batch_id)

    return write


def line_feed(parsed: DataFrame, quarantine: str, checkpoint: str) -> Feed:
    """Build a feed of parsed lines that quarantines malformed and late lines."""
    return Feed(parsed, checkpoint, ["raw_line"], _make_reject_writer(quarantine))


def topic_feed(topic_records: DataFrame, quarantine: str, checkpoint: str) -> Feed:
    """Build a feed of a topic's events, including redeliveries.

    A record is quarantined once if it is malformed or if any of its deliveries is late.
    """
    tracker = OffsetTracker(topic_records.sparkSession, checkpoint)

    def write_deduplicated_rejects(df: DataFrame | None, batch_id: int) -> None:
        if df is None:
            tracker.skip(batch_id)
            return
        with tracker.judging(df, batch_id) as classified:
            write_batch(
                classified.where("is_new").select(*df.columns), quarantine, batch_id
            )

    return Feed(
        parse_topic(topic_records),
        checkpoint,
        RECORD_COLUMNS,
        write_deduplicated_rejects,
    )


def record_feed(parsed: DataFrame, rejects: str | None, checkpoint: str) -> Feed:
    """Build a feed of validated records that writes invalid and late rows to the rejects table."""
    reject_columns = parsed.drop("reject_reason", records.FILE_METADATA_COLUMN).columns
    return Feed(
        parsed,
        checkpoint,
        reject_columns,
        _make_reject_writer(rejects or f"{checkpoint}/rejects"),
    )


def stream_item_records(
    spark: SparkSession, source: str, max_files: int | None
) -> DataFrame:
    """Stream typed item events. Rows missing a timestamp get a reject reason."""
    stream = records.stream_records(
        spark, source, records.ITEM_EVENTS_SCHEMA, max_files
    )
    return records.parse_item_events(stream)


def stream_login_records(
    spark: SparkSession, source: str, max_files: int | None
) -> DataFrame:
    """Stream login attempts. Rows missing a user ID or timestamp get a reject reason."""
    stream = records.stream_records(
        spark, source, records.LOGIN_EVENTS_SCHEMA, max_files
    )
    return records.parse_logins(stream)


def stream_order_records(
    spark: SparkSession, source: str, max_files: int | None
) -> DataFrame:
    """Stream order events. Rows missing an order ID or timestamp get a reject reason."""
    stream = records.stream_records(
        spark, source, records.ORDER_EVENTS_SCHEMA, max_files
    )
    return records.parse_orders(stream)


def build_append_job(
    feed: Feed, aggregated: DataFrame, late_reason: LateReason, output: str
) -> StreamingJob:
    """Build a job that appends the groups of an aggregation to a table as they close."""
    spark = aggregated.sparkSession

    def append_batch(batch: MicroBatch) -> None:
        if batch.size:
            write_batch(batch.rows, output, batch.batch_id)

    writer = process_closed_groups(feed, aggregated, late_reason, append_batch)
    return StreamingJob(
        spark,
        feed.checkpoint,
        writer,
        lambda: read_table(spark, output, aggregated.schema),
    )


def write_deduplicated_events(
    topic_records: DataFrame,
    quarantine: str,
    checkpoint: str,
    write_events: BatchWriter,
) -> DataStreamWriter:
    """Deduplicate by offset, pass valid events to ``write_events`` and quarantine the rest."""
    tracker = OffsetTracker(topic_records.sparkSession, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            tracker.judging(batch_df, batch_id) as classified,
            cached(
                parse_topic(classified.where("is_new").select(*RECORD_COLUMNS))
            ) as parsed,
        ):
            write_events(
                filter_valid(parsed).select(*POSITION_COLUMNS, *ITEM_COLUMNS), batch_id
            )
            malformed = rejected(parsed).select(*RECORD_COLUMNS, "reject_reason")
            write_batch(malformed, quarantine, batch_id)

    return topic_records.writeStream.foreachBatch(process_batch)


def ingest_topic(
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
    """Decode the item event topic into a typed table, deduplicating redelivered records."""
    stream = stream_topic(
        spark, source, checkpoint, topic, starting, max_per_batch, properties
    )
    schema = parse_topic(stream).select(*POSITION_COLUMNS, *ITEM_COLUMNS).schema
    writer = write_deduplicated_events(
        stream, quarantine, checkpoint, _make_reject_writer(output)
    )
    return StreamingJob(
        spark, checkpoint, writer, lambda: read_table(spark, output, schema)
    )


def _aggregate_health_metrics(figures: DataFrame) -> DataFrame:
    return figures.groupBy("partition_no", "hour_start").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _HEALTH_COUNTS),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )


def _health_metric_deltas(classified: DataFrame) -> DataFrame:
    """Compute health metric deltas per partition and hour from a batch's classified records."""
    new_count = F.col("is_new").cast("int")
    is_valid = F.isnull("reject_reason")
    delay = F.unix_seconds("append_ts") - F.unix_seconds("ts")
    record_metrics = parse_topic(classified).select(
        "partition_no",
        period_start("append_ts", HOUR).alias("hour_start"),
        new_count.alias("records"),
        (F.col("copies") - new_count).alias("redeliveries"),
        F.when(~is_valid, new_count).alias("malformed"),
        F.when(is_valid, delay).alias("max_delay_seconds"),
    )
    gap_metrics = (
        gap_changes(classified)
        .where(F.isnotnull(gap_size()))
        .select(
            "partition_no",
            period_start("closed_ts", HOUR).alias("hour_start"),
            (F.col("change") * gap_size()).alias("missing_offsets"),
        )
    )
    return _aggregate_health_metrics(
        record_metrics.unionByName(gap_metrics, allowMissingColumns=True)
    )


def topic_health(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    topic: str = DEFAULT_TOPIC,
    starting: str = "earliest",
    max_per_batch: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> StreamingJob:
    """Track hourly metrics for the topic's redelivered, malformed, missing and delayed records.

    Missing offsets are counted in the hour of the next record, and subtracted if they arrive later.
    Delay is broker append time minus event time. Set a dedicated group.id in the properties.
    """
    table = AccumulatingTable(
        spark, output, TOPIC_HEALTH_SCHEMA, _aggregate_health_metrics
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with OffsetTracker(spark, checkpoint).judging(batch_df, batch_id) as classified:
            table.add(_health_metric_deltas(classified), batch_id)

    stream = stream_topic(
        spark, source, checkpoint, topic, starting, max_per_batch, properties
    )
    return StreamingJob(
        spark, checkpoint, stream.writeStream.foreachBatch(process_batch), table.read
    )


def load_orders(
    spark: SparkSession,
    source: str,
    output: str,
    rejects: str,
    checkpoint: str,
    max_files: int | None = None,
) -> StreamingJob:
    """Append new order files to a date-partitioned table, and invalid rows to the rejects table."""
    feed = record_feed(
        stream_order_records(spark, source, max_files), rejects, checkpoint
    )
    schema = feed.events.withColumn("event_date", utc_date("ts")).schema

    def load_batch(batch: MicroBatch) -> None:
        partition_columns = {
            "event_date": utc_date("ts"),
            "batch": F.lit(batch.batch_id),
        }
        overwrite_partitions(
            batch.rows.withColumns(partition_columns), output, *partition_columns
        )

    writer = process_on_arrival(feed, load_batch)
    return StreamingJob(
        spark, checkpoint, writer, lambda: read_table(spark, output, schema)
    )


def deduplicate_item_events(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    lateness: int = FEED_LATENESS,
    rejects: str | None = None,
    max_files: int | None = None,
) -> StreamingJob:
    """Append each distinct item event once, as soon as the watermark rules out more duplicates.

    This uses groupBy instead of dropDuplicates, which would send all duplicates of an event to one
    task. Partial aggregation collapses a burst of duplicates before the shuffle.
    """
    feed = record_feed(
        stream_item_records(spark, source, max_files), rejects, checkpoint
    )
    window = SlidingWindow(1, 1)
    events = with_heartbeat_watermark(feed.events, checkpoint, lateness)
    event_counts = events.groupBy(clock_window(window), *ITEM_COLUMNS).count()
    return build_append_job(
        feed,
        event_counts.select(*ITEM_COLUMNS),
        closed_window_late_reason(window),
        output,
    )
