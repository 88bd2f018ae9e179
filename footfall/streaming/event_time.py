"""Helpers to watermark streams and buffer events in Spark's state store until they are final."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import storage
from footfall.functions.time import MINUTE, SlidingWindow

CLOCK_COLUMN = "clock"
# 3000-01-01 UTC, later than any valid event time.
END_OF_TIME = 32_503_680_000
# Over 99.5% of item, login and order events arrive within this delay.
FEED_LATENESS = MINUTE


def query_checkpoint_path(checkpoint: str) -> str:
    """Return the path within a job's checkpoint where Spark stores its offsets and state."""
    return f"{checkpoint}/output"


def read_batch_watermark(spark: SparkSession, checkpoint: str, batch_id: int) -> int:
    """Read a micro-batch's watermark, in epoch seconds, from Spark's offset log."""
    if batch_id < 0:
        return 0
    entry = storage.read_text(
        spark, f"{query_checkpoint_path(checkpoint)}/offsets/{batch_id}"
    )
    return json.loads(entry.splitlines()[1])["batchWatermarkMs"] // 1000


def send_heartbeat(spark: SparkSession, checkpoint: str, epoch_seconds: int) -> None:
    """Advance event time to ``epoch_seconds`` for the streaming job that uses this checkpoint.

    Event time only advances with new input, so an idle feed would otherwise stall its last windows
    and timeouts. The job processes the heartbeat in its next micro-batch, and older input read
    after that is treated as late.
    """
    heartbeat_ts = F.timestamp_seconds(F.lit(epoch_seconds)).alias("ts")
    spark.range(1, numPartitions=1).select(heartbeat_ts).write.parquet(
        f"{checkpoint}/heartbeats", "append"
    )


def with_heartbeats(events: DataFrame, checkpoint: str) -> DataFrame:
    """Union a stream with the job's heartbeats, as rows that are null except for ``ts``."""
    spark = events.sparkSession
    folder = storage.make_folder(spark, f"{checkpoint}/heartbeats")
    heartbeats = spark.readStream.schema("ts timestamp").parquet(folder)
    return events.unionByName(heartbeats, allowMissingColumns=True)


def clock_time(ts: Column | str) -> Column:
    """Return the timestamp used for watermarking: ``ts`` truncated to the second, plus 1 ms.

    Spark treats a row exactly at the watermark as late. Adding a millisecond both here and to the
    delay keeps rows that are exactly ``lateness`` old and leaves the watermark on a whole second.
    """
    return F.timestamp_millis(F.unix_seconds(ts) * 1000 + 1)


def with_watermark(df: DataFrame, lateness: int, keep: Column) -> DataFrame:
    """Add the watermarked column ``clock`` and return the rows that satisfy ``keep``.

    All rows advance the watermark, including those that are filtered out.
    """
    if lateness < 0:
        raise ValueError(f"lateness cannot be negative, got {lateness}")
    return (
        df.withColumn(CLOCK_COLUMN, clock_time("ts")).withWatermark(
            CLOCK_COLUMN, f"{lateness} seconds 1 millisecond"
        )
        # The column is never null. Referencing it blocks predicate pushdown below the watermark.
        .where(keep | F.isnull(CLOCK_COLUMN))
    )


def with_heartbeat_watermark(
    events: DataFrame, checkpoint: str, lateness: int, keep: Column | None = None
) -> DataFrame:
    """Like :func:`with_watermark`, but the job's heartbeats also advance the watermark."""
    flagged_df = events.withColumn("_keep", F.lit(True) if keep is None else keep)
    return with_watermark(
        with_heartbeats(flagged_df, checkpoint), lateness, F.col("_keep")
    ).drop("_keep")


def clock_window(window: SlidingWindow) -> Column:
    """Return the grouping column ``window`` for a stream from :func:`with_heartbeat_watermark`."""
    return F.window(CLOCK_COLUMN, f"{window.size} seconds", f"{window.slide} seconds")


def _with_clock(events: DataFrame, ts: Column) -> DataFrame:
    return events.withColumn(CLOCK_COLUMN, ts).withMetadata(
        CLOCK_COLUMN, events.schema[CLOCK_COLUMN].metadata
    )


def buffer_in_state(
    events: DataFrame,
    expires_at: Column,
    keys: Sequence[Column | str],
    *aggregates: Column,
    once_per: Sequence[str] = (),
) -> DataFrame:
    """Keep a ``count`` per ``keys`` in the state store until the watermark reaches ``expires_at``.

    Expects a stream from :func:`with_heartbeat_watermark`. Unlike Spark's default behavior, an
    event behind the watermark is dropped only if its ``expires_at`` has passed. If ``once_per`` is
    given, events with the same expiry are deduplicated on those columns before counting.
    """
    pending_df = _with_clock(events, expires_at)
    if once_per:
        pending_df = pending_df.dropDuplicates([*once_per, CLOCK_COLUMN])
    return (
        pending_df.groupBy(CLOCK_COLUMN, *keys)
        .agg(F.count("*").alias("count"), *aggregates)
        .drop(CLOCK_COLUMN)
    )


def read_buffered_state(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> DataFrame:
    """Read the keys and counts stored by :func:`buffer_in_state` as of the end of a micro-batch."""
    state = spark.read.load(
        query_checkpoint_path(checkpoint), "statestore", batchId=batch_id
    )
    return state.select("key.*", "value.count").drop(CLOCK_COLUMN)
