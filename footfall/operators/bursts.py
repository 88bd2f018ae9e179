"""Per-key event burst detection and throttling.

Events are pre-aggregated by key and second before any shuffle, so the row count per key is bounded
by the time range rather than the event volume. All window bounds are inclusive.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import all_not_null
from footfall.functions.time import HOUR
from footfall.operators.sequences import with_session_start
from footfall.operators.skew import lookup
from footfall.session import add_package_to_worker_path
from footfall.storage import keeps_only_result, materialize


def _count_per_second(events: DataFrame, key: str) -> DataFrame:
    grouped = events.where(all_not_null(key)).groupBy(
        key, F.unix_seconds("ts").alias("second")
    )
    return grouped.agg(F.count("*").alias("events"))


def compute_trailing_windows(
    events: DataFrame, key: str, horizons: Sequence[int]
) -> DataFrame:
    """Aggregate trailing windows of ``horizons`` seconds at each second in which a key has events.

    Returns the key, ``second``, its ``events`` count and, per ``horizon``, the window's event count
    ``span_events`` and earliest active second ``span_start``. Keys are partitioned into time
    blocks. The tail of each block is copied into the next so blocks can be processed independently.
    """
    if min(horizons) < 0:
        raise ValueError(f"a horizon cannot be negative, got {min(horizons)}")
    max_horizon = max(horizons)
    block_seconds = max(HOUR, 10 * max_horizon)
    source_block = F.floor(F.col("second") / block_seconds)
    blocks = F.sequence(
        source_block, F.floor((F.col("second") + max_horizon) / block_seconds)
    )
    window_spec = Window.partitionBy(key, "block").orderBy("second")
    window_stats = (
        F.struct(
            F.lit(horizon).alias("horizon"),
            F.sum("events")
            .over(window_spec.rangeBetween(-horizon, 0))
            .alias("span_events"),
            F.min("second")
            .over(window_spec.rangeBetween(-horizon, 0))
            .alias("span_start"),
        )
        for horizon in horizons
    )
    return (
        _count_per_second(events, key)
        .withColumn("block", F.explode(blocks))
        .withColumn("spans", F.array(*window_stats))
        .where(F.col("block") == source_block)
        .select(key, "second", "events", F.inline("spans"))
    )


def group_by_flush_deadline(events: DataFrame, key: str, horizon: int) -> DataFrame:
    """Group each key's events by flush deadline.

    Every event sets a deadline ``horizon`` seconds later, and every deadline flushes all pending
    events for the key. An event's flush time is therefore set by the earliest event in its trailing
    window. Returns the key, ``flush_ts`` and the number of ``events``.
    """
    flush_ts = F.timestamp_seconds(F.col("span_start") + horizon).alias("flush_ts")
    windows = compute_trailing_windows(events, key, [horizon])
    return windows.groupBy(key, flush_ts).agg(F.sum("events").alias("events"))


def filter_burst_events(
    events: DataFrame, key: str, horizon: int, threshold: int
) -> DataFrame:
    """Keep events whose trailing window count, added as ``span_events``, reaches ``threshold``."""
    bursts = compute_trailing_windows(events, key, [horizon]).where(
        F.col("span_events") >= threshold
    )
    return lookup(
        events.withColumn("second", F.unix_seconds("ts")),
        bursts.select(key, "second", "span_events"),
        [key, "second"],
    ).drop("second")


def _get_last_emitted_seconds(
    seconds: np.ndarray, is_start: np.ndarray, prev_emitted: int, quiet: int
) -> np.ndarray:
    """Return the most recently emitted second for each row of a batch of sorted sessions.

    ``is_start`` marks the first second of each session, and ``prev_emitted`` is the result for the
    last row of the previous batch. Each iteration advances all sessions to their next emission.
    """
    # Map all sessions onto one axis, each starting exactly `quiet` seconds after the previous ends.
    offsets = np.cumsum(
        np.where(is_start, quiet, np.diff(seconds, prepend=prev_emitted))
    )
    is_emitted = np.append(is_start, True)
    frontier = np.append(0, offsets[is_start])
    while len(frontier):
        next_indices = np.searchsorted(offsets, frontier + quiet)
        next_indices = next_indices[~is_emitted[next_indices]]
        is_emitted[next_indices] = True
        frontier = offsets[next_indices]
    return np.append(prev_emitted, seconds[is_emitted[:-1]])[np.cumsum(is_emitted[:-1])]


@keeps_only_result
def throttle(events: DataFrame, key: str, quiet: int) -> DataFrame:
    """Emit an event only if at least ``quiet`` seconds have passed since its key's last emission.

    Returns the key, ``sent_ts`` and the number of events ``suppressed`` after that emission. Each
    decision depends on the previous one, which no window function can express. However, an event
    after ``quiet`` seconds of inactivity is always emitted, so keys are split into independent
    sessions at those gaps.
    """

    def with_last_emitted_second(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_emitted = [0]
        for batch in batches:
            seconds = np.asarray(batch["seq"])
            is_start = np.asarray(batch["opens"])
            last_emitted = _get_last_emitted_seconds(
                seconds, is_start, last_emitted[-1], quiet
            )
            yield batch.select([key, "events"]).append_column(
                "seq", pa.array(last_emitted)
            )

    if quiet < 1:
        raise ValueError(f"quiet must be at least 1 second, got {quiet}")
    add_package_to_worker_path(events.sparkSession)
    counts = materialize(
        _count_per_second(events, key).selectExpr(key, "events", "second AS seq")
    )
    return (
        with_session_start(
            counts.withColumn("ts", F.timestamp_seconds("seq")), [key], quiet - 1
        )
        .repartition(key, "start_ts")
        .sortWithinPartitions(key, "seq")
        .select(key, "events", "seq", (F.col("ts") == F.col("start_ts")).alias("opens"))
        .mapInArrow(with_last_emitted_second, counts.schema)
        .groupBy(key, F.timestamp_seconds("seq").alias("sent_ts"))
        .agg((F.sum("events") - 1).alias("suppressed"))
    )
