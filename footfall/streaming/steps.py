"""Micro-batch processing shared by all streaming jobs.

Validates incoming files, and quarantines and reports invalid or late rows. Those rows go through
the same query as the results, so lateness is evaluated against the exact watermark that Spark
applied to them.
"""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.time import SlidingWindow
from footfall.operators.skew import input_size_hint
from footfall.sources.records import FILE_METADATA_COLUMN, validate_file_schemas
from footfall.sources.validation import filter_valid
from footfall.storage import cached, materialize, scratch_tables
from footfall.streaming.event_time import (
    CLOCK_COLUMN,
    read_buffered_state,
    buffer_in_state,
    read_batch_watermark,
)

TOO_LATE, PARTLY_LATE = "too_late", "partly_late"

BatchWriter = Callable[[DataFrame, int], None]
LateReason = Callable[[Column, int], Column]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """A parsed stream in which each row has either a ``ts`` or a ``reject_reason``.

    ``set_aside`` quarantines a batch's invalid and late rows, storing their ``evidence`` columns
    and reject reason. It receives None if the batch has no such rows.
    """

    parsed: DataFrame
    checkpoint: str
    evidence: Sequence[str]
    set_aside: Callable[[DataFrame | None, int], None]

    @property
    def events(self) -> DataFrame:
        """The valid rows."""
        return filter_valid(self.parsed).drop(FILE_METADATA_COLUMN, "raw_line")

    def arrival(self) -> Column:
        """Return a struct of the columns needed to validate a row's file and quarantine the row."""
        required_cols = {*self.evidence, "ts", "reject_reason", FILE_METADATA_COLUMN}
        return F.struct(
            *(name for name in self.parsed.columns if name in required_cols)
        ).alias("_arrival")


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of ``size`` rows, with previous watermark ``before`` and current one ``now``."""

    rows: DataFrame
    size: int
    batch_id: int
    before: int
    now: int


# Job-specific batch logic. It may return additional input rows that it found to be too late.
BatchHandler = Callable[[MicroBatch], DataFrame | None]


def never_late(ts: Column, watermark: int) -> Column:
    """Return a null late reason for every row."""
    return F.lit(None)


def closed_window_late_reason(window: SlidingWindow) -> LateReason:
    """Return a function that marks a row late if the watermark has closed any of its windows."""

    def late_reason(ts: Column, watermark: int) -> Column:
        first_open = window.first_open(watermark)
        all_closed = window.last(ts) < first_open
        any_closed = window.first(ts) < first_open
        return F.when(all_closed, TOO_LATE).when(any_closed, PARTLY_LATE)

    return late_reason


def process_on_arrival(feed: Feed, handler: BatchHandler) -> DataStreamWriter:
    """Pass each batch's valid rows to ``handler``, regardless of lateness."""
    is_valid = F.isnull("reject_reason").alias("_for_work")
    stream_df = feed.parsed.select(*feed.events.columns, is_valid, feed.arrival())
    return _foreach_batch(stream_df, feed, never_late, handler)


def process_closed_groups(
    feed: Feed, agg_df: DataFrame, late_reason: LateReason, handler: BatchHandler
) -> DataStreamWriter:
    """Pass the feed's aggregated groups to ``handler`` as the watermark closes them."""
    return _foreach_batch(_union_input_rows(agg_df, feed), feed, late_reason, handler)


def process_updated_groups(
    feed: Feed,
    agg_df: DataFrame,
    late_reason: LateReason,
    handler: BatchHandler,
    recall: Callable[[int, int], bool],
) -> DataStreamWriter:
    """Pass the aggregated groups updated by each batch to ``handler``, flagged ``is_new``.

    If ``recall`` returns true for the previous and current watermarks, the handler also receives
    all rows in state before the batch. This requires an aggregation built by ``buffer_in_state``.
    """
    stream_df = _union_input_rows(agg_df.withColumn("is_new", F.lit(True)), feed)
    return _foreach_batch(stream_df, feed, late_reason, handler, recall).outputMode(
        "update"
    )


def write_finalized_results(
    feed: Feed,
    events_df: DataFrame,
    rule: Callable[[DataFrame], DataFrame],
    decided_at: Column,
    reach: int,
    cadence: int,
    write: BatchWriter,
) -> DataStreamWriter:
    """Apply a batch ``rule`` to a stream, and ``write`` each result once no event can change it.

    A result may depend only on the events in the ``reach`` seconds up to its ``decided_at`` time.
    Every ``cadence`` seconds of event time, a window closes and emits just those events.

    Each event is buffered in the state store once, under its own key, until its last window closes.
    This distributes state evenly even when traffic is skewed toward one account, and avoids storing
    a list per key.
    """
    window = SlidingWindow(reach + cadence, cadence)
    columns = [name for name in events_df.columns if name != CLOCK_COLUMN]
    buffered_df = buffer_in_state(events_df, window.end(window.last("ts")), columns)

    def closes_window(prev_watermark: int, watermark: int) -> bool:
        return window.first_open(prev_watermark) < window.first_open(watermark)

    def finalize_batch(batch: MicroBatch) -> None:
        if batch.size == 0 or not closes_window(batch.before, batch.now):
            return
        prev_first_open, first_open = (
            F.lit(window.first_open(watermark))
            for watermark in (batch.before, batch.now)
        )
        # Deduplicate, since a redelivered event appears in both the state and the batch.
        deduped_df = (
            batch.rows.where(window.first("ts") < first_open)
            .select(*columns)
            .distinct()
        )
        is_due = (decided_at >= window.end(prev_first_open - 1)) & (
            decided_at < window.end(first_open - 1)
        )
        write(rule(materialize(deduped_df)).where(is_due), batch.batch_id)

    return process_updated_groups(
        feed,
        buffered_df,
        closed_window_late_reason(window),
        finalize_batch,
        recall=closes_window,
    )


def _union_input_rows(df: DataFrame, feed: Feed) -> DataFrame:
    arrivals_df = feed.parsed.select(F.lit(False).alias("_for_work"), feed.arrival())
    return df.withColumn("_for_work", F.lit(True)).unionByName(
        arrivals_df, allowMissingColumns=True
    )


def _foreach_batch(
    stream_df: DataFrame,
    feed: Feed,
    late_reason: LateReason,
    handler: BatchHandler,
    recall: Callable[[int, int], bool] = lambda prev_watermark, watermark: False,
) -> DataStreamWriter:
    is_handler_row = F.col("_for_work")
    arrival = F.col("_arrival")
    reason = F.col("_reason")
    file_metadata = (
        arrival[FILE_METADATA_COLUMN]
        if FILE_METADATA_COLUMN in feed.parsed.columns
        else F.lit(None)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        prev_watermark, watermark = (
            read_batch_watermark(spark, feed.checkpoint, batch_id + offset)
            for offset in (-1, 0)
        )
        if batch_id and recall(prev_watermark, watermark):
            state_df = read_buffered_state(spark, feed.checkpoint, batch_id - 1)
            state_df = state_df.withColumns(
                {"is_new": F.lit(False), "_for_work": F.lit(True)}
            )
            batch_df = batch_df.unionByName(state_df, allowMissingColumns=True)
        reason_expr = F.coalesce(
            arrival["reject_reason"], late_reason(arrival["ts"], prev_watermark)
        )
        is_relevant = is_handler_row | reason.isNotNull() | file_metadata.isNotNull()
        with cached(
            batch_df.withColumn("_reason", reason_expr).where(is_relevant)
        ) as cached_df, scratch_tables(spark):
            row_count, rejected_count, late_count, input_files = cached_df.agg(
                F.count_if(is_handler_row),
                F.count(reason),
                F.count_if(reason.isin(TOO_LATE, PARTLY_LATE)),
                F.collect_list(file_metadata),
            ).first()
            validate_file_schemas(spark, input_files)
            handler_df = cached_df.where(is_handler_row).drop(
                "_for_work", "_arrival", "_reason"
            )
            quarantine_cols = (arrival[name].alias(name) for name in feed.evidence)
            rejected_df = cached_df.where(reason.isNotNull()).select(
                *quarantine_cols, reason.alias("reject_reason")
            )
            # Write the first batch even if it is empty, so the table exists for its readers.
            should_write = rejected_count or batch_id == 0
            with input_size_hint(spark, row_count), ThreadPoolExecutor(1) as pool:
                quarantine_future = pool.submit(
                    feed.set_aside, rejected_df if should_write else None, batch_id
                )
                extra_late_df = handler(
                    MicroBatch(
                        handler_df, row_count, batch_id, prev_watermark, watermark
                    )
                )
                quarantine_future.result()
            if extra_late_df is not None and (
                extra_late_count := extra_late_df.count()
            ):
                late_count += extra_late_count
                extra_late_df = extra_late_df.select(*feed.evidence, F.lit(TOO_LATE))
                feed.set_aside(rejected_df.union(extra_late_df), batch_id)
            if late_count:
                _log.warning(
                    "%d rows came late and were set aside with a reason", late_count
                )

    return stream_df.writeStream.foreachBatch(process_batch)
