"""Streaming login alerts and order outcomes, with the same rules and results as the batch jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.analytics import logins, orders
from footfall.functions.events import (
    is_create,
    is_failure,
    is_pay,
    is_purchase,
    all_not_null,
)
from footfall.functions.time import MINUTE, add_seconds, seconds_between
from footfall.operators.timeline import Timeline, nearest_non_null
from footfall.sinks.tables import read_table, write_batch
from footfall.sources.records import FILE_METADATA_COLUMN
from footfall.sources.validation import filter_valid
from footfall.storage import cached, materialize
from footfall.streaming.event_time import (
    FEED_LATENESS,
    buffer_in_state,
    with_heartbeat_watermark,
)
from footfall.streaming.feeds import (
    stream_item_records,
    stream_login_records,
    stream_order_records,
    record_feed,
)
from footfall.streaming.job import StreamingJob
from footfall.streaming.steps import (
    TOO_LATE,
    Feed,
    MicroBatch,
    BatchWriter,
    write_finalized_results,
    process_updated_groups,
)

# Event-time evaluation intervals for rules with a lookback of seconds (quick) or 15 minutes (slow).
QUICK_CADENCE = 5
SLOW_CADENCE = 5 * MINUTE

_ALERT = "code int, alert_type string, message string"
BURST_ALERTS = f"user_id bigint, flush_ts timestamp, failure_count bigint, {_ALERT}"
CONSECUTIVE_ALERTS = f"second_seq bigint, user_id bigint, first_ts timestamp, second_ts timestamp, {_ALERT}"
RISKY_PURCHASES = (
    "seq bigint, user_id bigint, item_id bigint, buy_ts timestamp, failure_count bigint, "
    "last_failure_ts timestamp"
)
OUTCOMES = (
    "create_seq bigint, order_id bigint, create_ts timestamp, pay_ts timestamp, status string, "
    "code int"
)
ROUTED_OUTCOMES = (
    "create_seq bigint, order_id bigint, status string, code int, decided_ts timestamp"
)


def _make_batch_writer(output: str) -> BatchWriter:
    return lambda df, batch_id: write_batch(df, output, batch_id)


def login_burst_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    lateness: int = FEED_LATENESS,
    horizon: int = logins.HORIZON,
    threshold: int = logins.THRESHOLD,
    cadence: int = QUICK_CADENCE,
    rejects: str | None = None,
    max_files: int | None = None,
) -> StreamingJob:
    """Alert on accounts that reach ``threshold`` failed logins in one ``horizon``-second buffer."""
    feed = record_feed(
        stream_login_records(spark, source, max_files), rejects, checkpoint
    )
    writer = write_finalized_results(
        feed,
        with_heartbeat_watermark(
            feed.events.drop("ip"), checkpoint, lateness, keep=is_failure()
        ),
        rule=lambda failures: logins.detect_buffered_failure_bursts(
            failures, horizon, threshold
        ),
        decided_at=F.col("flush_ts"),
        # A flush depends on its own interval and on any earlier flushes within that interval.
        reach=2 * horizon,
        cadence=cadence,
        write=_make_batch_writer(output),
    )
    return StreamingJob(
        spark, checkpoint, writer, lambda: read_table(spark, output, BURST_ALERTS)
    )


def login_consecutive_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    lateness: int = FEED_LATENESS,
    within: int = logins.HORIZON,
    cadence: int = QUICK_CADENCE,
    rejects: str | None = None,
    max_files: int | None = None,
) -> StreamingJob:
    """Alert on two consecutive failed logins, evaluated in event-time order."""
    feed = record_feed(
        stream_login_records(spark, source, max_files), rejects, checkpoint
    )
    writer = write_finalized_results(
        feed,
        with_heartbeat_watermark(feed.events.drop("ip"), checkpoint, lateness),
        rule=lambda events: logins.detect_consecutive_failures(events, within),
        decided_at=F.col("second_ts"),
        reach=within,
        cadence=cadence,
        write=_make_batch_writer(output),
    )
    return StreamingJob(
        spark, checkpoint, writer, lambda: read_table(spark, output, CONSECUTIVE_ALERTS)
    )


def risky_purchases(
    spark: SparkSession,
    item_source: str,
    login_source: str,
    output: str,
    checkpoint: str,
    lateness: int = FEED_LATENESS,
    lookback: int = logins.PURCHASE_LOOKBACK,
    min_failures: int = 3,
    cadence: int = SLOW_CADENCE,
    rejects: str | None = None,
    max_files: int | None = None,
) -> StreamingJob:
    """Flag purchases made shortly after repeated failed logins on the account.

    Each feed has its own watermark, and a purchase is evaluated once both have passed it. Spark
    retains only the minimum watermark across a restart, so evaluation resumes once both feeds have
    delivered new data, or after a heartbeat.
    """
    item_records = stream_item_records(spark, item_source, max_files)
    login_records = stream_login_records(spark, login_source, max_files)
    feed = record_feed(
        item_records.unionByName(login_records, allowMissingColumns=True),
        rejects,
        checkpoint,
    )

    def watermark_valid_events(parsed_df: DataFrame, keep: Column) -> DataFrame:
        events = filter_valid(parsed_df).drop(FILE_METADATA_COLUMN, "category_id", "ip")
        return with_heartbeat_watermark(events, checkpoint, lateness, keep)

    purchases = watermark_valid_events(
        item_records, keep=is_purchase() & all_not_null("user_id")
    )
    failures = watermark_valid_events(login_records, keep=is_failure())
    writer = write_finalized_results(
        feed,
        purchases.unionByName(failures, allowMissingColumns=True),
        rule=lambda events: logins.flag_risky_purchases(
            events, events, lookback, min_failures
        ),
        decided_at=F.col("buy_ts"),
        reach=lookback,
        cadence=cadence,
        write=_make_batch_writer(output),
    )
    return StreamingJob(
        spark, checkpoint, writer, lambda: read_table(spark, output, RISKY_PURCHASES)
    )


def _newly_finalized_outcomes(batch: MicroBatch, deadline: int) -> DataFrame:
    """Return the outcomes that became final in this micro-batch, with their ``pay_seq``."""
    payment = F.when(is_pay(), F.struct("seq", "ts"))
    timeline = Timeline.of(batch.rows, ["order_id"]).after(
        pay=nearest_non_null(payment),
        earlier_pay=nearest_non_null(F.when(~F.col("is_new"), payment)),
    )

    def is_final(pay_ts: str, watermark: int) -> Column:
        return F.unix_seconds(F.least(pay_ts, add_seconds("ts", deadline))) <= watermark

    was_final = ~F.col("is_new") & is_final("earlier_pay.ts", batch.before)
    on_time_payment = F.when(seconds_between("ts", "pay.ts") < deadline, F.col("pay"))
    finalized_df = timeline.rows.where(
        is_create() & is_final("pay.ts", batch.now) & ~was_final
    ).select(
        F.col("seq").alias("create_seq"),
        "order_id",
        F.col("ts").alias("create_ts"),
        on_time_payment["ts"].alias("pay_ts"),
        on_time_payment["seq"].alias("pay_seq"),
    )
    return orders.with_payment_status(finalized_df)


def _write_order_outcomes(
    feed: Feed, lateness: int, deadline: int, write: BatchWriter
) -> DataStreamWriter:
    """Write each outcome as soon as the watermark reaches its payment time or its deadline.

    Each create and pay event is buffered in state once, under its own key, for ``deadline``
    seconds, so an event behind the watermark still counts while its outcome is pending. A create
    event is too late once its deadline has passed. A payment behind the watermark is too late if it
    finalizes no outcome.
    """
    events = with_heartbeat_watermark(
        feed.events, feed.checkpoint, lateness, keep=is_create() | is_pay()
    )
    buffered_df = buffer_in_state(events, add_seconds("ts", deadline), feed.evidence)

    def get_late_reason(ts: Column, watermark: int) -> Column:
        return F.when(F.unix_seconds(ts) + deadline <= watermark, TOO_LATE)

    def process_batch(batch: MicroBatch) -> DataFrame | None:
        if batch.size == 0:
            return None
        late_payments = batch.rows.where(
            F.col("is_new") & is_pay() & (F.unix_seconds("ts") < batch.before)
        )
        if late_payments.isEmpty():
            write(
                _newly_finalized_outcomes(batch, deadline).drop("pay_seq"),
                batch.batch_id,
            )
            return None
        outcomes = materialize(_newly_finalized_outcomes(batch, deadline))
        write(outcomes.drop("pay_seq"), batch.batch_id)
        return late_payments.join(
            outcomes.selectExpr("pay_seq AS seq").distinct(), "seq", "left_anti"
        )

    return process_updated_groups(
        feed,
        buffered_df,
        get_late_reason,
        process_batch,
        recall=lambda prev_watermark, watermark: True,
    )


def order_outcomes(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    lateness: int = FEED_LATENESS,
    deadline: int = orders.PAYMENT_TIMEOUT_SECONDS,
    rejects: str | None = None,
    max_files: int | None = None,
) -> StreamingJob:
    """Classify streaming orders as paid before the deadline or timed out."""
    feed = record_feed(
        stream_order_records(spark, source, max_files), rejects, checkpoint
    )
    writer = _write_order_outcomes(feed, lateness, deadline, _make_batch_writer(output))
    return StreamingJob(
        spark, checkpoint, writer, lambda: read_table(spark, output, OUTCOMES)
    )


def route_order_outcomes(
    spark: SparkSession,
    source: str,
    paid: str,
    timed_out: str,
    checkpoint: str,
    lateness: int = FEED_LATENESS,
    deadline: int = orders.PAYMENT_TIMEOUT_SECONDS,
    rejects: str | None = None,
    max_files: int | None = None,
) -> StreamingJob:
    """Route paid and timed-out orders to separate tables, writing each outcome exactly once.

    A micro-batch that fails between its two writes is retried and overwrites its earlier output.
    """

    def route_batch(outcomes: DataFrame, batch_id: int) -> None:
        timestamped_df = outcomes.withColumn("decided_ts", orders.decided_ts(deadline))
        with cached(timestamped_df.drop("create_ts", "pay_ts")) as cached_df:
            write_batch(cached_df.where(F.col("status") == orders.PAID), paid, batch_id)
            write_batch(
                cached_df.where(F.col("status") == orders.TIMED_OUT),
                timed_out,
                batch_id,
            )

    def read_route(name: str, path: str) -> DataFrame:
        df = read_table(spark, path, ROUTED_OUTCOMES)
        return df.select("create_seq", F.lit(name).alias("route"), *df.columns[1:])

    feed = record_feed(
        stream_order_records(spark, source, max_files), rejects, checkpoint
    )
    return StreamingJob(
        spark,
        checkpoint,
        _write_order_outcomes(feed, lateness, deadline, route_batch),
        lambda: read_route("paid", paid).unionByName(
            read_route("timed_out", timed_out)
        ),
    )
