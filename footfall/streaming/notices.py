"""Publish a notice to a topic for each order, triggered by the row that finalizes its outcome.

The other streaming jobs use Spark's watermark, which advances between batches. This job advances a
watermark per row, in arrival order, so the notices do not depend on micro-batch boundaries.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics import orders
from footfall.functions.events import is_create, is_pay, all_not_null
from footfall.functions.time import HOUR, period_index, add_seconds, seconds_between
from footfall.operators.skew import SPLIT_HOT_KEYS_CONF, input_size_hint, lookup
from footfall.operators.timeline import Timeline, running_min
from footfall.session import session_settings
from footfall.sinks.topic import publish
from footfall.sources.topic import read_topic
from footfall.sources.validation import InvalidInput
from footfall.storage import materialize, materialize_with_metrics
from footfall.streaming.event_time import (
    buffer_in_state,
    with_watermark,
    with_heartbeats,
)
from footfall.streaming.feeds import stream_order_records, record_feed
from footfall.streaming.job import StreamingJob
from footfall.streaming.steps import MicroBatch, never_late, process_updated_groups

NOTICE_TOPIC = "order-notices"
NOTICES_SCHEMA = (
    "create_seq bigint, order_id bigint, status string, code int, due_ts timestamp, "
    "release_seq bigint"
)
LATE = "Late"

# A position in a batch (``moment``) is a row's seq. Heartbeats take effect after the last row.
_BEFORE_BATCH, _AFTER_BATCH = -(2**63), 2**63 - 1


def _min_later_moment(watermarks: DataFrame) -> DataFrame:
    """For each ``second`` in ``watermarks``, return the minimum ``moment`` of all later seconds."""
    min_moment = F.min("moment").alias("moment")
    running_min_moment = running_min(F.col("moment"))
    hour = F.floor(F.col("second") / HOUR)
    per_second = watermarks.groupBy("second").agg(min_moment).withColumn("hour", hour)
    # Skew handling is unnecessary: at any volume, these have one row per second and one per hour.
    with session_settings(watermarks.sparkSession, {SPLIT_HOT_KEYS_CONF: "false"}):
        per_second = (
            Timeline.of(per_second, ["hour"], [F.col("second")])
            .after(in_hour=running_min_moment)
            .rows
        )
        per_hour = per_second.groupBy("hour").agg(min_moment)
        per_hour = (
            Timeline.of(per_hour, [], [F.col("hour")])
            .after(after_hour=running_min_moment)
            .rows
        )
    min_later_moment = F.least("in_hour", "after_hour").alias("first_beyond")
    return per_second.join(F.broadcast(per_hour), "hour").select(
        "second", min_later_moment
    )


def _with_watermark_crossing(
    batch: MicroBatch, lateness: int, deadline: int
) -> DataFrame:
    """Add ``passed``, the seq at which the watermark crossed a payment or an order's deadline.

    Spark evicts state one batch late, so buffered events more than ``deadline`` behind the watermark
    are dropped: such a create event already has its notice, and any before such a payment is late.
    """
    event_time = F.unix_seconds("ts")
    is_input_row = F.isnull("count")
    watermarks = batch.rows.where(is_input_row).select(
        (event_time - lateness).alias("second"),
        F.coalesce("seq", F.lit(_AFTER_BATCH)).alias("moment"),
    )
    is_active = is_input_row | (~F.col("is_new") & (event_time + deadline >= batch.now))
    order_events = batch.rows.where(
        (is_create() | is_pay()) & all_not_null("seq") & is_active
    )
    pending = order_events.withColumn(
        "second", event_time + F.when(is_create(), deadline).otherwise(0)
    )
    crossings = _min_later_moment(
        watermarks.unionByName(pending.select("second"), allowMissingColumns=True)
    )
    crossing_seq = F.when(F.col("second") < batch.now, _BEFORE_BATCH).otherwise(
        F.col("first_beyond")
    )
    return lookup(pending, crossings, ["second"], "left").select(
        "seq", "order_id", "event_type", "ts", "is_new", crossing_seq.alias("passed")
    )


def _with_early_arriving_payment(
    create_events: DataFrame, create_count: int, order_events: DataFrame, deadline: int
) -> DataFrame:
    """Set ``pay_ts`` to the earliest payment that occurred after a create event but arrived first.

    Payments are deduplicated per order and second, then collected into time buckets of twice the
    deadline, which bounds the size of each array.
    """
    time_bucket = period_index("ts", deadline)
    order_ids = create_events.select("order_id").distinct()
    payments = (
        lookup(
            order_events.where(is_pay()),
            order_ids,
            ["order_id"],
            "left_semi",
            create_count,
        )
        .groupBy("order_id", "ts")
        .agg(F.min("seq").alias("seq"))
        .withColumn("span", F.explode(F.array(time_bucket - 1, time_bucket)))
        .groupBy("order_id", "span")
        .agg(F.collect_list(F.struct("ts", "seq")).alias("payments"))
    )
    early_payments = F.filter(
        "payments",
        lambda payment: (payment.ts > F.col("ts")) & (payment.seq < F.col("seq")),
    )
    with input_size_hint(create_events.sparkSession, create_count):
        joined = lookup(
            create_events.withColumn("span", time_bucket),
            payments,
            ["order_id", "span"],
            "left",
        )
    return joined.withColumn("pay_ts", F.array_min(early_payments)["ts"]).drop(
        "span", "payments"
    )


def _released_creates_and_late_payments(order_events: DataFrame) -> DataFrame:
    """Return the create events finalized in a batch, along with the batch's late payments.

    ``is_overtaken`` flags an on-time create event that arrived after the watermark had passed one
    of its payments. Its ``pay_ts`` must be resolved separately.
    """
    arrival_seq = F.when(F.col("is_new"), F.col("seq")).otherwise(_BEFORE_BATCH)
    finalized_payment = F.struct(
        F.greatest(arrival_seq, "passed").alias("moment"), "ts"
    )
    finalized_seq = F.least("pay.moment", "passed")
    is_released = (
        is_create()
        & finalized_seq.isNotNull()
        & (F.col("is_new") | (finalized_seq > _BEFORE_BATCH))
    )
    is_late = F.coalesce(F.col("passed") < arrival_seq, F.lit(False))
    return (
        Timeline.of(order_events, ["order_id"])
        .after(
            pay=running_min(
                F.when(is_pay() & all_not_null("passed"), finalized_payment)
            )
        )
        .rows.where(is_released | is_late)
        .withColumns(
            {
                "pay_ts": F.when(F.col("pay.moment") == finalized_seq, F.col("pay.ts")),
                "release_seq": F.nullif(
                    F.greatest(arrival_seq, finalized_seq), F.lit(_AFTER_BATCH)
                ),
                "is_late": is_late,
                "is_overtaken": ~is_late & (finalized_seq < arrival_seq),
            }
        )
        .drop("is_new", "passed", "pay")
    )


def _build_release_notices(create_events: DataFrame, deadline: int) -> DataFrame:
    """Build a notice for each finalized create event."""
    pay_ts = F.when(seconds_between("ts", "pay_ts") < deadline, F.col("pay_ts"))
    outcomes = create_events.withColumns({"pay_ts": pay_ts, "create_ts": F.col("ts")})
    is_on_time = ~F.col("is_late")
    return orders.with_payment_status(outcomes).select(
        F.col("seq").alias("create_seq"),
        "order_id",
        F.when(is_on_time, F.col("status")).otherwise(LATE).alias("status"),
        F.when(is_on_time, F.col("code")).alias("code"),
        F.when(is_on_time, orders.decided_ts(deadline)).alias("due_ts"),
        "release_seq",
    )


def order_notices(
    spark: SparkSession,
    source: str,
    destination: str,
    checkpoint: str,
    topic: str = NOTICE_TOPIC,
    deadline: int = orders.PAYMENT_TIMEOUT_SECONDS,
    lateness: int = 0,
    rejects: str | None = None,
    max_files: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> StreamingJob:
    """Publish each order's payment or timeout to a topic as JSON, as soon as it is final.

    Files must arrive in seq order. The watermark is the maximum event time so far minus the
    lateness, and a notice is emitted at the first row that advances the watermark past its due
    time. A create event that arrives after its own deadline gets the status Late. It is also
    written to the rejects table, as is a payment that arrives behind the watermark and triggers no
    notice. A replayed batch publishes its notices to Kafka again (at-least-once delivery).
    """
    feed = record_feed(
        stream_order_records(spark, source, max_files), rejects, checkpoint
    )
    input_rows = with_heartbeats(feed.events, checkpoint)
    watermarked = with_watermark(input_rows, lateness, keep=is_create() | is_pay())
    buffered = buffer_in_state(
        watermarked, add_seconds("ts", deadline + 1), feed.evidence
    )

    def publish_notices(batch: MicroBatch) -> DataFrame | None:
        input_count, violates_seq_order = batch.rows.selectExpr(
            "count_if(count IS NULL)",
            "min(if(count IS NULL, seq, NULL)) < max(if(is_new, NULL, seq))",
        ).first()
        if violates_seq_order:
            raise InvalidInput(f"batch {batch.batch_id} is out of seq order")
        if batch.batch_id and not input_count:
            return None
        order_events = materialize(_with_watermark_crossing(batch, lateness, deadline))
        classified = materialize(_released_creates_and_late_payments(order_events))
        out_of_order, counts = materialize_with_metrics(
            classified.where("is_late OR is_overtaken"),
            late=F.count_if("is_late"),
            overtaken=F.count_if("is_overtaken"),
        )
        create_events = classified.where(is_create() & ~F.col("is_overtaken"))
        if unresolved_count := counts["overtaken"]:
            unresolved = out_of_order.where("is_overtaken")
            create_events = create_events.unionByName(
                _with_early_arriving_payment(
                    unresolved, unresolved_count, order_events, deadline
                )
            )
        notices = _build_release_notices(create_events, deadline)
        messages = notices.select(F.to_json(F.struct("*")).alias("raw_line"))
        publish(messages, destination, topic, properties, batch.batch_id)
        if not counts["late"]:
            return None
        release_seqs = (
            classified.where("NOT is_late").selectExpr("release_seq AS seq").distinct()
        )
        return materialize(
            out_of_order.where("is_late").join(release_seqs, "seq", "left_anti")
        )

    def read_notices() -> DataFrame:
        notice = F.from_json(
            F.col("record_value").cast("string"), NOTICES_SCHEMA
        ).alias("notice")
        return (
            read_topic(spark, destination, topic, properties)
            .select(notice)
            .select("notice.*")
        )

    # Input rows have a null count, which distinguishes them from state rows.
    combined = buffered.unionByName(input_rows, allowMissingColumns=True)
    writer = process_updated_groups(
        feed,
        combined,
        never_late,
        publish_notices,
        recall=lambda prev_watermark, watermark: True,
    )
    return StreamingJob(spark, checkpoint, writer, read_notices)
