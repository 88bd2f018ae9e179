"""Payment status and delay metrics for order events with a non-null order ID and timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import is_create, is_pay, all_not_null
from footfall.functions.time import (
    HOUR,
    MINUTE,
    SlidingWindow,
    add_seconds,
    seconds_between,
    utc_date,
)
from footfall.operators.quantiles import DURATION_PERCENTILES, compute_percentiles
from footfall.operators.sequences import match_next_event
from footfall.operators.sliding import (
    per_slide,
    explode_windows,
    slide_sums_to_intervals,
)
from footfall.operators.timeline import Timeline, nearest_non_null

PAYMENT_TIMEOUT_SECONDS = 15 * MINUTE
DEFAULT_WINDOW = SlidingWindow(HOUR, 5 * MINUTE)

# Outcome statuses and codes expected by downstream consumers.
PAID, PAID_CODE = "Success", 0
TIMED_OUT, TIMED_OUT_CODE = "Request-timed-out", 1


def compute_order_outcomes(
    events: DataFrame, timeout: int = PAYMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Determine whether each create event was paid in less than ``timeout`` seconds.

    Each create event is matched to the order's next payment, ignoring other events, so one payment
    may match several. The input is assumed complete: orders still pending at the end time out.
    """
    create_events = match_next_event(
        events, ["order_id"], is_create(), is_pay(), timeout
    ).select(
        F.col("first_seq").alias("create_seq"),
        "order_id",
        F.col("first_ts").alias("create_ts"),
        F.col("second_ts").alias("pay_ts"),
    )
    return with_payment_status(create_events)


def with_payment_status(create_events: DataFrame) -> DataFrame:
    """Add ``status`` and ``code`` columns. Expects ``pay_ts`` to be null unless paid in time."""
    is_paid = all_not_null("pay_ts")
    return create_events.withColumns(
        {
            "status": F.when(is_paid, PAID).otherwise(TIMED_OUT),
            "code": F.when(is_paid, PAID_CODE).otherwise(TIMED_OUT_CODE),
        }
    )


def decided_ts(timeout: int = PAYMENT_TIMEOUT_SECONDS) -> Column:
    """Return when an outcome became final: the payment time, or the deadline if unpaid."""
    return F.coalesce("pay_ts", add_seconds("create_ts", timeout))


def compute_timeout_rate(
    events: DataFrame,
    timeout: int = PAYMENT_TIMEOUT_SECONDS,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Compute the fraction of create events that time out per window, to detect payment outages."""
    slide_totals = per_slide(
        compute_order_outcomes(events, timeout).withColumnRenamed("create_ts", "ts"),
        [],
        window,
        created=F.count("*"),
        paid=F.count("pay_ts"),
        waited=F.sum(F.coalesce(seconds_between("ts", "pay_ts"), F.lit(0))),
    )
    timeout_count = F.col("created") - F.col("paid")
    return explode_windows(
        slide_sums_to_intervals(slide_totals, [], "created", "paid", "waited"), window
    ).select(
        "window_end",
        "created",
        timeout_count.alias("timed_out"),
        (timeout_count / F.col("created")).alias("timeout_rate"),
        F.try_divide("waited", "paid").alias("mean_pay_seconds"),
    )


def count_pending_orders(
    events: DataFrame, timeout: int = PAYMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Count the create events pending payment at the start of each minute."""

    def ceil_to_epoch_minute(ts: Column | str) -> Column:
        return F.ceil(F.unix_micros(ts) / (MINUTE * 1_000_000))

    pending_intervals = (
        compute_order_outcomes(events, timeout)
        .groupBy(
            ceil_to_epoch_minute("create_ts").alias("first"),
            (ceil_to_epoch_minute(decided_ts(timeout)) - 1).alias("last"),
        )
        .agg(
            F.count("*").alias("creates"),
            F.count_if(F.isnull("pay_ts")).alias("unpaid"),
        )
    )
    return (
        slide_sums_to_intervals(pending_intervals, [], "creates", "unpaid")
        .withColumn("minute", F.explode(F.sequence("first", "last")))
        .select(
            F.timestamp_seconds(F.col("minute") * MINUTE).alias("minute_ts"),
            F.col("creates").alias("open_orders"),
            F.col("unpaid").alias("will_time_out"),
        )
    )


def unmatched_payments(
    events: DataFrame, timeout: int = PAYMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Return payments not matched to a create event, as ``no_create``, ``repeat`` or ``overdue``."""
    timeline = Timeline.of(events.where(is_create() | is_pay()), ["order_id"]).before(
        create_ts=nearest_non_null(F.when(is_create(), F.col("ts"))),
        follows_pay=nearest_non_null(is_pay()),
    )
    reason = (
        F.when(F.isnull("create_ts"), "no_create")
        .when(F.col("follows_pay"), "repeat")
        .when(seconds_between("create_ts", "ts") >= timeout, "overdue")
    )
    return (
        timeline.rows.where(is_pay())
        .select(
            "seq",
            "order_id",
            F.col("ts").alias("pay_ts"),
            "create_ts",
            reason.alias("reason"),
        )
        .where(all_not_null("reason"))
    )


def compute_payment_delay_percentiles(
    events: DataFrame, timeout: int = PAYMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Compute exact daily percentiles of payment delay, including overdue payments."""
    delays = match_next_event(events, ["order_id"], is_create(), is_pay()).select(
        utc_date("first_ts").alias("create_date"),
        seconds_between("first_ts", "second_ts").alias("delay"),
    )
    count_conditions = {
        "created": F.lit(True),
        "paid": all_not_null("delay"),
        "paid_in_time": F.col("delay") < timeout,
    }
    return compute_percentiles(
        delays, ["create_date"], "delay", DURATION_PERCENTILES, count_conditions
    )


def get_current_status(events: DataFrame) -> DataFrame:
    """Summarize each order, taking ``last_type`` from its latest event by event time, not arrival."""
    return merge_statuses(
        events.select(
            "order_id",
            F.col("event_type").alias("last_type"),
            F.col("ts").alias("last_ts"),
            F.col("seq").alias("last_seq"),
            F.when(is_create(), F.col("ts")).alias("first_create_ts"),
            F.when(is_pay(), F.col("ts")).alias("first_pay_ts"),
            F.lit(1).alias("event_count"),
        )
    )


def merge_statuses(statuses: DataFrame) -> DataFrame:
    """Merge partial summaries of disjoint sets of events into one row per order."""
    sort_key = F.struct("last_ts", "last_seq")
    return statuses.groupBy("order_id").agg(
        F.max_by("last_type", sort_key).alias("last_type"),
        F.max("last_ts").alias("last_ts"),
        F.max_by("last_seq", sort_key).alias("last_seq"),
        F.min("first_create_ts").alias("first_create_ts"),
        F.min("first_pay_ts").alias("first_pay_ts"),
        F.sum("event_count").alias("event_count"),
    )
