"""Account attack detection on login attempts with a non-null user ID and timestamp."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import (
    is_failure,
    is_post,
    is_purchase,
    is_success,
    all_not_null,
)
from footfall.functions.time import DAY, MINUTE, SlidingWindow, seconds_between
from footfall.operators import bursts, graphs, sequences
from footfall.operators.skew import lookup
from footfall.operators.sliding import distinct_count_intervals, explode_windows
from footfall.operators.timeline import Timeline, nearest_non_null, total
from footfall.storage import keeps_only_result, materialize

HORIZON = 5
THRESHOLD = 5
PURCHASE_LOOKBACK = 15 * MINUTE
LAST_TEN_MINUTES = SlidingWindow(10 * MINUTE, MINUTE)

# Alert field values expected by downstream consumers.
BURST_CODE = 1
CONSECUTIVE_CODE = 500
ALERT_TYPE = "error"
ALERT_MESSAGE = "Exists danger behavior!!!"

# Placeholders the login service writes when the client IP is unknown.
NO_ADDRESS = ("", "unknown")
# Placeholder user ID for unauthenticated requests in the web log.
ANONYMOUS = "-"


def _with_alert_columns(df: DataFrame, code: int) -> DataFrame:
    return df.withColumns(
        {
            "code": F.lit(code),
            "alert_type": F.lit(ALERT_TYPE),
            "message": F.lit(ALERT_MESSAGE),
        }
    )


def failures(logins: DataFrame) -> DataFrame:
    """Filter logins to failed attempts."""
    return logins.where(is_failure())


def filter_known_ips(df: DataFrame) -> DataFrame:
    """Drop rows whose ``ip`` is null or a placeholder."""
    return df.where(~F.col("ip").isin(*NO_ADDRESS))


def find_accounts_over_failure_threshold(
    logins: DataFrame, threshold: int = THRESHOLD
) -> DataFrame:
    """Return accounts with at least ``threshold`` failures across the entire input."""
    totals = (
        failures(logins).groupBy("user_id").agg(F.count("*").alias("failure_count"))
    )
    return totals.where(F.col("failure_count") >= threshold)


def count_failures_per_flush(logins: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Count failures per account and buffer flush.

    Each failure schedules a flush ``horizon`` seconds later.
    """
    buffers = bursts.group_by_flush_deadline(failures(logins), "user_id", horizon)
    return buffers.withColumnRenamed("events", "failure_count")


def detect_buffered_failure_bursts(
    logins: DataFrame, horizon: int = HORIZON, threshold: int = THRESHOLD
) -> DataFrame:
    """Alert on each flush with at least ``threshold`` failures (the buffer rule).

    A successful login does not reset the count.
    """
    flagged = count_failures_per_flush(logins, horizon).where(
        F.col("failure_count") >= threshold
    )
    return _with_alert_columns(flagged, BURST_CODE)


def detect_rolling_failure_bursts(
    logins: DataFrame, horizon: int = HORIZON, threshold: int = THRESHOLD
) -> DataFrame:
    """Flag each failure with at least ``threshold`` failures in its trailing ``horizon`` seconds.

    This rolling rule also catches bursts that the buffer rule splits across two flushes.
    """
    flagged = bursts.filter_burst_events(
        failures(logins).select("seq", "user_id", "ts"), "user_id", horizon, threshold
    )
    return flagged.select(
        "seq", "user_id", "ts", F.col("span_events").alias("failure_count")
    )


def _find_consecutive_failure_pairs(
    logins: DataFrame, within: int, carry: Sequence[str] = ()
) -> DataFrame:
    return sequences.find_consecutive_pairs(
        logins, ["user_id"], is_failure(), is_failure(), within, carry
    )


def detect_consecutive_failures(logins: DataFrame, within: int = HORIZON) -> DataFrame:
    """Alert on each pair of failed logins for an account with no other attempt in between."""
    pairs = _find_consecutive_failure_pairs(logins, within).select(
        "second_seq", "user_id", "first_ts", "second_ts"
    )
    return _with_alert_columns(pairs, CONSECUTIVE_CODE)


def throttle_failure_alerts(
    logins: DataFrame, within: int = HORIZON, cooldown: int = 10 * MINUTE
) -> DataFrame:
    """Throttle consecutive-failure alerts to one per account every ``cooldown`` seconds."""
    alerts = _find_consecutive_failure_pairs(logins, within).withColumnRenamed(
        "second_ts", "ts"
    )
    return bursts.throttle(alerts, "user_id", cooldown)


def sweep_burst_rule_params(
    logins: DataFrame,
    horizons: Sequence[int] = (5, 30, 300),
    thresholds: Sequence[int] = (3, 5, 10),
) -> DataFrame:
    """Count alerts and alerted accounts for both burst rules across the whole parameter grid."""
    trailing_windows = bursts.compute_trailing_windows(
        failures(logins), "user_id", horizons
    )
    is_buffer = F.col("rule") == "buffer"
    # The buffer rule groups failures by flush; the rolling rule groups them by second.
    flagged_groups = (
        trailing_windows.withColumn("rule", F.explode(F.lit(["buffer", "rolling"])))
        .withColumn(
            "group", F.when(is_buffer, F.col("span_start")).otherwise(F.col("second"))
        )
        .groupBy("rule", F.col("horizon").alias("horizon_seconds"), "user_id", "group")
        .agg(
            F.when(is_buffer, F.sum("events"))
            .otherwise(F.max("span_events"))
            .alias("size"),
            F.when(is_buffer, 1).otherwise(F.sum("events")).alias("alerts"),
        )
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .where(F.col("size") >= F.col("threshold"))
    )
    param_cols = ("rule", "horizon_seconds", "threshold")
    grid = product(("buffer", "rolling"), horizons, thresholds)
    grid_defaults = logins.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, values)) for values in grid))).alias(
            *param_cols
        ),
        F.lit(0).alias("alerts"),
    )
    return (
        flagged_groups.unionByName(grid_defaults, allowMissingColumns=True)
        .groupBy(*param_cols)
        .agg(
            F.sum("alerts").alias("alerts"),
            F.count_distinct("user_id").alias("alerted_users"),
        )
    )


def find_successes_after_failures(
    logins: DataFrame, min_failures: int = 3, within: int = MINUTE
) -> DataFrame:
    """Find likely account takeovers: successful logins shortly after consecutive failures.

    ``new_address`` is true if this was the account's first successful login from that IP.
    """
    is_failed = is_failure().eqNullSafe(True)
    starts_streak = is_failed & ~F.col("previous.failed").eqNullSafe(True)
    timeline = (
        Timeline.of(logins, ["user_id"])
        .before(
            previous=nearest_non_null(F.struct(is_failed.alias("failed"), "ts")),
            place=total(F.lit(1)),
        )
        .before(run=nearest_non_null(F.when(starts_streak, F.struct("ts", "place"))))
    )
    follows_failure = F.col("previous.failed") & (
        seconds_between("previous.ts", "ts") < within
    )
    suspicious_logins = materialize(
        timeline.rows.where(is_success() & follows_failure)
        .select(
            "seq",
            "user_id",
            "ip",
            F.col("ts").alias("success_ts"),
            F.col("run.ts").alias("first_failure_ts"),
            (F.col("place") - F.col("run.place")).alias("failure_count"),
        )
        .where(F.col("failure_count") >= min_failures)
    )
    first_successes = (
        logins.where(is_success())
        .groupBy("user_id", "ip")
        .agg(F.min_by("seq", F.struct("ts", "seq")).alias("first_seq"))
    )
    return lookup(suspicious_logins, first_successes, ["user_id", "ip"], "left").select(
        *suspicious_logins.columns,
        (F.col("seq") == F.col("first_seq")).alias("new_address")
    )


def detect_password_spraying(
    logins: DataFrame, window: SlidingWindow = LAST_TEN_MINUTES, min_accounts: int = 10
) -> DataFrame:
    """Find windows in which one IP has failed logins for many distinct ``accounts``."""
    count_intervals = distinct_count_intervals(
        filter_known_ips(failures(logins)), ["ip"], "user_id", window
    )
    return explode_windows(
        count_intervals.where(F.col("members") >= min_accounts), window
    ).select(
        "ip",
        "window_end",
        F.col("members").alias("accounts"),
        F.col("view_count").alias("failure_count"),
    )


def find_attack_rings(logins: DataFrame, min_failures: int = 3) -> DataFrame:
    """Group accounts into rings, linked by IPs with repeated failed logins on each account.

    A ring is a connected component, identified by its lowest user ID.
    """
    edges = materialize(
        filter_known_ips(failures(logins))
        .groupBy(F.col("user_id").alias("source"), "ip")
        .count()
        .where(F.col("count") >= min_failures)
    )
    # Link each IP's accounts to one hub account to avoid generating all pairwise edges.
    hubs = edges.groupBy("ip").agg(F.min("source").alias("target"))
    components = graphs.connected_components(lookup(edges, hubs, ["ip"]))
    ip_counts = hubs.groupBy(F.col("target").alias("node")).agg(
        F.count("*").alias("addresses")
    )
    rings = (
        components.join(ip_counts, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("ring_id"),
            F.count("*").alias("ring_users"),
            F.sum("addresses").alias("ring_addresses"),
        )
    )
    return lookup(components, rings, ["component"]).select(
        F.col("node").alias("user_id"), "ring_id", "ring_users", "ring_addresses"
    )


@keeps_only_result
def requests_around_alerts(
    logins: DataFrame,
    requests: DataFrame,
    within: int = HORIZON,
    margin: int = 5 * MINUTE,
) -> DataFrame:
    """Count same-IP web requests within ``margin`` seconds of each consecutive-failure alert."""
    alerts = _find_consecutive_failure_pairs(logins, within, carry=["ip"]).select(
        F.col("second_seq").alias("seq"),
        "user_id",
        F.col("second_ip").alias("ip"),
        F.col("second_ts").alias("ts"),
    )
    count_conditions = {"requests": F.lit(True), "post_requests": is_post()}
    traffic = materialize(requests.select("seq", "ts", "ip", "method"))
    request_counts = sequences.count_events_in_range(
        materialize(alerts), traffic, ["ip"], margin, margin, count_conditions
    )
    return request_counts.withColumnRenamed("ts", "alert_ts").drop("last_event_ts")


def flag_risky_purchases(
    events: DataFrame,
    logins: DataFrame,
    lookback: int = PURCHASE_LOOKBACK,
    min_failures: int = 3,
) -> DataFrame:
    """Flag purchases made less than ``lookback`` seconds after repeated failed logins."""
    purchases = events.where(is_purchase() & all_not_null("user_id"))
    failure_counts = sequences.count_events_in_range(
        purchases.select("seq", "user_id", "item_id", "ts"),
        failures(logins),
        ["user_id"],
        before=lookback - 1,
        after=0,
        counts={"failure_count": F.lit(True)},
    )
    return failure_counts.where(
        F.col("failure_count") >= min_failures
    ).withColumnsRenamed({"ts": "buy_ts", "last_event_ts": "last_failure_ts"})


@keeps_only_result
def attribute_requests(
    requests: DataFrame, logins: DataFrame, within: int = DAY
) -> DataFrame:
    """Attribute each anonymous request to the account that last logged in from the same IP.

    Only successful logins less than ``within`` seconds earlier are considered, and ``accounts`` is
    their distinct user count. A login is active until it expires or is superseded by the user's next
    login from that IP, so the count can be computed with a running sum instead of a join.
    """
    epoch_seconds = F.unix_seconds("ts")
    successes = filter_known_ips(logins.where(is_success()))
    login_intervals = (
        Timeline.of(successes, ["ip", "user_id"])
        .after(next_second=nearest_non_null(epoch_seconds))
        .rows
    )
    interval_end = F.least(epoch_seconds + within, "next_second")
    deltas = F.array(
        F.struct(epoch_seconds.alias("second"), F.lit(1).alias("change")),
        F.struct(interval_end.alias("second"), F.lit(-1).alias("change")),
    )
    anonymous_requests = requests.where(F.col("user_id") == ANONYMOUS)
    combined = login_intervals.select(
        "seq", "ip", "ts", "user_id", F.inline(deltas)
    ).unionByName(
        anonymous_requests.select("seq", "ip", "ts", epoch_seconds.alias("second")),
        allowMissingColumns=True,
    )
    is_request = F.isnull("change")
    sort_keys = [F.col("second"), is_request.cast("int"), F.col("seq")]
    timeline = Timeline.of(materialize(combined), ["ip"], sort_keys).before(
        login=nearest_non_null(F.when(F.col("change") == 1, F.struct("user_id", "ts"))),
        accounts=total(F.col("change")),
    )
    return (
        timeline.rows.where(is_request)
        .withColumn("login", F.when(F.col("accounts") > 0, F.col("login")))
        .selectExpr(
            "seq", "ip", "ts", "login.user_id", "login.ts AS login_ts", "accounts"
        )
    )
