"""Named queries on orders and their payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics import orders
from footfall.jobs import alerts
from footfall.jobs.order_status import OrderStatusTable
from footfall.plans import sql
from footfall.plans.workspace import create_output_paths
from footfall.sinks.tables import write_table
from footfall.sources.warehouse import Warehouse
from footfall.streaming import alerts as live_alerts
from footfall.streaming.notices import order_notices
from footfall.streaming.replay import plan_increments, replaying

_CREATES = f"""{sql.ORDER_EVENTS},
creates AS (
    SELECT c.seq, c.order_id, c.t, min(p.t) - c.t AS delay,
        CASE WHEN delay < 900 THEN min(p.t) END AS paid_t
    FROM steps c LEFT JOIN (SELECT * FROM steps WHERE event_type = 'pay') p
        ON p.order_id = c.order_id AND (p.t, p.seq) > (c.t, c.seq)
    WHERE c.event_type = 'create' GROUP BY c.seq, c.order_id, c.t)"""

_STATUS = """
    CASE WHEN paid_t IS NULL THEN 'Request-timed-out' ELSE 'Success' END AS status,
    (paid_t IS NULL)::INT AS code"""

ORDER_OUTCOMES_SQL = f"""
WITH {_CREATES}
SELECT seq AS create_seq, order_id, {sql.timestamp("t")} AS create_ts,
    {sql.timestamp("paid_t")} AS pay_ts, {_STATUS}
FROM creates"""


def order_outcomes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Classify each created order as paid within 15 minutes or timed out."""
    source = Warehouse(spark, warehouse).path("order_events")
    return alerts.order_outcomes(
        spark, source, **create_output_paths(spark, "paid", "timed_out", "rejects")
    )


SINK_RESULTS_SQL = ORDER_OUTCOMES_SQL


def sink_results(spark: SparkSession, warehouse: str) -> DataFrame:
    """Export order outcomes as JSON Lines for downstream systems."""
    outcomes = orders.compute_order_outcomes(Warehouse(spark, warehouse).orders())
    return write_table(
        outcomes, file_format="json", **create_output_paths(spark, "path")
    )


STREAM_ORDER_OUTCOMES_SQL = ORDER_OUTCOMES_SQL


def stream_order_outcomes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute order outcomes with a streaming query."""
    with replaying(spark) as replay:
        source = replay.records(Warehouse(spark, warehouse).table("order_events"))
        paths = create_output_paths(spark, "output")
        return replay.run(live_alerts.order_outcomes, source, **paths)


ROUTE_ORDER_OUTCOMES_SQL = f"""
WITH {_CREATES}
SELECT seq AS create_seq, CASE WHEN paid_t IS NULL THEN 'timed_out' ELSE 'paid' END AS route,
    order_id, {_STATUS}, {sql.timestamp("coalesce(paid_t, t + 900)")} AS decided_ts
FROM creates"""


def route_order_outcomes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stream paid and timed-out orders to separate tables."""
    with replaying(spark) as replay:
        source = replay.records(Warehouse(spark, warehouse).table("order_events"))
        paths = create_output_paths(spark, "paid", "timed_out")
        return replay.run(live_alerts.route_order_outcomes, source, **paths)


STREAM_ORDER_NOTICES_SQL = f"""
WITH {sql.ORDER_EVENTS},
clocks AS (SELECT *, max(t) OVER (ORDER BY seq) AS clock FROM steps),
ticks AS (SELECT clock, min(seq) AS seq FROM clocks GROUP BY clock),
timed AS (
    SELECT c.*, ticks.seq AS passed
    FROM clocks c ASOF LEFT JOIN ticks ON c.t + if(event_type = 'create', 900, 0) < ticks.clock),
options AS (
    SELECT c.*, p.t AS pay_t, p.seq AS pay_seq,
        least(c.passed, min(greatest(p.seq, p.passed)) FILTER (p.passed IS NOT NULL) OVER own)
            AS due,
        CASE WHEN due IS NOT NULL THEN greatest(c.seq, due) END AS release_seq
    FROM timed c LEFT JOIN (SELECT * FROM timed WHERE event_type = 'pay') p
        ON p.order_id = c.order_id AND (p.t, p.seq) > (c.t, c.seq) AND p.t < c.t + 900
    WHERE c.event_type = 'create' WINDOW own AS (PARTITION BY c.seq)),
creates AS (
    SELECT seq, order_id, t, release_seq, clock <= t + 900 AS in_time,
        min(pay_t) FILTER (pay_seq <= release_seq OR release_seq IS NULL) AS paid_t
    FROM options GROUP BY ALL)
SELECT seq AS create_seq, order_id, if(in_time, status, 'Late') AS status,
    if(in_time, code, NULL) AS code,
    {sql.timestamp("if(in_time, coalesce(paid_t, t + 900), NULL)")} AS due_ts, release_seq
FROM (SELECT *, {_STATUS} FROM creates)"""


def stream_order_notices(spark: SparkSession, warehouse: str) -> DataFrame:
    """Publish each order's notification to a topic when an input row finalizes its outcome."""
    with replaying(spark) as replay:
        source = replay.feed(
            Warehouse(spark, warehouse).table("order_events"), F.col("seq")
        )
        return replay.run(
            order_notices,
            source,
            **create_output_paths(spark, "destination", "rejects"),
        )


ORDER_TIMEOUT_RATE_SQL = f"""
WITH {_CREATES}
SELECT window_end, count(*) AS created, count(*) FILTER (paid_t IS NULL) AS timed_out,
    timed_out / created AS timeout_rate, avg(paid_t - t) AS mean_pay_seconds
FROM {sql.explode_windows("creates", 3600, 300)} GROUP BY window_end"""


def order_timeout_rate(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the order timeout rate over one-hour windows sliding every five minutes."""
    return orders.compute_timeout_rate(Warehouse(spark, warehouse).orders())


OPEN_ORDER_BACKLOG_SQL = f"""
WITH {_CREATES}
SELECT {sql.timestamp("instant")} AS minute_ts, count(*) AS open_orders,
    count(*) FILTER (paid_t IS NULL) AS will_time_out
FROM (SELECT *, (t // 60 + unnest(range(16))) * 60 AS instant FROM creates)
WHERE instant >= t AND instant < coalesce(paid_t, t + 900) GROUP BY instant"""


def open_order_backlog(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the orders pending payment at each minute and how many of them later time out."""
    return orders.count_pending_orders(Warehouse(spark, warehouse).orders())


UNMATCHED_PAYMENTS_SQL = f"""
WITH {sql.ORDER_EVENTS},
numbered AS (SELECT *, row_number() OVER (ORDER BY t, seq) AS n FROM steps),
pays AS (
    SELECT p.seq, p.order_id, p.t, p.n, max(c.t) AS create_t, max(c.n) AS create_n
    FROM numbered p LEFT JOIN (SELECT * FROM numbered WHERE event_type = 'create') c
        ON c.order_id = p.order_id AND c.n < p.n
    WHERE p.event_type = 'pay' GROUP BY ALL)
SELECT seq, order_id, {sql.timestamp("t")} AS pay_ts, {sql.timestamp("create_t")} AS create_ts,
    CASE WHEN create_n IS NULL THEN 'no_create'
        WHEN n > min(n) OVER (PARTITION BY create_n) THEN 'repeat'
        WHEN t - create_t >= 900 THEN 'overdue' END AS reason
FROM pays QUALIFY reason IS NOT NULL"""


def unmatched_payments(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find orphaned, duplicate and overdue payments for refund or review."""
    return orders.unmatched_payments(Warehouse(spark, warehouse).orders())


PAYMENT_DELAY_PERCENTILES_SQL = f"""
WITH {_CREATES},
days AS (
    SELECT {sql.day("t")} AS create_date, count(*) AS created, count(delay) AS paid,
        count(paid_t) AS paid_in_time, list(delay ORDER BY delay NULLS LAST) AS delays
    FROM creates GROUP BY create_date)
SELECT create_date, created, paid, paid_in_time, delays[(paid * 50 + 99) // 100] AS p50_seconds,
    delays[(paid * 90 + 99) // 100] AS p90_seconds, delays[(paid * 99 + 99) // 100] AS p99_seconds
FROM days"""


def payment_delay_percentiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute exact daily percentiles of the delay from order creation to payment."""
    return orders.compute_payment_delay_percentiles(
        Warehouse(spark, warehouse).orders()
    )


UPSERT_ORDER_STATUS_SQL = f"""
WITH {sql.ORDER_EVENTS}
SELECT order_id, last(event_type ORDER BY t, seq) AS last_type,
    {sql.timestamp("max(t)")} AS last_ts,
    {sql.timestamp("min(t) FILTER (event_type = 'create')")} AS first_create_ts,
    {sql.timestamp("min(t) FILTER (event_type = 'pay')")} AS first_pay_ts, count(*) AS event_count
FROM steps GROUP BY order_id"""


def upsert_order_status(spark: SparkSession, warehouse: str) -> DataFrame:
    """Upsert incremental batches in arrival order and return each order's current status."""
    events = Warehouse(spark, warehouse).orders()
    increments = plan_increments(events)
    table = OrderStatusTable(spark, **create_output_paths(spark, "path"))
    for increment_id in range(increments.count):
        table.upsert(
            events.where(increments.number == increment_id), f"increment-{increment_id}"
        )
    return table.read()
