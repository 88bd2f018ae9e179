"""Batch jobs that build login alert and order outcome tables from typed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics import logins, orders
from footfall.jobs.ingest import load_valid_logins, load_valid_orders
from footfall.sinks.tables import write_table
from footfall.storage import materialize, temporary_folder


def login_burst_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    rejects: str,
    horizon: int = logins.HORIZON,
    threshold: int = logins.THRESHOLD,
) -> DataFrame:
    """Alert on accounts whose failed logins, buffered for horizon seconds, reach the threshold."""
    attempts = load_valid_logins(spark, source, rejects)
    return write_table(
        logins.detect_buffered_failure_bursts(attempts, horizon, threshold), output
    )


def login_consecutive_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    rejects: str,
    within: int = logins.HORIZON,
) -> DataFrame:
    """Alert on each pair of consecutive failed logins for an account within the time limit."""
    attempts = load_valid_logins(spark, source, rejects)
    return write_table(logins.detect_consecutive_failures(attempts, within), output)


def order_outcomes(
    spark: SparkSession,
    source: str,
    paid: str,
    timed_out: str,
    rejects: str,
    deadline: int = orders.PAYMENT_TIMEOUT_SECONDS,
) -> DataFrame:
    """Write orders paid before the deadline and timed-out orders to separate tables."""
    events = load_valid_orders(spark, source, rejects)
    with temporary_folder(spark) as folder:
        outcomes = materialize(orders.compute_order_outcomes(events, deadline), folder)
        is_paid = F.col("status") == orders.PAID
        paid_orders = write_table(outcomes.where(is_paid), paid)
        return paid_orders.unionByName(write_table(outcomes.where(~is_paid), timed_out))
