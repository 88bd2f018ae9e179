"""Named queries on login attempts."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import logins
from footfall.jobs import alerts
from footfall.plans import sql
from footfall.plans.workspace import create_output_paths
from footfall.sources.warehouse import Warehouse
from footfall.streaming import alerts as live_alerts
from footfall.streaming.replay import replaying

FILTER_FAILED_LOGINS_SQL = f"""
WITH {sql.LOGINS} SELECT seq, user_id, ip, status, {sql.timestamp("t")} AS ts FROM failures"""


def filter_failed_logins(spark: SparkSession, warehouse: str) -> DataFrame:
    """Filter the valid login events to failed attempts."""
    return logins.failures(Warehouse(spark, warehouse).logins())


LOGIN_FAILURE_TOTALS_SQL = f"""
WITH {sql.LOGINS}
SELECT user_id, count(*) AS failure_count FROM failures GROUP BY user_id HAVING count(*) >= 5"""


def login_failure_totals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find accounts with five or more failed logins in total."""
    return logins.find_accounts_over_failure_threshold(
        Warehouse(spark, warehouse).logins()
    )


def _failure_windows_sql(horizon: int) -> str:
    return f"""
    SELECT a.seq, user_id, a.t, {horizon} AS horizon, count(*) AS held, min(b.t) AS earliest
    FROM failures a JOIN failures b USING (user_id) WHERE b.t BETWEEN a.t - {horizon} AND a.t
    GROUP BY a.seq, user_id, a.t"""


LOGIN_FAILURE_BURSTS_SQL = f"""
WITH {sql.LOGINS}
SELECT user_id, {sql.timestamp("earliest + 5")} AS flush_ts, count(*) AS failure_count
FROM ({_failure_windows_sql(5)}) GROUP BY ALL"""


def login_failure_bursts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count failed logins per flush of each account's five-second buffer, with no threshold."""
    return logins.count_failures_per_flush(Warehouse(spark, warehouse).logins())


_ALERT = "'error' AS alert_type, 'Exists danger behavior!!!' AS message"

LOGIN_FAILURE_ALERTS_SQL = f"""
SELECT *, 1 AS code, {_ALERT} FROM ({LOGIN_FAILURE_BURSTS_SQL}) WHERE failure_count >= 5"""


def login_failure_alerts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Generate alerts for five or more failed logins in one five-second buffer."""
    source = Warehouse(spark, warehouse).path("login_events")
    return alerts.login_burst_alerts(
        spark, source, **create_output_paths(spark, "output", "rejects")
    )


STREAM_LOGIN_BURSTS_SQL = LOGIN_FAILURE_ALERTS_SQL


def stream_login_bursts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stream alerts for five or more failed logins in one five-second buffer."""
    with replaying(spark) as replay:
        source = replay.records(Warehouse(spark, warehouse).table("login_events"))
        paths = create_output_paths(spark, "output")
        return replay.run(live_alerts.login_burst_alerts, source, **paths)


LOGIN_FAILURE_ROLLING_SQL = f"""
WITH {sql.LOGINS}
SELECT seq, user_id, {sql.timestamp("t")} AS ts, held AS failure_count
FROM ({_failure_windows_sql(5)}) WHERE held >= 5"""


def login_failure_rolling(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find failed logins where the account's rolling five-second failure count is at least five."""
    return logins.detect_rolling_failure_bursts(Warehouse(spark, warehouse).logins())


LOGIN_RULE_SWEEP_SQL = f"""
WITH {sql.LOGINS},
spans AS ({_failure_windows_sql(5)} UNION ALL {_failure_windows_sql(30)} UNION ALL {_failure_windows_sql(300)}),
judged AS (
    SELECT 'rolling' AS rule, horizon, user_id, held FROM spans
    UNION ALL
    SELECT 'buffer', horizon, user_id, count(*) FROM spans GROUP BY horizon, user_id, earliest),
settings AS (
    SELECT *, unnest([3, 5, 10]) AS threshold FROM (
        SELECT *, unnest([5, 30, 300]) AS horizon
        FROM (SELECT unnest(['buffer', 'rolling']) AS rule)))
SELECT rule, horizon AS horizon_seconds, threshold, count(*) FILTER (held >= threshold) AS alerts,
    count(DISTINCT user_id) FILTER (held >= threshold) AS alerted_users
FROM settings LEFT JOIN judged USING (rule, horizon) GROUP BY 1, 2, 3"""


def login_rule_sweep(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count alerts from the buffer and rolling rules for nine parameter combinations each."""
    return logins.sweep_burst_rule_params(Warehouse(spark, warehouse).logins())


_NUMBERED = f"""{sql.LOGINS},
numbered AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY t, seq) AS n FROM logins)"""

_PAIRS = f"""{_NUMBERED},
pairs AS MATERIALIZED (
    SELECT b.*, a.t AS first_t
    FROM numbered a JOIN numbered b ON a.user_id = b.user_id AND a.n + 1 = b.n
    WHERE a.status = 'error' AND b.status = 'error' AND b.t - a.t < 5)"""

LOGIN_CONSECUTIVE_ALERTS_SQL = f"""
WITH {_PAIRS}
SELECT seq AS second_seq, user_id, {sql.timestamp("first_t")} AS first_ts,
    {sql.timestamp("t")} AS second_ts, 500 AS code, {_ALERT}
FROM pairs"""


def login_consecutive_alerts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Generate an alert for each pair of consecutive failed logins under five seconds apart."""
    source = Warehouse(spark, warehouse).path("login_events")
    return alerts.login_consecutive_alerts(
        spark, source, **create_output_paths(spark, "output", "rejects")
    )


STREAM_CONSECUTIVE_PAIRS_SQL = LOGIN_CONSECUTIVE_ALERTS_SQL


def stream_consecutive_pairs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stream alerts for consecutive failed logins."""
    with replaying(spark) as replay:
        source = replay.records(Warehouse(spark, warehouse).table("login_events"))
        paths = create_output_paths(spark, "output")
        return replay.run(live_alerts.login_consecutive_alerts, source, **paths)


LOGIN_ALERTS_THROTTLED_SQL = f"""
WITH RECURSIVE {_PAIRS},
sent(user_id, sent_t) AS (
    SELECT user_id, min(t) FROM pairs GROUP BY user_id
    UNION ALL
    SELECT user_id, min(t) FROM sent JOIN pairs USING (user_id)
    WHERE t >= sent_t + 600 GROUP BY user_id)
SELECT user_id, {sql.timestamp("sent_t")} AS sent_ts, count(*) - 1 AS suppressed
FROM sent JOIN pairs USING (user_id) WHERE t >= sent_t AND t < sent_t + 600 GROUP BY ALL"""


def login_alerts_throttled(spark: SparkSession, warehouse: str) -> DataFrame:
    """Throttle consecutive-failure alerts to one per account every ten minutes."""
    return logins.throttle_failure_alerts(Warehouse(spark, warehouse).logins())


REQUESTS_AROUND_LOGIN_ALERTS_SQL = f"""
WITH {_PAIRS}, {sql.REQUESTS}
SELECT a.seq, a.user_id, a.ip, {sql.timestamp("a.t")} AS alert_ts, count(r.seq) AS requests,
    count(*) FILTER (r.method = 'POST') AS post_requests
FROM pairs a LEFT JOIN requests r ON r.ip = a.ip AND r.t BETWEEN a.t - 300 AND a.t + 300
GROUP BY ALL"""


def requests_around_login_alerts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count web requests from the same IP within five minutes of each consecutive-failure alert."""
    feeds = Warehouse(spark, warehouse)
    return logins.requests_around_alerts(feeds.logins(), feeds.requests())


SUCCESS_AFTER_FAILURES_SQL = f"""
WITH {_NUMBERED},
runs AS (
    SELECT user_id, min(t) AS first_t, max(t) AS last_t, max(n) AS last_n, count(*) AS failure_count
    FROM (
        SELECT *, n - row_number() OVER (PARTITION BY user_id ORDER BY n) AS run
        FROM numbered WHERE status = 'error')
    GROUP BY user_id, run)
SELECT s.seq, s.user_id, s.ip, {sql.timestamp("s.t")} AS success_ts,
    {sql.timestamp("first_t")} AS first_failure_ts, failure_count,
    CASE WHEN s.ip IS NOT NULL THEN NOT EXISTS (
        SELECT 1 FROM numbered e
        WHERE e.user_id = s.user_id AND e.ip = s.ip AND e.status = 'success' AND e.n < s.n)
    END AS new_address
FROM numbered s JOIN runs ON s.user_id = runs.user_id AND s.n = last_n + 1
WHERE s.status = 'success' AND failure_count >= 3 AND s.t - last_t < 60"""


def success_after_failures(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find successful logins that immediately follow three or more consecutive failures."""
    return logins.find_successes_after_failures(Warehouse(spark, warehouse).logins())


_TRACED = (
    f"{sql.LOGINS}, traced AS (SELECT * FROM failures WHERE ip NOT IN ('', 'unknown'))"
)

PASSWORD_SPRAYING_ADDRESSES_SQL = f"""
WITH {_TRACED}
SELECT ip, window_end, count(DISTINCT user_id) AS accounts, count(*) AS failure_count
FROM {sql.explode_windows("traced", 600, 60)} GROUP BY ALL HAVING accounts >= 10"""


def password_spraying_addresses(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find IP addresses with failed logins on ten or more accounts within ten minutes."""
    return logins.detect_password_spraying(Warehouse(spark, warehouse).logins())


LOGIN_ATTACK_RINGS_SQL = f"""
WITH RECURSIVE {_TRACED},
links AS MATERIALIZED (SELECT user_id, ip FROM traced GROUP BY ALL HAVING count(*) >= 3),
reached(user_id, other) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT reached.user_id, b.user_id
    FROM reached JOIN links a ON a.user_id = other JOIN links b ON b.ip = a.ip)
SELECT reached.user_id, min(other) AS ring_id, count(DISTINCT other) AS ring_users,
    count(DISTINCT ip) AS ring_addresses
FROM reached JOIN links ON links.user_id = other GROUP BY reached.user_id"""


def login_attack_rings(spark: SparkSession, warehouse: str) -> DataFrame:
    """Group attacked accounts into connected components linked by shared failed-login IPs."""
    return logins.find_attack_rings(Warehouse(spark, warehouse).logins())


STREAM_RISKY_PURCHASES_SQL = f"""
WITH {sql.LOGINS}, {sql.ITEM_EVENTS}
SELECT b.seq, user_id, b.item_id, {sql.timestamp("b.t")} AS buy_ts, count(*) AS failure_count,
    {sql.timestamp("max(f.t)")} AS last_failure_ts
FROM actions b JOIN failures f USING (user_id)
WHERE b.behavior = 'buy' AND b.t - f.t BETWEEN 0 AND 899 GROUP BY ALL HAVING count(*) >= 3"""


def stream_risky_purchases(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stream alerts for purchases preceded by three or more failed logins within 15 minutes."""
    feeds = Warehouse(spark, warehouse)
    with replaying(spark) as replay:
        sources = replay.in_step(
            feeds.table("item_events"), feeds.table("login_events")
        )
        paths = create_output_paths(spark, "output")
        return replay.run(live_alerts.risky_purchases, *sources, **paths)


ATTRIBUTE_ANONYMOUS_REQUESTS_SQL = f"""
WITH {sql.LOGINS}, {sql.REQUESTS},
successes AS (SELECT * FROM logins WHERE status = 'success' AND ip NOT IN ('', 'unknown'))
SELECT r.seq, r.ip, {sql.timestamp("r.t")} AS ts, last(s.user_id ORDER BY s.t, s.seq) AS user_id,
    {sql.timestamp("max(s.t)")} AS login_ts, count(DISTINCT s.user_id) AS accounts
FROM requests r LEFT JOIN successes s ON s.ip = r.ip AND r.t - s.t BETWEEN 0 AND 86399
WHERE r.user_id = '-' GROUP BY r.seq, r.ip, r.t"""


def attribute_anonymous_requests(spark: SparkSession, warehouse: str) -> DataFrame:
    """Attribute each anonymous request to the last account to log in from its IP within a day."""
    feeds = Warehouse(spark, warehouse)
    return logins.attribute_requests(feeds.requests(), feeds.logins())
