"""Named queries on shopper behaviour."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import shoppers
from footfall.plans import sql
from footfall.sources.warehouse import Warehouse

CONSECUTIVE_PAIRS_SQL = f"""
WITH {sql.ITEM_EVENTS},
numbered AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY t, seq) AS n FROM actions)
SELECT a.seq AS first_seq, b.seq AS second_seq, a.user_id,
    {sql.timestamp("a.t")} AS first_ts, {sql.timestamp("b.t")} AS second_ts,
    a.item_id AS first_item_id, b.item_id AS second_item_id
FROM numbered a JOIN numbered b ON a.user_id = b.user_id AND a.n + 1 = b.n
WHERE a.behavior = 'pv' AND b.behavior = 'cart' AND b.t - a.t < 60"""


def consecutive_pairs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find views where the user's next event is an add-to-cart within one minute."""
    return shoppers.find_impulse_carts(Warehouse(spark, warehouse).item_events())


FOLLOWED_BY_WITHIN_SQL = f"""
WITH {sql.ITEM_EVENTS}
SELECT a.seq AS first_seq, b.seq AS second_seq, user_id, item_id,
    {sql.timestamp("a.t")} AS first_ts, {sql.timestamp("b.t")} AS second_ts
FROM actions a JOIN actions b USING (user_id, item_id)
WHERE a.behavior = 'pv' AND b.behavior = 'buy' AND (b.t, b.seq) > (a.t, a.seq) AND b.t - a.t < 3600
QUALIFY row_number() OVER (PARTITION BY a.seq ORDER BY b.t, b.seq) = 1"""


def followed_by_within(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find views that converted to a purchase of the same item within one hour."""
    return shoppers.find_converting_views(Warehouse(spark, warehouse).item_events())


UNMATCHED_WITHIN_SQL = f"""
WITH {sql.ITEM_EVENTS}
SELECT seq, user_id, item_id, {sql.timestamp("t")} AS cart_ts,
    {sql.timestamp("t + 86400")} AS deadline_ts
FROM actions a
WHERE behavior = 'cart' AND user_id IS NOT NULL AND item_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM actions b
    WHERE b.user_id = a.user_id AND b.item_id = a.item_id AND b.behavior = 'buy'
        AND (b.t, b.seq) > (a.t, a.seq) AND b.t - a.t < 86400)"""


def unmatched_within(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find add-to-cart events with no matching purchase within 24 hours."""
    return shoppers.find_abandoned_carts(Warehouse(spark, warehouse).item_events())


CONVERSION_FUNNEL_SQL = f"""
WITH {sql.PAGE_VIEWS},
entries AS (
    SELECT * FROM page_views WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY t, seq) = 1),
carts AS (SELECT * FROM actions WHERE behavior = 'cart'),
buys AS (SELECT * FROM actions WHERE behavior = 'buy')
SELECT {sql.day("v.t")} AS view_date, count(DISTINCT v.seq) AS viewed,
    count(DISTINCT v.seq) FILTER (c.seq IS NOT NULL) AS carted,
    count(DISTINCT v.seq) FILTER (b.seq IS NOT NULL) AS bought, bought / viewed AS conversion
FROM entries v
LEFT JOIN carts c ON c.user_id = v.user_id AND c.item_id = v.item_id
    AND (c.t, c.seq) > (v.t, v.seq) AND c.t - v.t < 86400
LEFT JOIN buys b ON b.user_id = c.user_id AND b.item_id = c.item_id
    AND (b.t, b.seq) > (c.t, c.seq) AND b.t - v.t < 86400
GROUP BY view_date"""


def conversion_funnel(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the daily funnel from first view to add-to-cart to purchase within 24 hours."""
    return shoppers.conversion_funnel(Warehouse(spark, warehouse).item_events())


SHOPPER_SESSIONS_SQL = f"""
WITH {sql.ITEM_EVENTS},
gaps AS (
    SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t, seq) AS gap
    FROM actions WHERE user_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY t, seq) AS number
    FROM gaps)
SELECT user_id, {sql.timestamp("min(t)")} AS start_ts, {sql.timestamp("max(t)")} AS end_ts,
    count(*) AS event_count, count(*) FILTER (behavior = 'pv') AS views,
    count(*) FILTER (behavior = 'buy') AS purchases, count(DISTINCT item_id) AS distinct_items
FROM numbered GROUP BY user_id, number"""


def shopper_sessions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Sessionize each shopper's events using a 30-minute inactivity gap."""
    return shoppers.summarize_sessions(Warehouse(spark, warehouse).item_events())


APPROX_DWELL_QUANTILES_SQL = f"""
WITH {sql.ITEM_EVENTS},
stays AS (
    SELECT *, lead(t) OVER (PARTITION BY user_id ORDER BY t, seq) - t AS dwell
    FROM actions WHERE user_id IS NOT NULL),
sorted AS (
    SELECT category_id, count(*) AS n, list(dwell ORDER BY dwell) AS dwells FROM stays
    WHERE behavior = 'pv' AND category_id IS NOT NULL AND dwell < 1800 GROUP BY category_id)
SELECT category_id, n AS dwell_count, dwells[(n * 50 + 99) // 100] AS p50_seconds,
    dwells[(n * 90 + 99) // 100] AS p90_seconds, dwells[(n * 99 + 99) // 100] AS p99_seconds
FROM sorted"""


def approx_dwell_quantiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute item page dwell time percentiles per category using a fixed-size histogram."""
    return shoppers.compute_dwell_time_percentiles(
        Warehouse(spark, warehouse).item_events()
    )


RETENTION_COHORTS_SQL = f"""
WITH {sql.ITEM_EVENTS},
cohorts AS (
    SELECT user_id, {sql.day("min(t)")} AS cohort_date
    FROM actions WHERE user_id IS NOT NULL GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM cohorts GROUP BY cohort_date)
SELECT cohort_date, ({sql.day("t")} - cohort_date)::INT AS day_offset,
    count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM actions JOIN cohorts USING (user_id) JOIN sizes USING (cohort_date)
GROUP BY cohort_date, day_offset, cohort_size"""


def retention_cohorts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new shoppers."""
    return shoppers.compute_cohort_retention(Warehouse(spark, warehouse).item_events())


TRAFFIC_ROLLUP_SQL = f"""
WITH {sql.ITEM_EVENTS}
SELECT ['day_category', 'day', 'category', 'total'][grouping(event_date, category_id) + 1] AS grain,
    event_date, category_id, count(*) FILTER (behavior = 'pv') AS views,
    count(DISTINCT user_id) FILTER (behavior = 'pv') AS visitors,
    count(*) FILTER (behavior = 'buy') AS purchases,
    count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers
FROM (SELECT *, {sql.day("t")} AS event_date FROM actions)
WHERE category_id IS NOT NULL AND behavior IN ('pv', 'buy')
GROUP BY CUBE (event_date, category_id) HAVING count(*) > 0"""


def traffic_rollup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count views, visitors, purchases and buyers by day and category, with all subtotals."""
    return shoppers.traffic_rollup(Warehouse(spark, warehouse).item_events())


def _extend_paths_sql(length: int) -> str:
    return f"""
paths_{length} AS (
    SELECT user_id, day, list_append(path, category_id) AS path, min(place) AS reached
    FROM paths_{length - 1} JOIN trails USING (user_id, day)
    WHERE place > reached AND NOT list_contains(path, category_id) GROUP BY 1, 2, 3
    QUALIFY count(*) OVER (PARTITION BY list_append(paths_{length - 1}.path, category_id))
        >= (SELECT greatest(5, (count(*) + 199) // 200) FROM paths_0))"""


FREQUENT_BROWSE_PATHS_SQL = f"""
WITH {sql.PAGE_VIEWS},
trails AS (
    SELECT user_id, t // 86400 AS day, category_id, row_number() OVER (ORDER BY t, seq) AS place
    FROM page_views WHERE user_id IS NOT NULL AND category_id IS NOT NULL),
paths_0 AS (SELECT DISTINCT user_id, day, []::INT[] AS path, 0 AS reached FROM trails),
{",".join(_extend_paths_sql(length) for length in (1, 2, 3, 4))}
SELECT array_to_string(path, '>') AS path, len(path)::INT AS path_length, count(*) AS support
FROM (FROM paths_2 UNION ALL FROM paths_3 UNION ALL FROM paths_4) GROUP BY 1, 2"""


def frequent_browse_paths(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find frequent sequences of two to four categories in shoppers' daily page views."""
    return shoppers.find_frequent_browse_paths(
        Warehouse(spark, warehouse).item_events()
    )
