"""Named queries on the web server access log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics import web
from footfall.functions.time import HOUR, MINUTE, SlidingWindow
from footfall.jobs import rankings
from footfall.plans import sql
from footfall.plans.workspace import create_output_paths, text_files
from footfall.sources.lines import parse_access_log
from footfall.sources.warehouse import Warehouse
from footfall.streaming import rankings as live_rankings
from footfall.streaming import web as live_web
from footfall.streaming.replay import replaying

FILTER_GET_REQUESTS_SQL = f"""
WITH {sql.REQUESTS} SELECT seq, ip, user_id, {sql.timestamp("t")} AS ts, method, url FROM gets"""


def filter_get_requests(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the GET requests from well-formed log lines."""
    return web.get_requests(Warehouse(spark, warehouse).requests())


URL_WINDOW_COUNTS_SQL = f"WITH {sql.REQUESTS} {sql.window_counts('gets', 'url', 60, 5)}"


def url_window_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count GET requests per URL over one-minute windows sliding every five seconds."""
    return web.count_url_requests(Warehouse(spark, warehouse).requests())


HOT_URLS_SQL = f"WITH {sql.REQUESTS} {sql.top_n_per_window('gets', 'url', 60, 5, 5)}"


def hot_urls(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank the top five URLs from log files over one-minute windows sliding every five seconds."""
    with text_files(spark, warehouse, "access_lines") as source:
        return rankings.hot_urls(
            spark, source, **create_output_paths(spark, "output", "quarantine")
        )


HOT_URLS_REPORT_SQL = rf"""
SELECT window_end,
    repeat('=', 21) || e'\nTime: ' || window_end || e'.0\n'
    || string_agg(format(e'No{{}}: URL: {{}} Views: {{}}\n', rank, url, view_count),
        '' ORDER BY rank)
    || repeat('=', 21) || e'\n' AS report
FROM ({HOT_URLS_SQL}) GROUP BY window_end"""


def hot_urls_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Render the one-minute URL ranking as one text report per window."""
    with text_files(spark, warehouse, "access_lines") as source:
        return rankings.hot_urls_report(
            spark, source, **create_output_paths(spark, "output", "quarantine")
        )


HOT_IPS_SQL = f"WITH {sql.REQUESTS} {sql.top_n_per_window('gets', 'ip', 60, 5, 5)}"


def hot_ips(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank the top five client IPs over one-minute windows sliding every five seconds."""
    with text_files(spark, warehouse, "access_lines") as source:
        return rankings.hot_ips(
            spark, source, **create_output_paths(spark, "output", "quarantine")
        )


TOP_URLS_PER_WINDOW_SQL = (
    f"WITH {sql.REQUESTS} {sql.top_n_per_window('gets', 'url', 3600, 60, 10)}"
)


def top_urls_per_window(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank the ten most requested URLs over one-hour windows sliding every minute."""
    return web.rank_top_urls(
        Warehouse(spark, warehouse).requests(), SlidingWindow(HOUR, MINUTE), n=10
    )


def _run_streaming_ranking(spark: SparkSession, warehouse: str, by: str) -> DataFrame:
    with replaying(spark) as replay:
        source = replay.lines(
            parse_access_log(Warehouse(spark, warehouse).table("access_lines"))
        )
        paths = create_output_paths(spark, "output", "quarantine")
        return replay.run(live_rankings.hot_requests, source, by=by, **paths)


STREAM_HOT_URLS_SQL = HOT_URLS_SQL


def stream_hot_urls(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stream the one-minute URL ranking as log files arrive."""
    return _run_streaming_ranking(spark, warehouse, "url")


STREAM_HOT_IPS_SQL = HOT_IPS_SQL


def stream_hot_ips(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stream the one-minute client IP ranking as log files arrive."""
    return _run_streaming_ranking(spark, warehouse, "ip")


_ARRIVALS = f"""{sql.REQUESTS},
arrivals AS (
    SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM requests QUALIFY method = 'GET'),
judged AS (
    SELECT *, coalesce(window_end <= {sql.timestamp("newest - 10")}, false) AS dropped
    FROM {sql.explode_windows("arrivals", 60, 5)})"""

LATE_REQUEST_AUDIT_SQL = f"""
WITH {_ARRIVALS}
SELECT seq, url, {sql.timestamp("t")} AS ts, newest - t AS lateness_seconds,
    count(*)::INT AS windows_missed
FROM judged WHERE dropped GROUP BY ALL"""


def late_request_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find requests that miss streaming URL ranking windows given a ten-second watermark delay."""
    return web.late_requests(Warehouse(spark, warehouse).requests())


STREAM_LATE_DATA_SQL = f"""
WITH {_ARRIVALS},
counts AS (
    SELECT window_end, url, count(*) FILTER (NOT dropped) AS view_count,
        count(*) FILTER (dropped) AS dropped_count
    FROM judged GROUP BY ALL)
SELECT window_end, {sql.rank("window_end", "view_count DESC, url")}, url, view_count, dropped_count
FROM counts WHERE view_count > 0 QUALIFY rank <= 5"""


def stream_late_data(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stream the URL ranking in arrival order, counting dropped late requests per entry."""
    with replaying(spark) as replay:
        source = replay.feed(
            Warehouse(spark, warehouse).table("access_lines"), F.col("seq")
        )
        paths = create_output_paths(spark, "output", "quarantine")
        return replay.run(live_web.audited_hot_urls, source, **paths)


STREAM_WEB_VISITS_SQL = f"""
WITH {sql.REQUESTS},
gaps AS (SELECT *, t - lag(t) OVER (PARTITION BY ip ORDER BY t, seq) AS gap FROM requests),
numbered AS (
    SELECT *, count(*) FILTER (gap > 300) OVER (PARTITION BY ip ORDER BY t, seq) AS number
    FROM gaps)
SELECT ip, {sql.timestamp("min(t)")} AS start_ts, {sql.timestamp("max(t)")} AS end_ts,
    count(*) AS requests, count(*) FILTER (method = 'GET') AS get_requests
FROM numbered GROUP BY ip, number"""


def stream_web_visits(spark: SparkSession, warehouse: str) -> DataFrame:
    """Sessionize the request stream by IP, emitting sessions after five minutes of inactivity."""
    with replaying(spark) as replay:
        source = replay.lines(
            parse_access_log(Warehouse(spark, warehouse).table("access_lines"))
        )
        return replay.run(
            live_web.visits,
            source,
            **create_output_paths(spark, "output", "quarantine"),
        )


URL_TRAFFIC_SPIKES_SQL = f"""
WITH {sql.REQUESTS},
minutes AS (SELECT url, t // 60 AS number, count(*) AS view_count FROM gets GROUP BY ALL)
SELECT url, {sql.timestamp("number * 60")} AS minute_start, view_count,
    coalesce(sum(view_count) OVER earlier, 0) / 10 AS baseline
FROM minutes
WINDOW earlier AS (PARTITION BY url ORDER BY number RANGE BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY view_count >= 5 AND view_count >= 4 * baseline"""


def url_traffic_spikes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find minutes when a URL's traffic is at least four times its trailing ten-minute mean."""
    return web.detect_traffic_spikes(Warehouse(spark, warehouse).requests())


CRAWLER_ADDRESSES_SQL = f"""
WITH {sql.REQUESTS},
counts AS (
    SELECT ip, window_end, count(DISTINCT url) AS urls FROM {sql.explode_windows("gets", 60, 5)}
    GROUP BY ALL)
SELECT ip, count(*) AS flagged_windows, min(window_end) AS first_window_end,
    max(window_end) AS last_window_end, max(urls) AS peak_urls
FROM counts WHERE urls >= 30 GROUP BY ip"""


def crawler_addresses(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find client IPs that requested at least 30 distinct URLs in a one-minute window."""
    return web.detect_crawlers(Warehouse(spark, warehouse).requests())


_PAGE_READS = rf"""{sql.REQUESTS},
reads AS (
    SELECT *, split_part(url, '?', 1) AS page FROM gets
    WHERE NOT regexp_matches(translate(page, 'CFGIJNOPSW', 'cfgijnopsw'),
        '\.(js|css|ico|jpg|png|woff2)$'))"""

HOT_PAGES_SQL = f"""
WITH {_PAGE_READS},
counts AS (
    SELECT window_end, page, count(*) AS view_count, count(DISTINCT ip) AS addresses
    FROM {sql.explode_windows("reads", 60, 5)} GROUP BY ALL)
SELECT window_end, {sql.rank("window_end", "view_count DESC, page")}, page, view_count, addresses
FROM counts QUALIFY rank <= 5"""


def hot_pages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank the top five pages per one-minute window, ignoring static assets and query strings."""
    return web.hot_pages(Warehouse(spark, warehouse).requests())


_NAVIGATION = f"""{_PAGE_READS},
nodes AS MATERIALIZED (SELECT page, count(*) AS view_count FROM reads GROUP BY page),
moves AS MATERIALIZED (
    SELECT lag(page) OVER w AS source, page AS target FROM reads
    WINDOW w AS (PARTITION BY ip ORDER BY t, seq)
    QUALIFY source <> target AND t - lag(t) OVER w < 1800)"""

PAGE_IMPORTANCE_SQL = f"""
WITH RECURSIVE {_NAVIGATION},
shares AS (SELECT *, 1 / count(*) OVER (PARTITION BY source) AS share FROM moves),
scores(iteration, page, score) AS (
    SELECT 0, page, 1 / count(*) OVER () FROM nodes
    UNION ALL
    SELECT iteration + 1, page,
        (0.15 + 0.85 * sum(if(page IN (SELECT source FROM moves), 0, score)) OVER ())
            / count(*) OVER () + 0.85 * coalesce(received, 0)
    FROM scores LEFT JOIN (
        SELECT target AS page, sum(score * share) AS received
        FROM scores JOIN shares ON page = source GROUP BY target) USING (page)
    WHERE iteration < 20)
SELECT page, score FROM scores WHERE iteration = 20"""


def page_importance(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute PageRank over the graph of observed page transitions."""
    return web.page_importance(Warehouse(spark, warehouse).requests())


PAGE_CLICK_DEPTH_SQL = f"""
WITH RECURSIVE {_NAVIGATION},
depths(page, depth) USING KEY (page) AS (
    SELECT '/', 0
    UNION ALL
    SELECT DISTINCT target, depth + 1 FROM depths JOIN moves ON page = source
    WHERE target NOT IN (SELECT page FROM recurring.depths))
SELECT page, depth, view_count FROM nodes LEFT JOIN depths USING (page)"""


def page_click_depth(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each page's minimum click depth from the home page over observed transitions."""
    return web.click_depth(Warehouse(spark, warehouse).requests())
