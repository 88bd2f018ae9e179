"""Named queries on item popularity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics import items, sketches
from footfall.functions.time import DAY, MINUTE, SlidingWindow
from footfall.jobs import rankings
from footfall.jobs.audiences import AudienceStore
from footfall.jobs.category_history import CategoryHistory
from footfall.jobs.stored_ranking import RankingStore
from footfall.plans import sql
from footfall.plans.workspace import create_output_paths, text_files
from footfall.sources.lines import parse_item_lines
from footfall.sources.topic import POSITION_COLUMNS, RECORD_COLUMNS, parse_topic
from footfall.sources.warehouse import Warehouse
from footfall.streaming import items as live_items
from footfall.streaming import rankings as live_rankings
from footfall.streaming.replay import Replay, plan_increments, replaying

FILTER_PAGE_VIEWS_SQL = f"""
WITH {sql.PAGE_VIEWS}
SELECT seq, user_id, item_id, category_id, behavior, {sql.timestamp("t")} AS ts FROM page_views"""


def filter_page_views(spark: SparkSession, warehouse: str) -> DataFrame:
    """Filter the archived item events to page views."""
    return items.page_views(Warehouse(spark, warehouse).item_events())


ITEM_WINDOW_COUNTS_SQL = (
    f"WITH {sql.PAGE_VIEWS} {sql.window_counts('page_views', 'item_id', 3600, 300)}"
)


def item_window_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count views per item over one-hour windows sliding every five minutes."""
    return items.count_item_views(Warehouse(spark, warehouse).item_events())


HOT_ITEMS_SQL = f"WITH {sql.FILE_EVENTS} {sql.top_n_per_window('file_views', 'item_id', 3600, 300, 3)}"


def hot_items(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank the top three items by views in the event files (one-hour window, five-minute slide)."""
    with text_files(spark, warehouse, "item_lines") as source:
        return rankings.hot_items(
            spark, source, **create_output_paths(spark, "output", "quarantine")
        )


HOT_ITEMS_REPORT_SQL = rf"""
SELECT window_end,
    repeat('=', 37) || e'\nTime: ' || window_end || e'.0\n'
    || string_agg(format(e'No{{}}: GoodsId={{}} ViewCount={{}}\n', rank - 1, item_id, view_count),
        '' ORDER BY rank)
    || repeat('=', 37) || e'\n\n' AS report
FROM ({HOT_ITEMS_SQL}) GROUP BY window_end"""


def hot_items_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Format the hourly item ranking as one text block per window."""
    with text_files(spark, warehouse, "item_lines") as source:
        return rankings.hot_items_report(
            spark, source, **create_output_paths(spark, "output", "quarantine")
        )


STREAM_HOT_ITEMS_SQL = HOT_ITEMS_SQL


def stream_hot_items(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the hourly item ranking from a stream of event files."""
    with replaying(spark) as replay:
        source = replay.lines(
            parse_item_lines(Warehouse(spark, warehouse).table("item_lines"))
        )
        return replay.run(
            live_rankings.hot_items,
            source,
            **create_output_paths(spark, "output", "quarantine"),
        )


def _replay_topic_by_event_time(replay: Replay, warehouse: str) -> str:
    parsed_df = parse_topic(Warehouse(replay.spark, warehouse).table("item_topic"))
    return replay.feed(parsed_df, F.unix_seconds("ts"), RECORD_COLUMNS)


HOT_ITEMS_KAFKA_SQL = f"""
WITH {sql.TOPIC_EVENTS} {sql.top_n_per_window("topic_views", "item_id", 3600, 300, 3)}"""


def hot_items_kafka(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the hourly item ranking from the Kafka topic stream."""
    with replaying(spark) as replay:
        source = _replay_topic_by_event_time(replay, warehouse)
        paths = create_output_paths(spark, "output", "quarantine")
        return replay.run(live_rankings.hot_items_from_topic, source, **paths)


def stream_early_hot_items(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return every dashboard update to the provisional top three items of open windows."""
    with replaying(spark) as replay:
        source = _replay_topic_by_event_time(replay, warehouse)
        paths = create_output_paths(spark, "output", "quarantine")
        return replay.run(live_items.early_hot_items, source, close=False, **paths)


REFRESH_HOT_ITEMS_SQL = f"""
WITH {sql.PAGE_VIEWS}, {sql.FILE_EVENTS},
all_views AS (SELECT item_id, t FROM page_views UNION ALL SELECT item_id, t FROM file_views),
earlier AS ({sql.top_n_per_window("page_views", "item_id", 3600, 300, 3)}),
later AS ({sql.top_n_per_window("all_views", "item_id", 3600, 300, 3)})
SELECT later.*,
    CASE WHEN earlier.item_id IS NULL THEN 'inserted'
        WHEN earlier.item_id = later.item_id AND earlier.view_count = later.view_count
        THEN 'unchanged' ELSE 'updated' END AS change
FROM later LEFT JOIN earlier USING (window_end, rank)"""


def refresh_hot_items(spark: SparkSession, warehouse: str) -> DataFrame:
    """Refresh the archive's stored ranking with the file feed and label each row's change type."""
    feeds = Warehouse(spark, warehouse)
    ranking_store = RankingStore(spark, **create_output_paths(spark, "path"))
    ranking_store.create(feeds.item_events())
    ranking_store.add(feeds.file_events(), "files")
    return ranking_store.read("files")


TOP_ITEMS_PER_WINDOW_SQL = f"""
WITH {sql.PAGE_VIEWS} {sql.top_n_per_window("page_views", "item_id", 86400, 300, 10)}"""


def top_items_per_window(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank the top ten items by views (24-hour window, five-minute slide)."""
    events_df = Warehouse(spark, warehouse).item_events()
    return items.rank_top_items(events_df, SlidingWindow(DAY, 5 * MINUTE), n=10)


HOT_ITEMS_PER_CATEGORY_SQL = f"""
WITH {sql.PAGE_VIEWS},
counts AS (
    SELECT window_end, category_id, item_id, count(*) AS view_count
    FROM {sql.explode_windows("page_views", 3600, 300)}
    WHERE category_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL)
SELECT window_end, category_id, {sql.rank("window_end, category_id", "view_count DESC, item_id")},
    item_id, view_count
FROM counts QUALIFY rank <= 3"""


def hot_items_per_category(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank the top three items by views per category (one-hour window, five-minute slide)."""
    return items.rank_top_items_per_category(Warehouse(spark, warehouse).item_events())


HOT_ITEMS_BY_VIEWERS_SQL = f"""
WITH {sql.PAGE_VIEWS},
counts AS (
    SELECT window_end, item_id, count(DISTINCT user_id) AS viewers, count(*) AS view_count
    FROM {sql.explode_windows("page_views", 3600, 300)}
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL)
SELECT window_end, {sql.rank("window_end", "viewers DESC, item_id")}, item_id, viewers, view_count
FROM counts QUALIFY rank <= 3"""


def hot_items_by_viewers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank the top three items by distinct viewers (one-hour window, five-minute slide)."""
    return items.rank_top_items_by_viewers(Warehouse(spark, warehouse).item_events())


TRENDING_ITEMS_SQL = f"""
WITH counts AS ({ITEM_WINDOW_COUNTS_SQL}),
gains AS (
    SELECT a.*, coalesce(b.view_count, 0) AS previous_count, a.view_count - previous_count AS gain
    FROM counts a LEFT JOIN counts b
        ON a.item_id = b.item_id AND a.window_end = b.window_end + INTERVAL 1 HOUR)
SELECT window_end, {sql.rank("window_end", "gain DESC, item_id")},
    item_id, view_count, previous_count, gain
FROM gains WHERE gain > 0 QUALIFY rank <= 3"""


def trending_items(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank the top three items by hour-over-hour increase in views, every five minutes."""
    return items.trending_items(Warehouse(spark, warehouse).item_events())


HOT_ITEM_STREAKS_SQL = f"""
WITH {sql.PAGE_VIEWS},
ranked AS ({sql.top_n_per_window("page_views", "item_id", 3600, 300, 3)}),
entries AS (
    SELECT *, lag(window_end) OVER (PARTITION BY item_id ORDER BY window_end)
        IS DISTINCT FROM window_end - INTERVAL 5 MINUTE AS enters
    FROM ranked),
numbered AS (
    SELECT *, sum(enters::INT) OVER (PARTITION BY item_id ORDER BY window_end) AS streak
    FROM entries)
SELECT item_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
    count(*) AS window_count, min(rank) AS best_rank, max(view_count) AS peak_views
FROM numbered GROUP BY item_id, streak"""


def hot_item_streaks(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find each item's streaks in the hourly top three, with their start, length and best rank."""
    return items.find_ranking_streaks(
        items.rank_top_items(Warehouse(spark, warehouse).item_events())
    )


NEXT_VIEWED_ITEMS_SQL = f"""
WITH {sql.PAGE_VIEWS},
steps AS (
    SELECT user_id, item_id, lead(item_id) OVER w AS next_item_id, lead(t) OVER w - t AS gap
    FROM page_views WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY t, seq)),
counts AS (
    SELECT item_id, next_item_id, count(DISTINCT user_id) AS shoppers, count(*) AS moves
    FROM steps WHERE gap < 1800 AND item_id <> next_item_id GROUP BY ALL)
SELECT item_id, {sql.rank("item_id", "shoppers DESC, next_item_id")}, next_item_id, shoppers, moves
FROM counts QUALIFY rank <= 3"""


def next_viewed_items(spark: SparkSession, warehouse: str) -> DataFrame:
    """For each item, rank the top three next-viewed items by distinct shoppers."""
    return items.rank_next_viewed_items(Warehouse(spark, warehouse).item_events())


STREAM_WINDOW_COUNTS_SQL = f"""
WITH {sql.PAGE_VIEWS} {sql.window_counts("page_views", "category_id", 3600, 300)}"""


def stream_window_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stream view counts per category over one-hour windows sliding every five minutes."""
    with replaying(spark) as replay:
        source = replay.records(Warehouse(spark, warehouse).table("item_events"))
        return replay.run(
            live_items.category_counts, source, **create_output_paths(spark, "output")
        )


STREAM_ITEM_TOTALS_SQL = f"""
WITH {sql.TOPIC_EVENTS}
SELECT item_id, count(*) FILTER (behavior = 'pv') AS views,
    count(*) FILTER (behavior = 'cart') AS carts, count(*) FILTER (behavior = 'buy') AS purchases,
    {sql.timestamp("max(t)")} AS last_ts
FROM topic_actions GROUP BY item_id"""


def stream_item_totals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Maintain running totals of views, cart additions and purchases per item from the topic."""
    records_df = Warehouse(spark, warehouse).table("item_topic")
    with replaying(spark) as replay:
        source = replay.scattered(records_df, POSITION_COLUMNS)
        paths = create_output_paths(spark, "output", "quarantine")
        return replay.run(live_items.item_totals, source, close=False, **paths)


STREAM_VIEW_FLOOD_BLOCKLIST_SQL = f"""
WITH {sql.PAGE_VIEWS}
SELECT user_id, item_id, {sql.day("t")} AS view_date, {sql.timestamp("t")} AS blocked_ts
FROM page_views WHERE user_id IS NOT NULL AND item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, item_id, view_date ORDER BY t) = 20"""


def stream_view_flood_blocklist(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stream a blocklist entry when an account reaches 20 views of one item in a day."""
    with replaying(spark) as replay:
        source = replay.records(Warehouse(spark, warehouse).table("item_events"))
        return replay.run(
            live_items.view_flood_blocklist,
            source,
            **create_output_paths(spark, "output"),
        )


ITEM_CATEGORY_HISTORY_SQL = f"""
WITH {sql.ITEM_EVENTS},
sightings AS (
    SELECT *, category_id IS DISTINCT FROM lag(category_id) OVER in_order AS changes
    FROM actions WHERE item_id IS NOT NULL AND category_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY item_id ORDER BY t, seq)),
numbered AS (
    SELECT *, sum(changes::INT) OVER (PARTITION BY item_id ORDER BY t, seq)::INT AS version
    FROM sightings)
SELECT item_id, version, category_id, {sql.timestamp("min(t)")} AS valid_from,
    lead(valid_from) OVER (PARTITION BY item_id ORDER BY version) AS valid_to,
    count(*) AS event_count
FROM numbered GROUP BY item_id, version, category_id"""


def item_category_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build the SCD Type 2 history of item categories from incremental batches in arrival order."""
    events_df = Warehouse(spark, warehouse).item_events()
    increments = plan_increments(events_df)
    history = CategoryHistory(spark, **create_output_paths(spark, "path"))
    for batch_id in range(increments.count):
        history.apply(events_df.where(increments.number == batch_id), batch_id)
    return history.read()


def approx_window_visitors(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate distinct visitors over one-hour windows sliding every five minutes."""
    return sketches.estimate_window_visitors(Warehouse(spark, warehouse).item_events())


def approx_hot_items(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find heavy hitters (items with at least 0.5% of a day's views) using bounded memory."""
    return sketches.find_daily_heavy_hitters(Warehouse(spark, warehouse).item_events())


def approx_weekly_reach(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate rolling seven-day distinct viewers per category from stored daily sketches."""
    audience_store = AudienceStore(spark, **create_output_paths(spark, "path"))
    audience_store.create(Warehouse(spark, warehouse).item_events())
    return sketches.estimate_weekly_reach(audience_store.read())
