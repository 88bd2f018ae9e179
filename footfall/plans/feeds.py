"""Named queries that ingest, validate and merge the feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics import feeds
from footfall.jobs import ingest
from footfall.jobs.archive import EventArchive
from footfall.plans import sql
from footfall.plans.workspace import create_output_paths, text_files
from footfall.sinks.tables import read_table
from footfall.sources import lines
from footfall.sources.records import filter_valid_events
from footfall.sources.topic import FOLDER_RECORDS_SCHEMA, POSITION_COLUMNS
from footfall.sources.warehouse import Warehouse
from footfall.storage import materialize
from footfall.streaming import feeds as live_feeds
from footfall.streaming.replay import replaying

SCAN_TEXT_LINES_SQL = "SELECT raw_line FROM access_lines"


def scan_text_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the raw access log lines from text files."""
    with text_files(spark, warehouse, "access_lines") as source:
        return materialize(lines.read_lines(spark, source))


INGEST_BEHAVIOR_CSV_SQL = f"""
WITH {sql.FILE_EVENTS}
SELECT user_id, item_id, category_id, behavior, {sql.timestamp("t")} AS ts,
    {sql.day("t")} AS event_date
FROM file_actions"""


def ingest_behavior_csv(spark: SparkSession, warehouse: str) -> DataFrame:
    """Ingest the item event files into a typed table with an event date."""
    with text_files(spark, warehouse, "item_lines") as source:
        return ingest.ingest_item_files(
            spark, source, **create_output_paths(spark, "output", "quarantine")
        )


INGEST_ACCESS_LOG_SQL = f"""
WITH {sql.REQUESTS}
SELECT ip, user_id, {sql.timestamp("t")} AS ts, method, url, {sql.day("t")} AS event_date
FROM requests"""


def ingest_access_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """Ingest the access log files into a typed table with an event date."""
    with text_files(spark, warehouse, "access_lines") as source:
        return ingest.ingest_access_log(
            spark, source, **create_output_paths(spark, "output", "quarantine")
        )


INGEST_KAFKA_BEHAVIOR_SQL = f"""
WITH {sql.TOPIC_EVENTS}
SELECT partition_no, record_offset, user_id, item_id, category_id, behavior,
    {sql.timestamp("t")} AS ts
FROM topic_actions"""


def ingest_kafka_behavior(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stream the Kafka topic into a typed table, deduplicating redelivered records."""
    records_df = Warehouse(spark, warehouse).table("item_topic")
    with replaying(spark) as replay:
        source = replay.scattered(records_df, POSITION_COLUMNS)
        paths = create_output_paths(spark, "output", "quarantine")
        return replay.run(live_feeds.ingest_topic, source, close=False, **paths)


STREAM_TOPIC_HEALTH_SQL = f"""
WITH {sql.TOPIC_EVENTS},
received AS (
    SELECT partition_no, record_offset, floor(epoch(append_ts))::BIGINT AS appended,
        count(*) AS copies, record_offset - 1 - lag(record_offset) OVER in_order AS gap
    FROM item_topic GROUP BY partition_no, record_offset, append_ts
    WINDOW in_order AS (PARTITION BY partition_no ORDER BY record_offset))
SELECT partition_no, {sql.timestamp("floor(appended / 3600) * 3600")} AS hour_start,
    count(*) AS records, sum(copies - 1)::BIGINT AS redeliveries,
    count(*) FILTER (t IS NULL) AS malformed, coalesce(sum(gap), 0)::BIGINT AS missing_offsets,
    max(appended - t) AS max_delay_seconds
FROM received LEFT JOIN topic_actions USING (partition_no, record_offset) GROUP BY ALL"""


def stream_topic_health(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report redelivered, malformed, missing and delayed records per topic partition and hour."""
    with replaying(spark) as replay:
        source = replay.scattered(
            Warehouse(spark, warehouse).table("item_topic"), POSITION_COLUMNS
        )
        return replay.run(
            live_feeds.topic_health,
            source,
            close=False,
            **create_output_paths(spark, "output"),
        )


PUBLISH_KAFKA_RECORDS_SQL = """
SELECT 'hotitems' AS topic, NULL::BLOB AS record_key, encode(raw_line) AS record_value
FROM item_lines"""


def publish_kafka_records(spark: SparkSession, warehouse: str) -> DataFrame:
    """Publish each line of the item event files to the topic and return the published records."""
    paths = create_output_paths(spark, "destination")
    with text_files(spark, warehouse, "item_lines") as source:
        ingest.publish_lines(spark, source, **paths)
    published_df = read_table(spark, paths["destination"], FOLDER_RECORDS_SCHEMA)
    return published_df.select("topic", "record_key", "record_value")


def _union_rejects(loaded_df: DataFrame, rejects: str) -> DataFrame:
    valid_df = loaded_df.drop("event_date").withColumn(
        "reject_reason", F.lit(None).cast("string")
    )
    return valid_df.unionByName(
        read_table(loaded_df.sparkSession, rejects, valid_df.schema)
    )


def _validation_sql(key: str, null_key_reason: str) -> str:
    return f"""
    {sql.timestamp("CASE WHEN event_time BETWEEN 0 AND 4102444799 THEN event_time END")} AS ts,
    CASE WHEN {key} IS NULL THEN '{null_key_reason}' WHEN ts IS NULL THEN 'bad_time' END
        AS reject_reason"""


LOAD_LOGIN_EVENTS_SQL = f"""
SELECT seq, user_id, ip, status, {_validation_sql("user_id", "no_user")} FROM login_events"""


def load_login_events(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load login events and return both the accepted and the rejected records."""
    paths = create_output_paths(spark, "output", "rejects")
    loaded_df = ingest.load_logins(
        spark, Warehouse(spark, warehouse).path("login_events"), **paths
    )
    return _union_rejects(loaded_df, paths["rejects"])


LOAD_ORDER_EVENTS_SQL = f"""
SELECT seq, order_id, event_type, {_validation_sql("order_id", "no_order")} FROM order_events"""


def load_order_events(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load order events incrementally and return both the accepted and the rejected records."""
    with replaying(spark) as replay:
        source = replay.feed(
            Warehouse(spark, warehouse).table("order_events"), F.col("seq")
        )
        paths = create_output_paths(spark, "output", "rejects")
        loaded_df = replay.run(live_feeds.load_orders, source, close=False, **paths)
        return _union_rejects(loaded_df, paths["rejects"])


QUARANTINE_MALFORMED_LINES_SQL = f"""
WITH {sql.FILE_EVENTS}, {sql.REQUESTS}
SELECT 'item_lines' AS feed, seq, reason, raw_line FROM file_lines WHERE reason IS NOT NULL
UNION ALL
SELECT 'access_lines', seq, reason, raw_line FROM log_lines WHERE reason IS NOT NULL"""


def quarantine_malformed_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    """Quarantine malformed lines from both text feeds and return them with the reject reason."""
    sources = Warehouse(spark, warehouse)
    parsed_feeds = {
        "item_lines": lines.parse_item_lines(sources.table("item_lines")),
        "access_lines": lines.parse_access_log(sources.table("access_lines")),
    }
    return ingest.store_malformed(
        parsed_feeds, "seq", **create_output_paths(spark, "quarantine", "summary")
    )


_EVENT = "user_id, item_id, category_id, behavior, t"

MERGE_ITEM_FEEDS_SQL = f"""
WITH {sql.ITEM_EVENTS}, {sql.FILE_EVENTS}, {sql.TOPIC_EVENTS},
archived AS (SELECT {_EVENT} FROM actions),
filed AS (SELECT {_EVENT} FROM file_actions EXCEPT FROM archived),
sent AS (SELECT {_EVENT} FROM topic_actions EXCEPT FROM archived EXCEPT FROM filed)
SELECT {sql.day("t")} AS event_date, count(*) FILTER (origin = 'archive') AS archive_rows,
    count(*) FILTER (origin = 'file') AS from_file,
    count(*) FILTER (origin = 'topic') AS from_topic, count(*) AS total_rows
FROM (
    SELECT t, 'archive' AS origin FROM archived
    UNION ALL SELECT t, 'file' FROM filed UNION ALL SELECT t, 'topic' FROM sent)
GROUP BY event_date"""


def merge_item_feeds(spark: SparkSession, warehouse: str) -> DataFrame:
    """Merge the file feed and then the topic into the archive, and count rows by day and origin."""
    sources = Warehouse(spark, warehouse)
    archive = EventArchive(spark, **create_output_paths(spark, "path"))
    archive.create(sources.item_events(), "archive")
    archive.merge(sources.file_events(), "file")
    archive.merge(sources.topic_events(), "topic")
    origins = {"archive_rows": "archive", "from_file": "file", "from_topic": "topic"}
    counts = (
        F.count_if(F.col("origin") == origin).alias(name)
        for name, origin in origins.items()
    )
    return (
        archive.read()
        .groupBy("event_date")
        .agg(*counts, F.count("*").alias("total_rows"))
    )


RECONCILE_FILE_AND_TOPIC_SQL = f"""
WITH {sql.FILE_EVENTS}, {sql.TOPIC_EVENTS},
filed AS (SELECT {_EVENT} FROM file_actions),
sent AS (SELECT {_EVENT} FROM topic_actions)
SELECT {sql.timestamp("t // 3600 * 3600")} AS hour_start,
    count(*) FILTER (side = 'file') AS file_events,
    count(*) FILTER (side = 'topic') AS topic_events, count(*) FILTER (side = 'both') AS matched,
    file_events - matched AS missing, topic_events - matched AS surplus
FROM (
    SELECT t, 'file' AS side FROM filed UNION ALL SELECT t, 'topic' FROM sent
    UNION ALL SELECT t, 'both' FROM (FROM filed INTERSECT ALL FROM sent))
GROUP BY hour_start"""


def reconcile_file_and_topic(spark: SparkSession, warehouse: str) -> DataFrame:
    """Reconcile the topic against the file feed, counting missing and extra events per hour."""
    sources = Warehouse(spark, warehouse)
    deduplicated_df = (
        sources.topic_events().select(*POSITION_COLUMNS, *lines.ITEM_COLUMNS).distinct()
    )
    return feeds.reconcile_feeds(sources.file_events(), deduplicated_df)


STREAM_DEDUP_EVENTS_SQL = f"""
WITH {sql.ITEM_EVENTS}
SELECT DISTINCT user_id, item_id, category_id, behavior, {sql.timestamp("t")} AS ts FROM actions"""


def stream_dedup_events(spark: SparkSession, warehouse: str) -> DataFrame:
    """Deduplicate the item event stream."""
    with replaying(spark) as replay:
        source = replay.records(Warehouse(spark, warehouse).table("item_events"))
        return replay.run(
            live_feeds.deduplicate_item_events,
            source,
            **create_output_paths(spark, "output"),
        )


EVENT_DISORDER_PROFILE_SQL = f"""
WITH {sql.REQUESTS},
arrivals AS (
    SELECT 'access_lines' AS feed, seq, t FROM requests
    UNION ALL SELECT 'item_events', seq, event_time FROM item_events
    UNION ALL SELECT 'login_events', seq, event_time FROM login_events
    UNION ALL SELECT 'order_events', seq, event_time FROM order_events),
delays AS (
    SELECT feed, max(t) OVER (PARTITION BY feed ORDER BY seq) - t AS late
    FROM arrivals WHERE t BETWEEN 0 AND 4102444799)
SELECT feed,
    CASE WHEN late = 0 THEN 'in_order' WHEN late <= 10 THEN 'to_10s' WHEN late <= 60 THEN 'to_1m'
        WHEN late <= 3600 THEN 'to_1h' ELSE 'over_1h' END AS band,
    count(*) AS row_count, max(late) AS max_lateness_seconds
FROM delays GROUP BY ALL"""


def event_disorder_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Profile out-of-order events in each feed, bucketed by lateness."""
    sources = Warehouse(spark, warehouse)
    typed_feeds = {
        name: filter_valid_events(sources.table(name))
        for name in ("item_events", "login_events", "order_events")
    }
    return feeds.disorder_profile({**typed_feeds, "access_lines": sources.requests()})
