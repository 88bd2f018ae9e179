"""Batch jobs that ingest raw feeds into typed tables or publish them to the topic."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.analytics.feeds import union_feeds
from footfall.functions.time import utc_date
from footfall.sinks.tables import write_table
from footfall.sinks.topic import publish
from footfall.sources import lines, records
from footfall.sources.topic import (
    DEFAULT_TOPIC,
    RECORD_COLUMNS,
    parse_topic,
    read_topic,
)
from footfall.sources.validation import filter_valid, rejected, require_all_valid


def _quarantine_invalid_rows(
    parsed: DataFrame, quarantine: str, columns: Sequence[str], strict: bool
) -> DataFrame:
    """Write the ``columns`` of the invalid rows to ``quarantine`` and return the valid rows."""
    quarantined = write_table(rejected(parsed).select(*columns), quarantine)
    if strict:
        require_all_valid(quarantined)
    return filter_valid(parsed)


def load_valid_item_events(
    spark: SparkSession, source: str, quarantine: str, strict: bool = False
) -> DataFrame:
    """Read item event files, quarantine malformed lines and return the valid events."""
    parsed = lines.parse_item_lines(lines.read_lines(spark, source))
    events = _quarantine_invalid_rows(
        parsed, quarantine, ["raw_line", "reject_reason"], strict
    )
    return events.select(*lines.ITEM_COLUMNS)


def load_valid_topic_events(
    spark: SparkSession,
    source: str,
    quarantine: str,
    topic: str = DEFAULT_TOPIC,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Batch-read an entire topic, quarantine malformed records and return the valid events."""
    parsed = parse_topic(read_topic(spark, source, topic, properties))
    return _quarantine_invalid_rows(
        parsed, quarantine, [*RECORD_COLUMNS, "reject_reason"], strict=False
    )


def load_valid_requests(
    spark: SparkSession,
    source: str,
    quarantine: str,
    zone: str = "UTC",
    strict: bool = False,
) -> DataFrame:
    """Read access logs, quarantine malformed lines and return the valid requests."""
    parsed = lines.parse_access_log(lines.read_lines(spark, source), zone)
    requests = _quarantine_invalid_rows(
        parsed, quarantine, ["raw_line", "reject_reason"], strict
    )
    return requests.select(*lines.REQUEST_COLUMNS)


def load_valid_logins(spark: SparkSession, source: str, rejects: str) -> DataFrame:
    """Read login records, quarantine those missing a user ID or timestamp and return the rest."""
    parsed = records.parse_logins(
        records.read_records(spark, source, records.LOGIN_EVENTS_SCHEMA)
    )
    return _quarantine_invalid_rows(parsed, rejects, parsed.columns, strict=False)


def load_valid_orders(spark: SparkSession, source: str, rejects: str) -> DataFrame:
    """Read order records, quarantine those missing an order ID or timestamp and return the rest."""
    parsed = records.parse_orders(
        records.read_records(spark, source, records.ORDER_EVENTS_SCHEMA)
    )
    return _quarantine_invalid_rows(parsed, rejects, parsed.columns, strict=False)


def _write_partitioned_by_date(events: DataFrame, output: str) -> DataFrame:
    return write_table(
        events.withColumn("event_date", utc_date("ts")), output, "event_date"
    )


def ingest_item_files(
    spark: SparkSession, source: str, output: str, quarantine: str, strict: bool = False
) -> DataFrame:
    """Load item event files into a typed table partitioned by date.

    Malformed lines are quarantined unchanged. In strict mode they also fail the job before the
    output is modified.
    """
    return _write_partitioned_by_date(
        load_valid_item_events(spark, source, quarantine, strict), output
    )


def ingest_access_log(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    zone: str = "UTC",
    strict: bool = False,
) -> DataFrame:
    """Load access logs written in the given time zone into a table partitioned by UTC date.

    Malformed lines are quarantined unchanged. In strict mode they also fail the job before the
    output is modified.
    """
    return _write_partitioned_by_date(
        load_valid_requests(spark, source, quarantine, zone, strict), output
    )


def load_logins(
    spark: SparkSession, source: str, output: str, rejects: str
) -> DataFrame:
    """Load login records into a table partitioned by date, and quarantine invalid records."""
    return _write_partitioned_by_date(load_valid_logins(spark, source, rejects), output)


def publish_lines(
    spark: SparkSession,
    source: str,
    destination: str,
    topic: str = DEFAULT_TOPIC,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Publish every line of the text files to a topic on kafka://host:port or in a folder."""
    publish(lines.read_lines(spark, source), destination, topic, properties)


def store_malformed(
    parsed_feeds: Mapping[str, DataFrame],
    location_col: str,
    quarantine: str,
    summary: str,
) -> DataFrame:
    """Quarantine the feeds' malformed lines, and write a summary of lines read and rejected.

    ``location_col`` is the column that identifies where a line came from. In the summary, a null
    reason denotes valid lines.
    """
    all_lines = union_feeds(parsed_feeds, location_col, "reject_reason", "raw_line")
    reason = F.col("reject_reason").alias("reason")
    counts = all_lines.groupBy("feed", reason).agg(F.count("*").alias("lines"))
    lines_read = F.sum("lines").over(Window.partitionBy("feed"))
    write_table(counts.withColumn("lines_read", lines_read), summary)
    return write_table(
        rejected(all_lines).select("feed", location_col, reason, "raw_line"), quarantine
    )


def validate_lines(
    spark: SparkSession, item_files: str, access_log: str, quarantine: str, summary: str
) -> DataFrame:
    """Validate both text feeds, and quarantine malformed lines with their file path and reason."""

    def read_with_file_path(path: str) -> DataFrame:
        return lines.read_lines(spark, path).withColumn(
            "file", F.col("_metadata.file_path")
        )

    parsed_feeds = {
        "item_lines": lines.parse_item_lines(read_with_file_path(item_files)),
        "access_lines": lines.parse_access_log(read_with_file_path(access_log)),
    }
    return store_malformed(parsed_feeds, "file", quarantine, summary)
