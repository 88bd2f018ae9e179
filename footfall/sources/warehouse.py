"""Access to the warehouse folder, where each feed is archived as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall.sources import lines, records, topic
from footfall.sources.validation import filter_valid

SCHEMAS = {
    "item_events": records.ITEM_EVENTS_SCHEMA,
    "item_lines": lines.NUMBERED_LINES_SCHEMA,
    "item_topic": topic.TOPIC_RECORDS_SCHEMA,
    "access_lines": lines.NUMBERED_LINES_SCHEMA,
    "login_events": records.LOGIN_EVENTS_SCHEMA,
    "order_events": records.ORDER_EVENTS_SCHEMA,
    "account_reviews": records.ACCOUNT_REVIEWS_SCHEMA,
}


@dataclass(frozen=True)
class Warehouse:
    """Reader for archived feeds, as raw tables or as validated events with a ``ts`` column."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return a feed's storage path."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Return a feed's raw table, including invalid rows."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def item_events(self) -> DataFrame:
        """Return the typed item events with a valid event time. Other fields may be null."""
        return records.filter_valid_events(self.table("item_events"))

    def file_events(self) -> DataFrame:
        """Return the item events parsed from valid event file lines."""
        return filter_valid(lines.parse_item_lines(self.table("item_lines"))).drop(
            "raw_line"
        )

    def topic_events(self) -> DataFrame:
        """Return the item events parsed from valid topic records, including redeliveries."""
        return filter_valid(topic.parse_topic(self.table("item_topic")))

    def requests(self) -> DataFrame:
        """Return the requests parsed from valid access log lines."""
        return filter_valid(lines.parse_access_log(self.table("access_lines"))).drop(
            "raw_line"
        )

    def logins(self) -> DataFrame:
        """Return the login attempts with a non-null ``user_id`` and a valid event time."""
        return records.filter_valid_events(self.table("login_events"), "user_id")

    def orders(self) -> DataFrame:
        """Return the order events with a non-null ``order_id`` and a valid event time."""
        return records.filter_valid_events(self.table("order_events"), "order_id")
