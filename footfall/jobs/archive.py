"""The item event archive and the jobs that merge overlapping feeds into it."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics import feeds
from footfall.functions.time import utc_date
from footfall.jobs.ingest import load_valid_item_events, load_valid_topic_events
from footfall.sinks.tables import overwrite_partitions
from footfall.sinks.upsert import PartitionedTable
from footfall.sources.lines import ITEM_COLUMNS
from footfall.sources.records import read_item_events
from footfall.sources.topic import DEFAULT_TOPIC
from footfall.storage import materialize, temporary_folder


@dataclass(frozen=True)
class EventArchive:
    """All item events, partitioned by date and tagged with the ``origin`` they first came from.

    Within a date, each write goes to its own ``load`` subpartition. A plain append would also
    commit any files left behind by an earlier append that was killed.
    """

    spark: SparkSession
    path: str

    @property
    def _table(self) -> PartitionedTable:
        schema = (
            "user_id bigint, item_id bigint, category_id int, behavior string, ts timestamp, "
            "origin string, event_date date"
        )
        return PartitionedTable(self.spark, self.path, schema, "event_date")

    @staticmethod
    def _rows(events: DataFrame, origin: str, load_id: str) -> DataFrame:
        return events.select(*ITEM_COLUMNS).withColumns(
            {
                "origin": F.lit(origin),
                "event_date": utc_date("ts"),
                "load": F.lit(load_id),
            }
        )

    def create(self, events: DataFrame, origin: str = "archive") -> None:
        """Create the archive from ``events``, without deduplicating, unless it already exists."""
        self._table.create(self._rows(events, origin, "initial"), "load")

    def merge(self, events: DataFrame, origin: str) -> None:
        """Deduplicate ``events`` and insert those that are not already in the archive.

        Only the date partitions of ``events`` are read, and existing files are never rewritten.
        An interrupted merge is safe to retry, as it inserts only the events still missing.
        """
        self._table.require_complete()
        load_id = f"merge-{uuid.uuid4().hex}"
        with temporary_folder(self.spark) as folder:
            incoming = materialize(self._rows(events, origin, load_id), folder)
            missing = feeds.find_missing_events(
                incoming, self._table.partitions_of(incoming)
            )
            new_rows = self._rows(missing, origin, load_id).hint(
                "rebalance", "event_date"
            )
            overwrite_partitions(new_rows, self.path, "event_date", "load")

    def read(self) -> DataFrame:
        """Return the archived events."""
        return self._table.read()


def create_event_archive(spark: SparkSession, source: str, archive: str) -> DataFrame:
    """Create the event archive from typed item events, unless it already exists."""
    table = EventArchive(spark, archive)
    table.create(read_item_events(spark, source))
    return table.read()


def merge_item_files(
    spark: SparkSession,
    source: str,
    archive: str,
    quarantine: str,
    origin: str = "file",
) -> DataFrame:
    """Merge item event files into the event archive, skipping duplicates."""
    table = EventArchive(spark, archive)
    table.merge(load_valid_item_events(spark, source, quarantine), origin)
    return table.read()


def merge_topic(
    spark: SparkSession,
    source: str,
    archive: str,
    quarantine: str,
    topic: str = DEFAULT_TOPIC,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge the topic's events into the event archive, skipping duplicates."""
    table = EventArchive(spark, archive)
    table.merge(
        load_valid_topic_events(spark, source, quarantine, topic, properties), "topic"
    )
    return table.read()
