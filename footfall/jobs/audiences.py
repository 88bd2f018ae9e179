"""Persisted daily audience sketches for estimating reach without rescanning events."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import sketches
from footfall.sinks.tables import write_table
from footfall.sinks.upsert import PartitionedTable
from footfall.sources.records import read_item_events
from footfall.storage import materialize


@dataclass(frozen=True)
class AudienceStore:
    """A table with a view count and a distinct-viewer sketch per category and day."""

    spark: SparkSession
    path: str

    @property
    def _table(self) -> PartitionedTable:
        schema = "category_id int, view_date date, views bigint, viewers binary"
        return PartitionedTable(self.spark, self.path, schema, "view_date")

    def create(self, events: DataFrame) -> None:
        """Create the sketch table from archived events, unless it already exists."""
        self._table.create(
            sketches.build_daily_audience_sketches(events).hint(
                "rebalance", "view_date"
            )
        )

    def add(self, events: DataFrame, delivery: str) -> None:
        """Merge new or late events into their daily sketches. Idempotent per ``delivery`` name."""

        def merge_sketches() -> DataFrame:
            incoming = materialize(sketches.build_daily_audience_sketches(events))
            return sketches.merge_audience_sketches(
                self._table.partitions_of(incoming).unionByName(incoming)
            )

        self._table.apply(delivery, merge_sketches)

    def read(self) -> DataFrame:
        """Return the view counts and sketches for all days."""
        return self._table.read()


def weekly_reach(
    spark: SparkSession, source: str, store: str, output: str, delivery: str
) -> DataFrame:
    """Merge a batch of item events into the stored sketches, and estimate weekly reach.

    The delivery name is an idempotency key: a batch that was already applied is skipped.
    """
    audience_store = AudienceStore(spark, store)
    audience_store.add(read_item_events(spark, source), delivery)
    return write_table(sketches.estimate_weekly_reach(audience_store.read()), output)
