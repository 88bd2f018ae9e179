"""Order status table, maintained by incremental upserts that may arrive out of order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import orders
from footfall.jobs.ingest import load_valid_orders
from footfall.sinks.upsert import PartitionedTable, hash_bucket

ORDER_BUCKETS = 256
_ORDER_ID_RANGE_SIZE = 2**20


@dataclass(frozen=True)
class OrderStatusTable:
    """The current status of every order, hash-bucketed by order id range."""

    spark: SparkSession
    path: str
    buckets: int = ORDER_BUCKETS

    @property
    def _table(self) -> PartitionedTable:
        schema = (
            "order_id bigint, last_type string, last_ts timestamp, last_seq bigint, "
            "first_create_ts timestamp, first_pay_ts timestamp, event_count bigint, bucket int"
        )
        return PartitionedTable(self.spark, self.path, schema, "bucket")

    def upsert(self, events: DataFrame, increment: str) -> None:
        """Insert new orders and update existing ones. Idempotent per increment name."""
        self._table.require_settings(buckets=self.buckets)
        bucket = hash_bucket("order_id", self.buckets, _ORDER_ID_RANGE_SIZE)

        def merge_increment() -> DataFrame:
            existing = self._table.partitions_of(
                events.withColumn("bucket", bucket)
            ).drop("bucket")
            combined = existing.unionByName(orders.get_current_status(events))
            return orders.merge_statuses(combined).withColumn("bucket", bucket)

        self._table.apply(increment, merge_increment)

    def read(self) -> DataFrame:
        """Return one row per order."""
        return self._table.read().drop("last_seq", "bucket")


def upsert_order_status(
    spark: SparkSession,
    source: str,
    output: str,
    rejects: str,
    increment: str,
    buckets: int = ORDER_BUCKETS,
) -> DataFrame:
    """Upsert an increment of order records into the order status table.

    Reapplying an increment with the same name leaves the table unchanged.
    """
    table = OrderStatusTable(spark, output, buckets)
    table.upsert(load_valid_orders(spark, source, rejects), increment)
    return table.read()
