"""Idempotent partition overwrites for plain Parquet tables, applied exactly once per change ID."""

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import storage
from footfall.sinks.tables import claim_output_folder, read_table, overwrite_partitions

_STAGED_MARKER_PREFIX = "_change-"


def hash_bucket(key: str, num_buckets: int, range_size: int = 1) -> Column:
    """Return the hash bucket of an integer ``key``, for tables with no date to partition by.

    Each range of ``range_size`` consecutive keys shares a bucket. If keys are assigned sequentially
    and only recent ones are updated, a change touches few buckets.
    """
    return F.pmod(F.hash(F.floor(F.col(key) / range_size)), F.lit(num_buckets))


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table with one ``partition`` column, such as a date or a hash bucket.

    Spark's partition overwrite is not atomic, and the new rows are derived from the existing ones,
    so each change is first staged in full under the table's hidden ``_changes`` folder. If the job
    is interrupted during the overwrite, the next run completes it from the staged data.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return read_table(self.spark, self.path, self.schema)

    def partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the table partitions whose partition values appear in ``df``."""
        values = [row[0] for row in df.select(self.partition).distinct().collect()]
        return self.read().where(F.col(self.partition).isin(values))

    def require_settings(self, **settings: int) -> None:
        """Record the table's settings on first use, and raise if later settings differ."""
        claim_output_folder(self.spark, self.path)
        requested = ",".join(f"{name}-{value}" for name, value in settings.items())
        recorded = storage.list_names(self.spark, self._hidden("settings"))
        if recorded and recorded != [requested]:
            raise ValueError(
                f"{self.path} was built with {recorded[0]}, not {requested}"
            )
        self._mark(f"settings/{requested}")

    def create(self, df: DataFrame, *subpartition_cols: str) -> None:
        """Write the initial load unless it has already completed. No staging is needed."""
        claim_output_folder(self.spark, self.path)
        if self._is_marked("created"):
            return
        existing_partitions = storage.list_names(
            self.spark, self.path, f"{self.partition}=*"
        )
        if existing_partitions and not self._is_marked("creating"):
            raise FileExistsError(
                f"{self.path} was started in another way and is left as it is"
            )
        self._mark("creating")
        overwrite_partitions(df, self.path, self.partition, *subpartition_cols)
        self._mark("created")

    def require_complete(self) -> None:
        """Raise if the table's initial load started but did not complete."""
        claim_output_folder(self.spark, self.path)
        if self._is_marked("creating") and not self._is_marked("created"):
            raise ValueError(
                f"{self.path} is incomplete; run the job that creates it again"
            )

    def apply(
        self, change_id: str, compute_partitions: Callable[[], DataFrame]
    ) -> None:
        """Overwrite the partitions present in the result of ``compute_partitions()``.

        The computation is skipped if ``change_id`` has already been applied.
        """
        self.require_complete()
        for marker in storage.list_names(
            self.spark, self._hidden("staged"), f"{_STAGED_MARKER_PREFIX}*"
        ):
            self._publish(marker.removeprefix(_STAGED_MARKER_PREFIX))
        encoded_id = quote(change_id, safe="")
        if not self._is_marked(f"applied/change-{encoded_id}"):
            compute_partitions().write.parquet(self._hidden("staged"), mode="overwrite")
            self._mark(f"staged/{_STAGED_MARKER_PREFIX}{encoded_id}")
            self._publish(encoded_id)

    def _publish(self, encoded_id: str) -> None:
        if not self._is_marked(f"applied/change-{encoded_id}"):
            staged_df = read_table(self.spark, self._hidden("staged"), self.schema)
            overwrite_partitions(
                staged_df.hint("rebalance", self.partition), self.path, self.partition
            )
            self._mark(f"applied/change-{encoded_id}")

    def _hidden(self, name: str) -> str:
        return f"{self.path}/_changes/{name}"

    def _mark(self, name: str) -> None:
        storage.touch(self.spark, self._hidden(name))

    def _is_marked(self, name: str) -> bool:
        return storage.exists(self.spark, self._hidden(name))
