"""An append-only keyed table whose update cost is proportional to the size of the change."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall import storage
from footfall.sinks.tables import batch_folder, claim_output_folder

_FAN_IN = 16
_MAX_COMPACTED_BATCHES = _FAN_IN**7
_COMPLETE_MARKER = "_complete"


@dataclass(frozen=True)
class AccumulatingTable:
    """A merge-on-read table of numbered batches, with rows combined per key by ``merge``.

    Tiered compaction merges every 16 batches into a hidden directory, every 16 of those into
    another, and so on. Readers open at most a few dozen directories, and committed directories
    are immutable.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def add(self, df: DataFrame | None, batch_id: int) -> None:
        """Append a batch idempotently. Batch IDs must be consecutive, starting at 0."""
        claim_output_folder(self.spark, self.path)
        self._write(df, batch_id, 1)
        num_batches, end_id = _FAN_IN, batch_id + 1
        while end_id % num_batches == 0:
            step = num_batches // _FAN_IN
            paths = [
                self._folder(start_id, step)
                for start_id in range(end_id - num_batches, end_id, step)
            ]
            self._write(
                self.merge(self._read(paths)), end_id - num_batches, num_batches
            )
            num_batches *= _FAN_IN

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return self._is_complete(batch_id, 1)

    def batch(self, batch_id: int) -> DataFrame:
        """Return the rows of a single batch."""
        return self._read([self._folder(batch_id, 1)])

    def unmerged(self, before: float = math.inf) -> DataFrame:
        """Return rows from batches with IDs below ``before`` for the caller to filter and merge."""
        return self._read(list(self._covering(before)))

    def read(self) -> DataFrame:
        """Return the current merged snapshot of the table."""
        return self.merge(self.unmerged())

    def _covering(self, before: float) -> Iterator[str]:
        start_id, num_batches = 0, _MAX_COMPACTED_BATCHES
        while num_batches:
            if start_id + num_batches <= before and self._is_complete(
                start_id, num_batches
            ):
                yield self._folder(start_id, num_batches)
                start_id += num_batches
            else:
                num_batches //= _FAN_IN

    def _folder(self, start_id: int, num_batches: int) -> str:
        return batch_folder(
            self.path if num_batches == 1 else f"{self.path}/_merged/{num_batches}",
            start_id,
        )

    def _is_complete(self, start_id: int, num_batches: int) -> bool:
        return storage.exists(
            self.spark, f"{self._folder(start_id, num_batches)}/{_COMPLETE_MARKER}"
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame | None, start_id: int, num_batches: int) -> None:
        if not self._is_complete(start_id, num_batches):
            if df is not None:
                df.write.parquet(self._folder(start_id, num_batches), mode="overwrite")
            storage.touch(
                self.spark, f"{self._folder(start_id, num_batches)}/{_COMPLETE_MARKER}"
            )
