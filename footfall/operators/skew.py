"""Hot key detection and skew-aware joins."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import SHUFFLE_PARTITIONS, session_settings

SPLIT_HOT_KEYS_CONF = "spark.footfall.splitHotKeys"
MIN_HOT_ROWS_CONF = "spark.footfall.minHotRows"
MAX_BROADCAST_ROWS_CONF = "spark.footfall.maxBroadcastRows"

# Slices are hash-partitioned, so use several small ones per task to balance the load.
_SLICES_PER_TASK = 8
_MAX_SLICES = 8192
_SAMPLES_PER_SMALLEST_HOT_KEY = 100
_ROWS_PER_SORT = 500_000


@dataclass(frozen=True)
class HotKeys:
    """Keys to split into slices of ``slice_rows`` rows, with estimated ``sizes`` by key hash."""

    fingerprint: Column
    sizes: dict[int, float]
    slice_rows: float

    def __bool__(self) -> bool:
        return bool(self.sizes)

    @property
    def row_count(self) -> float:
        """The estimated total row count of all hot keys."""
        return sum(self.sizes.values())

    @property
    def sorted_slice_rows(self) -> float:
        """The slice size for sorting, limited because several slices must fit in task memory."""
        return min(
            self.slice_rows, max(_ROWS_PER_SORT / 2, self.row_count / _MAX_SLICES)
        )

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return self.fingerprint.isin(*self.sizes)

    def pieces(self) -> Column:
        """Return the number of salt buckets for the row's key."""
        entries = (
            f"{key}L, {math.ceil(n / self.slice_rows)}" for key, n in self.sizes.items()
        )
        buckets_by_key = F.expr(f"map({', '.join(entries)})")
        return F.when(self.is_hot(), buckets_by_key[self.fingerprint]).otherwise(1)


def _get_min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS_CONF, "20000"))


def input_size_hint(spark: SparkSession, row_count: int) -> AbstractContextManager:
    """Disable hot key detection in a ``with`` block if the input is too small to have hot keys."""
    too_small = row_count <= _get_min_hot_rows(spark)
    return session_settings(spark, {SPLIT_HOT_KEYS_CONF: "false"} if too_small else {})


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Sample the key columns and return the keys whose estimated row count exceeds one slice.

    A slice is a fraction of an average shuffle partition, so at most a few thousand keys can exceed
    it, regardless of input size. Keys below ``spark.footfall.minHotRows`` are not worth splitting.
    If ``keys`` is empty, all rows form one hot group. The detected keys only affect partitioning
    and never change query results.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(F.lit(0), *keys)
    if spark.conf.get(SPLIT_HOT_KEYS_CONF, "true") == "false":
        return HotKeys(key_hash, {}, math.inf)

    min_hot_rows = _get_min_hot_rows(spark)
    num_tasks = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )
    num_slices = min(_SLICES_PER_TASK * num_tasks, _MAX_SLICES)
    sample_rate = min(1.0, _SAMPLES_PER_SMALLEST_HOT_KEY / min_hot_rows)
    sampled = df.select(key_hash.alias("key")).sample(sample_rate, seed=1)
    top_keys = (
        sampled.rollup("key").count().orderBy(F.desc("count")).limit(num_slices + 1)
    )
    sizes = {key: count / sample_rate for key, count in top_keys.collect()}
    slice_rows = max(min_hot_rows / _SLICES_PER_TASK, sizes.pop(None, 0) / num_slices)
    threshold = max(min_hot_rows, slice_rows) if keys else 0
    return HotKeys(
        key_hash, {key: n for key, n in sizes.items() if n > threshold}, slice_rows
    )


def repartition_for_sort(
    df: DataFrame, keys: Sequence[str], row_count: float
) -> DataFrame:
    """Repartition by ``keys`` so that each task sorts a bounded share of ``row_count`` rows.

    Spark sizes tasks by compressed bytes, but sorting narrow rows takes many times that in memory.
    """
    num_tasks = math.ceil(row_count / _ROWS_PER_SORT)
    if num_tasks <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(num_tasks, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Join distinct rows in ``df`` to a ``table`` with one row per key, salting the ``hot`` keys.

    The table's row for a hot key is replicated once per salt bucket. The salt is a hash of the row,
    so a retried task sends each row to the same partition as the first attempt.
    """
    if not hot:
        return df.join(table, list(keys), how)
    salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), hot.pieces()))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), hot.pieces() - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _is_small(table: DataFrame, table_rows: int | None) -> bool:
    limit = int(table.sparkSession.conf.get(MAX_BROADCAST_ROWS_CONF, "1000000"))
    return table_rows is not None and table_rows <= limit


def broadcast_if_small(table: DataFrame, table_rows: int) -> DataFrame:
    """Mark a narrow table for broadcast if its row count is within the session's limit."""
    return F.broadcast(table) if _is_small(table, table_rows) else table


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    table_rows: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join distinct rows in ``df`` to a ``table`` with one row per key, handling skew in ``df``.

    Pass ``table_rows``, a measured upper bound on the row count, if the table has only a few
    fixed-width columns. It is then broadcast up to ``spark.footfall.maxBroadcastRows``. Otherwise
    hot keys are salted. Pass precomputed keys as ``hot`` when joining the same ``df`` repeatedly.
    """
    if _is_small(table, table_rows):
        return df.join(F.broadcast(table), list(keys), how)
    return salted_join(
        df, table, keys, find_hot_keys(df, keys) if hot is None else hot, how
    )
