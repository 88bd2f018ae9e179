"""Replay archived feeds through a streaming job to backfill its output or test a change."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import storage
from footfall.functions.search import count_boundaries_below
from footfall.session import SHUFFLE_PARTITIONS
from footfall.sources.lines import write_lines
from footfall.streaming.event_time import END_OF_TIME, send_heartbeat
from footfall.streaming.job import NO_DATA_MICRO_BATCHES, StreamingJob

_MIN_DELIVERIES = 3
_MAX_DELIVERIES = 600
_MAX_INCREMENTS = 12
_MIN_ROWS_PER_TASK = 15_000
_MAX_ROWS_PER_TASK = 500_000

# Spark snapshots and unloads state in the background, but a short run ends before that happens.
# Each restart would then replay the deltas of all earlier batches and leave another copy in memory.
_SNAPSHOT_AND_UNLOAD = {
    "spark.sql.streaming.stateStore.unloadOnCommit": True,
    "spark.sql.streaming.stateStore.minDeltasForSnapshot": 1,
}


class DeliveryPlan(NamedTuple):
    """A split of ``row_count`` rows into ``count`` deliveries. ``number`` is a row's delivery index."""

    number: Column
    count: int
    row_count: int


def plan_deliveries(
    df: DataFrame, order_col: Column, max_deliveries: int = _MAX_DELIVERIES
) -> DeliveryPlan:
    """Range-partition ``df`` by the integer ``order_col`` into deliveries of roughly equal size.

    A streaming job holds a whole delivery in state, so a larger feed gets more deliveries rather
    than larger ones. Rows with a null ``order_col`` come first.
    """
    percentiles = F.expr(
        f"array({', '.join(f'{n}/{_MAX_DELIVERIES}' for n in range(_MAX_DELIVERIES))})"
    )
    quantiles, row_count = df.agg(
        F.percentile_approx(order_col, percentiles, 2 * _MAX_DELIVERIES), F.count("*")
    ).first()
    capacity = df.sparkSession.sparkContext.defaultParallelism * _MAX_ROWS_PER_TASK
    count = min(max(_MIN_DELIVERIES, math.ceil(row_count / capacity)), max_deliveries)
    boundaries = [
        [quantiles[n * _MAX_DELIVERIES // count]] for n in range(1, count) if quantiles
    ]
    return DeliveryPlan(
        count_boundaries_below([order_col], boundaries), count, row_count
    )


def plan_increments(df: DataFrame) -> DeliveryPlan:
    """Split an archive by arrival order for incremental loading into a stored table.

    Every increment reads the table, which grows with the archive, and no increment has to fit in
    memory. A very large archive therefore gets larger increments rather than more of them.
    """
    return plan_deliveries(df, F.col("seq"), _MAX_INCREMENTS)


class Replay:
    """Replays feeds one delivery at a time, restarting the job between deliveries."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = folder
        self._feeds: dict[str, DeliveryPlan] = {}
        self._text_feeds: set[str] = set()

    def feed(
        self, df: DataFrame, order_col: Column, columns: Sequence[str] = ("*",)
    ) -> str:
        """Stage the ``columns`` of ``df`` as files and return the folder they will be delivered to.

        Deliveries are ranges of ``order_col``. If that is the event time, no row is ever late.
        """
        return self._prepare(df, plan_deliveries(df, order_col), columns)

    def _prepare(
        self, df: DataFrame, plan: DeliveryPlan, columns: Sequence[str]
    ) -> str:
        feed_dir = f"{self._folder}/feed-{len(self._feeds)}"
        self._feeds[feed_dir] = plan
        file_count = plan.count * self.spark.sparkContext.defaultParallelism
        df.select(*columns, plan.number.alias("delivery")).write.save(
            f"{feed_dir}/waiting",
            "parquet",
            partitionBy="delivery",
            maxRecordsPerFile=max(_MIN_ROWS_PER_TASK, plan.row_count // file_count + 1),
        )
        return storage.make_folder(self.spark, f"{feed_dir}/arrived")

    def lines(self, parsed_df: DataFrame) -> str:
        """Stage the ``raw_line`` column for delivery as text files in event-time order."""
        source_dir = self.feed(parsed_df, F.unix_seconds("ts"), ["raw_line"])
        self._text_feeds.add(source_dir)
        return source_dir

    def records(self, df: DataFrame) -> str:
        """Stage typed records for delivery as Parquet files in event-time order."""
        return self.feed(df, F.col("event_time"))

    def in_step(self, *feeds: DataFrame) -> list[str]:
        """Stage a job's feeds like :meth:`records`, using shared event-time boundaries.

        A feed that ran ahead would accumulate in the job's state until the others caught up.
        """
        event_times_df = reduce(
            DataFrame.union, (df.select("event_time") for df in feeds)
        )
        shared_plan = plan_deliveries(event_times_df, F.col("event_time"))
        return [
            self._prepare(df, shared_plan._replace(row_count=df.count()), df.columns)
            for df in feeds
        ]

    def scattered(self, df: DataFrame, key_cols: Sequence[str]) -> str:
        """Stage records as Parquet files split by key hash, for a job that needs no ordering."""
        return self.feed(df, F.hash(*key_cols))

    def run(
        self,
        job_factory: Callable[..., StreamingJob],
        *sources: str,
        close: bool = True,
        **options,
    ) -> DataFrame:
        """Build a streaming job on ``sources``, replay all deliveries and return its results.

        Unless ``close`` is false, a final heartbeat flushes all open state. The job must process
        each delivery as one batch, so its ``options`` must not limit the batch size.
        """
        job = job_factory(
            self.spark, *sources, checkpoint=f"{self._folder}/checkpoint", **options
        )
        delivery_count = max(plan.count for plan in self._feeds.values())
        for number in range(delivery_count):
            for feed_dir in self._feeds:
                self._deliver(
                    f"{feed_dir}/waiting/delivery={number}",
                    f"{feed_dir}/arrived",
                    number,
                )
            should_flush = close and number == delivery_count - 1
            if should_flush:
                send_heartbeat(self.spark, job.checkpoint, END_OF_TIME)
            # The next delivery's batch applies the new watermark, so no empty batch is needed.
            job.catch_up(
                {
                    **self._state_settings(),
                    **_SNAPSHOT_AND_UNLOAD,
                    NO_DATA_MICRO_BATCHES: should_flush,
                }
            )
        return job.results()

    def _deliver(self, staging_dir: str, source_dir: str, number: int) -> None:
        if not storage.exists(self.spark, staging_dir):
            return
        if source_dir in self._text_feeds:
            lines_df = self.spark.read.schema("raw_line string").parquet(staging_dir)
            write_lines(lines_df, f"{source_dir}/{number}")
        else:
            storage.move(self.spark, staging_dir, f"{source_dir}/{number}")

    def _state_settings(self) -> dict[str, object]:
        """Scale the state partition count to the input, which Spark does not do for streams."""
        row_count = sum(plan.row_count for plan in self._feeds.values())
        cores = self.spark.sparkContext.defaultParallelism
        return {SHUFFLE_PARTITIONS: max(2, min(cores, row_count // _MIN_ROWS_PER_TASK))}


@contextmanager
def replaying(spark: SparkSession) -> Iterator[Replay]:
    """Yield a :class:`Replay` whose input files and checkpoint are deleted on exit."""
    with storage.temporary_folder(spark) as folder:
        yield Replay(spark, folder)
