"""Streaming job lifecycle: running, catching up and finalizing."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.session import session_settings
from footfall.streaming.event_time import (
    END_OF_TIME,
    query_checkpoint_path,
    send_heartbeat,
)

NO_DATA_MICRO_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamingJob:
    """A streaming query with its checkpoint directory and required Spark ``settings``.

    ``results()`` reads its main output.
    """

    spark: SparkSession
    checkpoint: str
    writer: DataStreamWriter
    results: Callable[[], DataFrame]
    settings: Mapping[str, object] = field(default_factory=dict)

    def run(self, interval: int = 5) -> None:
        """Poll for new input every ``interval`` seconds until the query fails or is stopped."""
        with self._started({}, processingTime=f"{interval} seconds") as query:
            query.awaitTermination()

    def catch_up(self, settings: Mapping[str, object] | None = None) -> None:
        """Process all available input and stop. Open windows stay open for the next run.

        ``settings`` overrides Spark settings for this run only.
        """
        with self._started(settings or {}, availableNow=True) as query:
            query.awaitTermination()

    def finish(self) -> None:
        """Process the remaining input and permanently close all open windows."""
        self.catch_up()
        send_heartbeat(self.spark, self.checkpoint, END_OF_TIME)
        self.catch_up({NO_DATA_MICRO_BATCHES: True})

    @contextmanager
    def _started(
        self, settings: Mapping[str, object], **trigger_options
    ) -> Iterator[StreamingQuery]:
        # A query copies the session's settings when it starts.
        with _start_lock, session_settings(self.spark, {**self.settings, **settings}):
            self.writer.option(
                "checkpointLocation", query_checkpoint_path(self.checkpoint)
            )
            query = self.writer.trigger(**trigger_options).start()
        try:
            yield query
        finally:
            query.stop()
