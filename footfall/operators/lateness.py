"""Event lateness, evaluated per row in arrival order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import SlidingWindow, add_seconds
from footfall.operators.timeline import Timeline, running_max


def with_max_event_time(events: DataFrame, feed_keys: Sequence[str] = ()) -> DataFrame:
    """Add ``newest_ts``: the maximum event time among the feed's events with a smaller ``seq``."""
    return (
        Timeline.of(events, feed_keys, [F.col("seq")])
        .before(newest_ts=running_max(F.col("ts")))
        .rows
    )


def count_missed_windows(window: SlidingWindow, allowed_lateness: int) -> Column:
    """Count how many of an event's windows had already closed when it arrived.

    A window closes once ``newest_ts`` is ``allowed_lateness`` seconds past its end.
    """
    first_open = window.first(
        add_seconds(F.coalesce("newest_ts", "ts"), -allowed_lateness)
    )
    missed_count = F.least(first_open, window.last("ts") + 1) - window.first("ts")
    return F.greatest(missed_count, F.lit(0)).cast("int")
