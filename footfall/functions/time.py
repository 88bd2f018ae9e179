"""Event-time arithmetic, independent of the session time zone. Durations are whole seconds."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# 2099-12-31 23:59:59 UTC. Larger values are usually milliseconds sent by mistake.
MAX_EPOCH_SECONDS = 4_102_444_799


def event_timestamp(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or to null if outside the years 1970 to 2099."""
    return F.when(
        epoch_seconds.between(0, MAX_EPOCH_SECONDS), F.timestamp_seconds(epoch_seconds)
    )


def period_index(ts: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``ts``, counted from the epoch."""
    return F.floor(F.unix_seconds(ts) / period_seconds)


def period_start(ts: Column | str, period_seconds: int) -> Column:
    """Round ``ts`` down to a multiple of ``period_seconds``."""
    return F.timestamp_seconds(period_index(ts, period_seconds) * period_seconds)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of ``ts``."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def start_of_day(day: date) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return F.timestamp_seconds(F.lit((day - date(1970, 1, 1)).days * DAY))


def add_seconds(ts: Column | str, seconds: int) -> Column:
    """Return the timestamp ``seconds`` after ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + seconds * 1_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds elapsed from ``start`` to ``end``."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / 1_000_000)


def format_timestamp(ts: Column | str, zone: str = "UTC") -> Column:
    """Format a whole-second timestamp as ``yyyy-MM-dd HH:mm:ss`` in ``zone``."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(ts, zone))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", local_seconds, epoch).cast("string")


@dataclass(frozen=True)
class SlidingWindow:
    """End-exclusive windows of ``size`` seconds that start at every multiple of ``slide``.

    The window with index ``i`` starts ``i * slide`` seconds after the epoch.
    """

    size: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size:
            raise ValueError(
                f"need 0 < slide <= size, got slide {self.slide}, size {self.size}"
            )

    def first(self, ts: Column | str) -> Column:
        """Return the index of the earliest window containing ``ts``."""
        return F.floor((F.unix_seconds(ts) - self.size) / self.slide) + 1

    def last(self, ts: Column | str) -> Column:
        """Return the index of the latest window containing ``ts``."""
        return period_index(ts, self.slide)

    def first_open(self, watermark: int) -> int:
        """Return the index of the earliest window ending after ``watermark`` (epoch seconds)."""
        return (watermark - self.size) // self.slide + 1

    def end(self, index: Column) -> Column:
        """Return the end timestamp of the window at ``index``."""
        return F.timestamp_seconds(index.cast("bigint") * self.slide + self.size)
