"""Temporal pattern matching. Each pattern uses one ordered scan and never enumerates event pairs.

The ``within`` bound is exclusive: events exactly that many seconds apart do not match.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import all_not_null
from footfall.functions.time import seconds_between
from footfall.operators.timeline import Timeline, running_max, nearest_non_null, total


def find_consecutive_pairs(
    events: DataFrame,
    keys: Sequence[str],
    is_first: Column,
    is_second: Column,
    within: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Find ``is_first`` events immediately followed by an ``is_second`` event for the same key.

    Any row between the two breaks the pair. Pairs may overlap. Returns the keys, and ``seq``,
    ``ts`` and the ``carry`` columns of both events, prefixed with ``first_`` and ``second_``.
    """
    fields = ("seq", "ts", *carry)
    prev_event = F.struct(is_first.alias("matches"), *fields)
    return (
        Timeline.of(events, keys)
        .before(previous=nearest_non_null(prev_event))
        .rows.where(
            F.col("previous.matches")
            & is_second
            & (seconds_between("previous.ts", "ts") < within)
        )
        .select(
            *keys,
            *(F.col("previous")[name].alias(f"first_{name}") for name in fields),
            *(F.col(name).alias(f"second_{name}") for name in fields),
        )
    )


def match_next_event(
    events: DataFrame,
    keys: Sequence[str],
    is_first: Column,
    is_second: Column,
    within: int | None = None,
) -> DataFrame:
    """Match each ``is_first`` event to its key's next ``is_second`` event (a forward as-of join).

    Other events are skipped, and several ``is_first`` events may share a match. Returns the keys,
    ``first_seq``, ``first_ts``, ``second_seq`` and ``second_ts``. The last two are null if there is
    no match within the time limit.
    """
    matched = (
        Timeline.of(events.where(is_first | is_second), keys)
        .after(following=nearest_non_null(F.when(is_second, F.struct("seq", "ts"))))
        .rows.where(is_first)
    )
    next_event = F.col("following")
    if within is not None:
        next_event = F.when(seconds_between("ts", "following.ts") < within, next_event)
    return matched.select(
        *keys,
        F.col("seq").alias("first_seq"),
        F.col("ts").alias("first_ts"),
        next_event["seq"].alias("second_seq"),
        next_event["ts"].alias("second_ts"),
    )


def find_unmatched_events(
    events: DataFrame,
    keys: Sequence[str],
    is_first: Column,
    is_second: Column,
    within: int,
) -> DataFrame:
    """Find ``is_first`` events whose key has no later ``is_second`` event within the time limit."""
    matches = match_next_event(events, keys, is_first, is_second, within)
    return matches.where(F.isnull("second_ts")).drop("second_seq", "second_ts")


def count_events_in_range(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    before: int,
    after: int,
    counts: Mapping[str, Column],
) -> DataFrame:
    """For each probe row, count its key's events in the range ``[ts - before, ts + after]``.

    Bounds are in seconds and inclusive. ``counts`` maps each new column to the condition it counts,
    and ``last_event_ts`` is the time of the latest event in range. Null keys never match.

    Equivalent to a range join followed by an aggregation, but computed as a running sum: an event
    adds 1 on entering the range and subtracts 1 on leaving it, so the cost is linear in the input.
    """
    epoch_seconds = F.unix_seconds("ts")
    boundaries = F.array(
        F.struct((epoch_seconds - after).alias("_second"), F.lit(1).alias("_sign")),
        F.struct(
            (epoch_seconds + before + 1).alias("_second"), F.lit(-1).alias("_sign")
        ),
    )
    deltas = events.where(all_not_null(*keys)).select(
        F.struct(*keys).alias("_key"),
        "seq",
        "ts",
        *(condition.alias(name) for name, condition in counts.items()),
        F.inline(boundaries),
    )
    probe_rows = probes.select(
        F.struct(*keys).alias("_key"),
        "seq",
        epoch_seconds.alias("_second"),
        F.struct("*").alias("_probe"),
    )
    is_probe = F.col("_probe").isNotNull()
    sort_cols = (F.col("_second"), is_probe.cast("int"), F.col("seq"))
    scanned = Timeline.of(
        deltas.unionByName(probe_rows, allowMissingColumns=True), ["_key"], sort_cols
    ).before(
        _latest=running_max(F.col("ts")),
        **{name: total(F.when(F.col(name), F.col("_sign"))) for name in counts},
    )
    in_range = F.unix_seconds("_latest") >= F.col("_second") - before
    return scanned.rows.where(is_probe).select(
        "_probe.*", *counts, F.when(in_range, F.col("_latest")).alias("last_event_ts")
    )


def with_session_start(events: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Add ``start_ts``, the start time of the event's session.

    A key's session ends after more than ``gap`` seconds of inactivity.
    """
    is_same_session = (
        F.unix_micros("ts") - F.unix_micros("_previous_ts") <= gap * 1_000_000
    )
    new_session_start = F.when(is_same_session, None).otherwise(F.col("ts"))
    return (
        Timeline.of(events, keys)
        .before(_previous_ts=nearest_non_null(F.col("ts")))
        .before(_earlier_start=nearest_non_null(new_session_start))
        .rows.withColumn("start_ts", F.coalesce(new_session_start, "_earlier_start"))
        .drop("_previous_ts", "_earlier_start")
    )
