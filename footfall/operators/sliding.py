"""Sums and exact distinct counts over sliding windows.

Grouping by Spark's ``window`` copies each event into every window that contains it and shuffles the
copies. This module pre-aggregates events per slide instead. Each aggregate is added to a running
sum at its first window and subtracted after its last, so shuffle size is independent of overlap.

The result is a table of *intervals*: one row per range of consecutive windows, indexed ``first`` to
``last``, over which a key's totals are constant. Filter or rank the intervals before expanding them
with :func:`explode_windows`.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import all_not_null
from footfall.functions.time import SlidingWindow

# Running sums reset after this many steps, which bounds the number of rows sorted together.
_STEPS_PER_BUCKET = 2048


class WeightedInterval(NamedTuple):
    """An interval whose ``amounts`` apply at each step from ``first`` to ``last``, inclusive."""

    first: Column
    last: Column
    amounts: Mapping[str, Column]


def split_intervals(intervals: DataFrame, bucket_size: int) -> DataFrame:
    """Split intervals at multiples of ``bucket_size``, adding the bucket index as ``stretch``."""
    buckets = F.expr(
        f"explode(sequence(floor(first / {bucket_size}), floor(last / {bucket_size})))"
    )
    return intervals.withColumn("stretch", buckets).withColumns(
        {
            "first": F.expr(f"greatest(first, stretch * {bucket_size})"),
            "last": F.expr(f"least(last, (stretch + 1) * {bucket_size} - 1)"),
        }
    )


def sum_overlapping_intervals(
    df: DataFrame, keys: Sequence[str], *intervals: WeightedInterval
) -> DataFrame:
    """Sum each key's overlapping intervals into disjoint intervals with constant totals.

    Each of ``intervals`` is evaluated for every row; empty or null intervals are skipped. Steps not
    covered by any interval are omitted. Pre-aggregate ``df`` by key and interval.
    """
    amount_cols = list(
        dict.fromkeys(name for interval in intervals for name in interval.amounts)
    )
    interval_structs = (
        F.struct(
            interval.first.alias("first"),
            interval.last.alias("last"),
            *(interval.amounts.get(name, F.lit(0)).alias(name) for name in amount_cols),
        )
        for interval in intervals
    )
    valid_intervals = df.select(*keys, F.inline(F.array(*interval_structs))).where(
        "first <= last"
    )
    boundaries = (
        "array(struct(first AS _at, 1 AS _sign), struct(last + 1 AS _at, -1 AS _sign))"
    )
    deltas = split_intervals(valid_intervals, _STEPS_PER_BUCKET).selectExpr(
        "*", f"inline({boundaries})"
    )

    window_spec = Window.partitionBy(*keys, "stretch").orderBy("_at")
    running_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = deltas.select(
        *keys,
        F.col("_at").alias("first"),
        (F.lead("_at").over(window_spec) - 1).alias("last"),
        F.sum("_sign").over(running_frame).alias("_open_spans"),
        *(
            F.sum(F.col(name) * F.col("_sign")).over(running_frame).alias(name)
            for name in amount_cols
        ),
    )
    return totals.where("_open_spans > 0 AND first <= last").drop("_open_spans")


def per_slide(
    events: DataFrame, keys: Sequence[str], window: SlidingWindow, **sums: Column
) -> DataFrame:
    """Aggregate events by ``keys`` and by their ``first`` and ``last`` window index."""
    return (
        events.where(all_not_null(*keys))
        .groupBy(
            *keys, window.first("ts").alias("first"), window.last("ts").alias("last")
        )
        .agg(*(agg_expr.alias(name) for name, agg_expr in sums.items()))
    )


def slide_sums_to_intervals(
    slides: DataFrame, keys: Sequence[str], *sums: str
) -> DataFrame:
    """Convert the additive columns ``sums`` from :func:`per_slide` into interval totals."""
    interval = WeightedInterval(
        F.col("first"), F.col("last"), {name: F.col(name) for name in sums}
    )
    return sum_overlapping_intervals(slides, keys, interval)


def event_count_intervals(
    events: DataFrame, keys: Sequence[str], window: SlidingWindow
) -> DataFrame:
    """Return each key's event count, ``view_count``, as intervals of windows."""
    slides = per_slide(events, keys, window, view_count=F.count("*"))
    return slide_sums_to_intervals(slides, keys, "view_count")


def distinct_count_intervals(
    events: DataFrame, keys: Sequence[str], value_col: str, window: SlidingWindow
) -> DataFrame:
    """Like :func:`event_count_intervals`, plus the exact distinct count ``members``.

    Each occurrence of a ``value_col`` value counts only in windows not already covered by its
    previous occurrence, so no set of distinct values is ever held in memory.
    """
    occurrences = per_slide(events, [*keys, value_col], window, view_count=F.count("*"))
    prev_last = F.lag("last").over(
        Window.partitionBy(*keys, value_col).orderBy("first", "last")
    )
    first = F.col("first")
    distinct_count = F.col("members")
    aggregated = (
        occurrences.withColumn("covered", F.greatest(prev_last, first - 1))
        .groupBy(*keys, "first", "covered", "last")
        .agg(F.sum("view_count").alias("view_count"), F.count("*").alias("members"))
    )
    return sum_overlapping_intervals(
        aggregated,
        keys,
        WeightedInterval(
            first,
            F.col("last"),
            {"view_count": F.col("view_count"), "members": distinct_count},
        ),
        WeightedInterval(first, F.col("covered"), {"members": -distinct_count}),
    )


def explode_windows(intervals: DataFrame, window: SlidingWindow) -> DataFrame:
    """Explode to one row per window, replacing ``first`` and ``last`` with ``window_end``."""
    exploded = intervals.withColumn("_number", F.explode(F.sequence("first", "last")))
    with_window_end = exploded.select(
        window.end(F.col("_number")).alias("window_end"), "*"
    )
    return with_window_end.drop("_number", "first", "last")


def window_counts(
    events: DataFrame, keys: Sequence[str], window: SlidingWindow
) -> DataFrame:
    """Count the events per key and non-empty window: ``window_end``, the keys, ``view_count``."""
    return explode_windows(event_count_intervals(events, keys, window), window)
