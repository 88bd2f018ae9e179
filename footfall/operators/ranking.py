"""Top-N ranking of keys per group or sliding window."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import all_not_null
from footfall.functions.time import SlidingWindow, period_index
from footfall.operators.skew import lookup
from footfall.operators.sliding import (
    event_count_intervals,
    split_intervals,
    per_slide,
    explode_windows,
    slide_sums_to_intervals,
)
from footfall.storage import materialize, temporary_folder

# With at least this many windows per event, pruning keys is cheaper than counting them all.
_PRUNE_FROM_OVERLAP = 48
_WINDOWS_PER_PIECE = 16


def top_n(
    df: DataFrame, group_cols: Sequence[str], by: str, key: str, n: int
) -> DataFrame:
    """Keep each group's ``n`` rows with the highest ``by``, breaking ties by ascending ``key``.

    Returns the group columns, a 1-based ``rank`` and the remaining columns. Spark also applies the
    limit before the shuffle, so each upstream task sends at most ``n`` rows per group.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(F.desc(by), key))
    other_cols = (name for name in df.columns if name not in group_cols)
    return df.select(*group_cols, rank.alias("rank"), *other_cols).where(
        F.col("rank") <= n
    )


def rank_windows(counts: DataFrame, key: str, n: int) -> DataFrame:
    """Rank the keys of each ``window_end`` by ``view_count`` and keep the top ``n``."""
    return top_n(counts, ["window_end"], "view_count", key, n)


def rank_levels(
    intervals: DataFrame,
    window: SlidingWindow,
    by: str,
    key: str,
    n: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` per window, optionally grouped by ``within``, from window intervals.

    Intervals with the same bounds have the same relative order in every window they cover. Only
    their top ``n`` are exploded, which avoids expanding the long tail of rare keys.
    """
    top_intervals = top_n(intervals, [*within, "first", "last"], by, key, n).drop(
        "rank"
    )
    return top_n(
        explode_windows(top_intervals, window), ["window_end", *within], by, key, n
    )


def top_n_per_window(
    events: DataFrame, key: str, window: SlidingWindow, n: int
) -> DataFrame:
    """Find the ``n`` most frequent keys in each window.

    Returns ``window_end``, ``rank``, the key and ``view_count``.
    """
    if window.size < _PRUNE_FROM_OVERLAP * window.slide:
        intervals = event_count_intervals(events, [key], window)
    else:
        slides = _count_candidates_per_slide(
            events.where(all_not_null(key)), key, window, n
        )
        # Long intervals rarely have identical bounds, so split them into short segments that do.
        segments = split_intervals(
            slide_sums_to_intervals(slides, [key], "view_count"), _WINDOWS_PER_PIECE
        )
        intervals = segments.drop("stretch")
    return rank_levels(intervals, window, "view_count", key, n)


def _count_candidates_per_slide(
    events: DataFrame, key: str, window: SlidingWindow, n: int
) -> DataFrame:
    """Count events per key and slide, only for windows in which the key could reach the top ``n``.

    Time is split into blocks of half a window, and a ``run`` is the set of windows starting in one
    block. They all contain the entire next block, so its n-th highest count is a lower bound
    (``bar``) for the top ``n``. To reach it, a key needs a count of at least ``bar / k`` in one of
    the k blocks that the run overlaps. Other keys are pruned before the per-slide aggregation, so
    they use no memory there.
    """
    slides_per_block = window.size // window.slide // 2
    blocks_per_run = 1 + math.ceil(
        (window.size - window.slide) / (slides_per_block * window.slide)
    )
    block = period_index("ts", slides_per_block * window.slide).alias("block")
    key_hash = F.xxhash64(key).alias("fingerprint")

    def explode_overlapping_runs(block_index: Column) -> Column:
        return F.explode(
            F.sequence(block_index - blocks_per_run + 1, block_index)
        ).alias("run")

    with temporary_folder(events.sparkSession) as folder:
        block_counts = materialize(events.groupBy(block, key).count(), folder)
        nth_counts = top_n(block_counts, ["block"], "count", key, n).where(
            F.col("rank") == n
        )
        # A threshold met by a single event prunes nothing, so its run needs no candidate list.
        selective_counts = nth_counts.where(F.col("count") > blocks_per_run)
        thresholds = materialize(
            selective_counts.selectExpr("block - 1 AS run", "count AS bar")
        )
        threshold_count = thresholds.count()
        run_blocks = block_counts.select("*", explode_overlapping_runs(F.col("block")))
        candidates = materialize(
            lookup(run_blocks, thresholds, ["run"], table_rows=threshold_count)
            .where(F.col("count") * blocks_per_run >= F.col("bar"))
            .select("run", key_hash, F.lit(True).alias("contends"))
            .distinct()
        )

    # Join on the key hash to keep the table narrow. A collision only adds an extra candidate.
    tagged = events.select(key, "ts", key_hash, explode_overlapping_runs(block))
    tagged = lookup(tagged, thresholds, ["run"], "left", threshold_count)
    tagged = lookup(
        tagged, candidates, ["run", "fingerprint"], "left", candidates.count()
    )
    candidate_events = tagged.where("bar IS NULL OR contends")
    slides = per_slide(candidate_events, [key, "run"], window, view_count=F.count("*"))
    return split_intervals(slides, slides_per_block).where("stretch = run")
