"""Frequent path mining: short sequential patterns of distinct values in event sequences."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import all_not_null
from footfall.operators.skew import lookup
from footfall.operators.timeline import Timeline, total
from footfall.storage import materialize, temporary_folder

# The longest path that _prune_redundant_steps is guaranteed to preserve.
MAX_PATH_LENGTH = 4
# The maximum size of a prefix's projected database that is mined in a single task.
_STEPS_PER_TASK = 500_000


def find_frequent_paths(
    events: DataFrame,
    keys: Sequence[str],
    value_col: str,
    min_count: int,
    min_support: float,
    long_trail: int = 2000,
) -> DataFrame:
    """Find frequent paths of 2 to 4 distinct values in event sequences, allowing gaps.

    A sequence consists of the ordered events that share the fixed-width ``keys`` columns. Returns
    ``path`` as an array and its ``support``, the exact number of sequences containing it. Sequences
    with more than ``long_trail`` events are first pruned of redundant steps. Their pruned size
    depends on the number of distinct values rather than on their original length.
    """
    steps = events.where(all_not_null(*keys, value_col)).select(
        *keys, value_col, "ts", "seq"
    )
    with temporary_folder(events.sparkSession) as folder:
        lengths = materialize(steps.groupBy(*keys).count(), folder)
        is_long = F.col("count") > long_trail
        sequence_count, long_count = lengths.agg(
            F.count("*"), F.count_if(is_long)
        ).first()
        required_count = max(
            min_count, math.ceil(Fraction(str(min_support)) * sequence_count), 1
        )
        if required_count > sequence_count:
            return (
                steps.limit(0).select(F.array(value_col), "seq").toDF("path", "support")
            )
        if long_count:
            long_sequences = lengths.where(is_long).select(*keys)
            long_steps = lookup(
                steps, long_sequences, keys, "left_semi", table_rows=long_count
            )
            short_steps = lookup(
                steps, long_sequences, keys, "left_anti", table_rows=long_count
            )
            steps = short_steps.unionByName(
                _prune_redundant_steps(long_steps, keys, value_col, folder)
            )

        sorted_steps = F.sort_array(F.collect_list(F.struct("ts", "seq", value_col)))
        sequences = steps.groupBy(*keys).agg(
            F.transform(sorted_steps, lambda step: F.array(step[value_col])).alias(
                "sequence"
            )
        )
        prefix_span = PrefixSpan(
            minSupport=(required_count - 0.5) / sequence_count,
            maxPatternLength=MAX_PATH_LENGTH,
            maxLocalProjDBSize=_STEPS_PER_TASK,
        )
        patterns = prefix_span.findFrequentSequentialPatterns(
            materialize(sequences, folder)
        ).select(F.flatten("sequence").alias("path"), F.col("freq").alias("support"))
        path_length = F.size("path")
        return materialize(
            patterns.where(
                (path_length >= 2) & (F.size(F.array_distinct("path")) == path_length)
            )
        )


def _prune_redundant_steps(
    steps: DataFrame, keys: Sequence[str], value_col: str, folder: str
) -> DataFrame:
    """Prune sequences without changing which paths they contain.

    If a sequence contains a > b > c > d, the path can be matched at the first a, the next b after
    it, the last d and the last c before it. It is therefore enough to split the sequence at each
    value's first and last occurrence, and keep each value's first and last occurrence per segment.
    """
    position = F.struct("ts", "seq")
    first_and_last = F.array(F.min(position), F.max(position)).alias("ends")
    boundaries = steps.groupBy(*keys, value_col).agg(first_and_last)
    flagged_steps = lookup(steps, boundaries, [*keys, value_col]).select(
        *steps.columns, F.array_contains("ends", position).cast("int").alias("is_cut")
    )
    return (
        Timeline.of(materialize(flagged_steps, folder), keys)
        .before(piece=total(F.col("is_cut")))
        .rows.groupBy(*keys, "piece", value_col)
        .agg(first_and_last)
        .select(*keys, value_col, F.inline(F.array_distinct("ends")))
    )
