"""Exact percentiles of low-cardinality integer values, such as durations in seconds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DURATION_PERCENTILES = {"p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}


def compute_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    counts: Mapping[str, Column],
) -> DataFrame:
    """Return nearest-rank percentiles of each group's non-null values, without interpolation.

    ``percentiles`` maps output columns to percentages. ``counts`` maps additional output columns to
    predicates on the value, counting the matching rows. Only a histogram of the values is shuffled
    and sorted, so the cost per group depends on the number of distinct values, not the row count.
    """
    histogram = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_rows"))
    non_null_count = F.sum(F.when(F.col(value_col).isNotNull(), F.col("_rows")))
    window_spec = Window.partitionBy(*group_cols)
    cumulative_counts = histogram.withColumns(
        {
            "_reached": non_null_count.over(window_spec.orderBy(value_col)),
            "_all": non_null_count.over(window_spec),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("_reached") * 100 >= F.col("_all") * percent, F.col(value_col))
        )

    return cumulative_counts.groupBy(*group_cols).agg(
        *(
            F.sum(F.when(condition, F.col("_rows")).otherwise(0)).alias(name)
            for name, condition in counts.items()
        ),
        *(percentile(percent).alias(name) for name, percent in percentiles.items()),
    )
