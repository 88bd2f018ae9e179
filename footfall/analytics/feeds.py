"""Data quality checks for feeds: out-of-order events and cross-feed reconciliation."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import HOUR, MINUTE, period_start, seconds_between
from footfall.operators.lateness import with_max_event_time
from footfall.sources.lines import ITEM_COLUMNS
from footfall.storage import keeps_only_result, materialize


def union_feeds(feeds: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the given ``columns`` of all feeds, tagging each row with its ``feed`` name."""
    tagged_dfs = (
        df.select(F.lit(name).alias("feed"), *columns) for name, df in feeds.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


@keeps_only_result
def disorder_profile(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per feed and lateness bucket, to help tune each feed's allowed lateness."""
    lateness = F.greatest(seconds_between("ts", "newest_ts"), F.lit(0))
    lateness_bucket = (
        F.when(lateness == 0, "in_order")
        .when(lateness <= 10, "to_10s")
        .when(lateness <= MINUTE, "to_1m")
        .when(lateness <= HOUR, "to_1h")
        .otherwise("over_1h")
    )
    return (
        with_max_event_time(materialize(union_feeds(feeds, "seq", "ts")), ["feed"])
        .groupBy("feed", lateness_bucket.alias("band"))
        .agg(
            F.count("*").alias("row_count"),
            F.max(lateness).alias("max_lateness_seconds"),
        )
    )


def _count_event_occurrences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count each distinct item event per side, pre-aggregating duplicates before a single shuffle."""
    return (
        union_feeds({"left": left, "right": right}, *ITEM_COLUMNS)
        .groupBy(*ITEM_COLUMNS)
        .agg(
            *(
                F.count_if(F.col("feed") == side).alias(side)
                for side in ("left", "right")
            )
        )
    )


def find_missing_events(events: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the distinct item events that are missing from ``archive``."""
    return (
        _count_event_occurrences(events, archive)
        .where(F.col("right") == 0)
        .select(*ITEM_COLUMNS)
    )


def reconcile_feeds(file_events: DataFrame, topic_events: DataFrame) -> DataFrame:
    """Count the topic's ``missing`` and ``surplus`` events per hour, relative to the file feed."""
    return (
        _count_event_occurrences(file_events, topic_events)
        .groupBy(period_start("ts", HOUR).alias("hour_start"))
        .agg(
            F.sum("left").alias("file_events"),
            F.sum("right").alias("topic_events"),
            F.sum(F.least("left", "right")).alias("matched"),
        )
        .withColumn("missing", F.col("file_events") - F.col("matched"))
        .withColumn("surplus", F.col("topic_events") - F.col("matched"))
    )
