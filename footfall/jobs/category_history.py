"""Item category history (SCD Type 2), updated incrementally from possibly out-of-order events."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics.items import category_versions
from footfall.functions.events import all_not_null
from footfall.operators.skew import input_size_hint, lookup
from footfall.session import session_settings
from footfall.sinks.accumulating import AccumulatingTable
from footfall.sinks.tables import claim_output_folder
from footfall.sources.records import read_item_events
from footfall.storage import materialize_with_metrics, scratch_tables

_OBSERVATIONS_SCHEMA = "item_id bigint, category_id int, ts timestamp, seq bigint"
_VERSIONS_SCHEMA = (
    "item_id bigint, version int, category_id int, valid_from timestamp, valid_to timestamp, "
    "event_count bigint, increment int"
)

# Spark's default Parquet timestamp type has no statistics, so predicate pushdown could not skip
# old observations.
_TIMESTAMP_PUSHDOWN_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def _get_latest_versions(versions: DataFrame, *keys: str) -> DataFrame:
    latest_values = (
        F.max_by(name, "increment").alias(name) for name in versions.drop(*keys).columns
    )
    return versions.groupBy(*keys).agg(*latest_values)


def _latest(versions: DataFrame) -> DataFrame:
    """Return the latest row for each item and version.

    New events never reduce the number of versions, so there are no deletes to handle.
    """
    return _get_latest_versions(versions, "item_id", "version")


def _extend_current_versions(versions: DataFrame, observations: DataFrame) -> DataFrame:
    """Extend each item's current version with new ``observations``, or create its first version.

    ``fits`` is true if the result is valid: all observations match the version's category, and
    none can fall within an earlier version. Otherwise, the item's observations must be reprocessed
    from ``redo_from``: the first new timestamp, or the epoch if an earlier version may be affected.
    """
    current_versions = _get_latest_versions(
        versions.where(F.isnull("valid_to")), "item_id"
    )
    observation_stats = observations.groupBy("item_id").agg(
        F.min("category_id").alias("lowest"),
        F.max("category_id").alias("highest"),
        F.min("ts").alias("since"),
        F.count("*").alias("added"),
    )
    history_unaffected = "(version IS NULL OR version = 1 OR since > valid_from)"
    category_expr = "coalesce(category_id, lowest)"
    return observation_stats.join(current_versions, "item_id", "left").selectExpr(
        "item_id",
        "coalesce(version, 1) AS version",
        f"{category_expr} AS category_id",
        "least(valid_from, since) AS valid_from",
        "valid_to",
        "coalesce(event_count, 0) + added AS event_count",
        f"lowest = highest AND lowest = {category_expr} AND {history_unaffected} AS fits",
        f"if({history_unaffected}, since, timestamp_seconds(0)) AS redo_from",
    )


def _get_observations_to_reprocess(
    observations: DataFrame, changed_items: DataFrame, changed_count: int
) -> DataFrame:
    """Return each changed item's observations at or after ``redo_from``.

    If the item's current version started earlier, it is included as a seed row.
    """
    bounds = changed_items.select("item_id", "redo_from")
    item_observations = lookup(
        observations, bounds, ["item_id"], table_rows=changed_count
    )
    seed_rows = changed_items.where("valid_from < redo_from").selectExpr(
        "item_id",
        "category_id",
        "valid_from AS ts",
        "0L AS seq",
        "version AS resumed_version",
        "event_count AS events_from_here",
    )
    recent = item_observations.where("ts >= redo_from").drop("redo_from")
    return recent.unionByName(seed_rows, allowMissingColumns=True)


@dataclass(frozen=True)
class CategoryHistory:
    """Item category versions and their source events, kept as a late event may split a version."""

    spark: SparkSession
    path: str

    @property
    def _versions(self) -> AccumulatingTable:
        return AccumulatingTable(
            self.spark, f"{self.path}/versions", _VERSIONS_SCHEMA, _latest
        )

    def apply(self, events: DataFrame, increment: int) -> None:
        """Idempotently update the items affected by an increment. Increments are numbered from 0.

        Earlier events are reread only as far back as the new events could affect a version.
        """
        claim_output_folder(self.spark, self.path)
        if increment and not self._versions.has(increment - 1):
            raise ValueError(
                f"increment {increment - 1} must be applied before {increment}"
            )
        observations = AccumulatingTable(
            self.spark,
            f"{self.path}/sightings",
            _OBSERVATIONS_SCHEMA,
            lambda df: df.hint("rebalance"),
        )
        valid_events = events.where(all_not_null("item_id", "category_id"))
        with session_settings(self.spark, _TIMESTAMP_PUSHDOWN_CONF):
            observations.add(
                valid_events.select("item_id", "category_id", "ts", "seq"), increment
            )
        with scratch_tables(self.spark):
            existing_versions = self._versions.unmerged(increment)
            candidates, change_metrics = materialize_with_metrics(
                _extend_current_versions(
                    existing_versions, observations.batch(increment)
                ),
                count=F.expr("count_if(NOT fits)"),
                since=F.expr("unix_seconds(min(if(fits, NULL, redo_from)))"),
            )
            updates = candidates.where("fits").drop("fits", "redo_from")
            if change_metrics["count"]:
                reprocess_from = F.timestamp_seconds(F.lit(change_metrics["since"]))
                recent = observations.unmerged(increment + 1).where(
                    F.col("ts") >= reprocess_from
                )
                to_reprocess = _get_observations_to_reprocess(
                    recent, candidates.where("NOT fits"), change_metrics["count"]
                )
                to_reprocess, reprocess_metrics = materialize_with_metrics(
                    to_reprocess, count=F.count("*")
                )
                with input_size_hint(self.spark, reprocess_metrics["count"]):
                    updates = updates.unionByName(category_versions(to_reprocess))
            self._versions.add(
                updates.withColumn("increment", F.lit(increment)), increment
            )

    def read(self) -> DataFrame:
        """Return one row per item and version."""
        return self._versions.read().drop("increment")


def update_category_history(
    spark: SparkSession, source: str, output: str, number: int
) -> DataFrame:
    """Apply a numbered increment of item events to the item category history.

    Reapplying an increment number is a no-op.
    """
    history = CategoryHistory(spark, output)
    history.apply(read_item_events(spark, source), number)
    return history.read()
