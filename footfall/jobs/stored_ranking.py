"""An item ranking updated incrementally from new and late-arriving files, without a full rebuild."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics import items
from footfall.functions.time import SlidingWindow, utc_date
from footfall.jobs.ingest import load_valid_item_events
from footfall.operators.ranking import rank_levels
from footfall.operators.skew import lookup
from footfall.operators.sliding import per_slide, slide_sums_to_intervals
from footfall.sinks.upsert import PartitionedTable
from footfall.sources.records import read_item_events
from footfall.storage import materialize, temporary_folder


@dataclass(frozen=True)
class RankingStore:
    """A persisted item ranking and the per-slide view counts used to update it incrementally."""

    spark: SparkSession
    path: str
    window: SlidingWindow = items.DEFAULT_WINDOW
    top: int = items.TOP_N_ITEMS

    @property
    def _counts(self) -> PartitionedTable:
        schema = "item_id bigint, first bigint, last bigint, view_count bigint, view_date date"
        return PartitionedTable(self.spark, f"{self.path}/counts", schema, "view_date")

    @property
    def _ranking(self) -> PartitionedTable:
        schema = (
            "window_end timestamp, rank int, item_id bigint, view_count bigint, change string, "
            "changed_by string, window_date date"
        )
        return PartitionedTable(
            self.spark, f"{self.path}/ranking", schema, "window_date"
        )

    def create(self, events: DataFrame) -> None:
        """Create the counts and ranking tables from historical events, if they do not exist."""
        self._counts.require_settings(**asdict(self.window), top=self.top)
        self._counts.create(self._counted(events).hint("rebalance", "view_date"))
        ranking = self._ranked(self._counts.read()).withColumns(
            {"change": F.lit("inserted"), "changed_by": F.lit(None).cast("string")}
        )
        self._ranking.create(ranking.hint("rebalance", "window_date"))

    def add(self, events: DataFrame, delivery: str) -> None:
        """Merge new view counts and rerank the affected windows. Idempotent per delivery name."""
        self._counts.require_settings(**asdict(self.window), top=self.top)
        with temporary_folder(self.spark) as temp_dir:
            new_counts = materialize(self._counted(events), temp_dir)
            self._counts.apply(delivery, lambda: self._summed(new_counts))
            self._ranking.apply(
                delivery, lambda: self._reranked(new_counts, delivery, temp_dir)
            )

    def read(self, delivery: str) -> DataFrame:
        """Return the ranking, with the ``change`` that the latest ``delivery`` made to each row."""
        change = F.when(F.col("changed_by") == delivery, F.col("change")).otherwise(
            "unchanged"
        )
        return (
            self._ranking.read()
            .withColumn("change", change)
            .drop("changed_by", "window_date")
        )

    def _dated(self, slides: DataFrame) -> DataFrame:
        slide_start = F.timestamp_seconds(F.col("last") * self.window.slide)
        return slides.withColumn("view_date", utc_date(slide_start))

    def _counted(self, events: DataFrame) -> DataFrame:
        views = items.page_views(events)
        return self._dated(
            per_slide(views, ["item_id"], self.window, view_count=F.count("*"))
        )

    def _ranked(self, slides: DataFrame) -> DataFrame:
        intervals = slide_sums_to_intervals(slides, ["item_id"], "view_count")
        ranking = rank_levels(intervals, self.window, "view_count", "item_id", self.top)
        return ranking.withColumn("window_date", utc_date("window_end"))

    def _summed(self, new_counts: DataFrame) -> DataFrame:
        combined = self._counts.partitions_of(new_counts).unionByName(new_counts)
        return combined.groupBy("item_id", "first", "last", "view_date").agg(
            F.sum("view_count").alias("view_count")
        )

    def _rank_touched_windows(self, new_counts: DataFrame, temp_dir: str) -> DataFrame:
        """Rank the windows affected by ``new_counts``, using only the stored slides they cover."""
        affected = new_counts.select(
            F.explode(F.sequence("first", "last")).alias("number")
        ).distinct()
        max_offset = (self.window.size - 1) // self.window.slide
        slide_index = F.explode(
            F.sequence("number", F.col("number") + max_offset)
        ).alias("last")
        slide_keys = materialize(affected.select(slide_index).distinct(), temp_dir)
        existing = self._counts.partitions_of(self._dated(slide_keys))
        slides = lookup(
            existing, slide_keys, ["last"], "left_semi", table_rows=slide_keys.count()
        )
        window_ends = affected.select(
            self.window.end(F.col("number")).alias("window_end")
        )
        return materialize(
            self._ranked(slides).join(window_ends, "window_end", "left_semi"), temp_dir
        )

    def _reranked(
        self, new_counts: DataFrame, delivery: str, temp_dir: str
    ) -> DataFrame:
        """Return the ranking's updated date partitions, preserving their unaffected windows."""
        join_keys = ["window_date", "window_end", "rank"]
        entry = F.struct("item_id", "view_count")
        updates = self._rank_touched_windows(new_counts, temp_dir)
        existing = self._ranking.partitions_of(updates)
        new, old = F.col("new"), F.col("old")
        change = F.when(old.isNull(), "inserted").when(new != old, "updated")
        return (
            existing.select(*join_keys, entry.alias("old"), "change", "changed_by")
            .join(updates.select(*join_keys, entry.alias("new")), join_keys, "full")
            .select(
                *join_keys,
                F.inline(F.array(F.coalesce(new, old))),
                F.coalesce(change, "change").alias("change"),
                F.nvl2(change, F.lit(delivery), F.col("changed_by")).alias(
                    "changed_by"
                ),
            )
        )


def store_hot_items(
    spark: SparkSession,
    source: str,
    store: str,
    size: int = items.DEFAULT_WINDOW.size,
    slide: int = items.DEFAULT_WINDOW.slide,
    top: int = items.TOP_N_ITEMS,
) -> None:
    """Initialize a stored item ranking from typed item events, for later incremental refreshes."""
    ranking_store = RankingStore(spark, store, SlidingWindow(size, slide), top)
    ranking_store.create(read_item_events(spark, source))


def refresh_hot_items(
    spark: SparkSession,
    source: str,
    store: str,
    quarantine: str,
    delivery: str,
    size: int = items.DEFAULT_WINDOW.size,
    slide: int = items.DEFAULT_WINDOW.slide,
    top: int = items.TOP_N_ITEMS,
) -> DataFrame:
    """Update a stored item ranking with a delivery of new or late-arriving item event files.

    Reapplying a delivery with the same name leaves the ranking unchanged.
    """
    ranking_store = RankingStore(spark, store, SlidingWindow(size, slide), top)
    ranking_store.add(load_valid_item_events(spark, source, quarantine), delivery)
    return ranking_store.read(delivery)
