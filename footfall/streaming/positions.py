"""Deduplicate topic records by partition and offset alone, with no state expiry.

The state stores gaps: ranges of unseen offsets, including the unbounded ranges below and above all
seen offsets. A record is new if it falls into a gap, which it then splits. A partition with
contiguous offsets therefore needs two rows regardless of size, and records may arrive in any order.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.skew import input_size_hint
from footfall.operators.timeline import Timeline, nearest_non_null
from footfall.sinks.accumulating import AccumulatingTable
from footfall.storage import cached, scratch_tables

# Gap bounds are exclusive offsets, and ``closed_ts`` is the append time of the upper one.
_GAP_COLUMNS = ("lower", "upper", "closed_ts")
_GAP_CHANGES_SCHEMA = (
    "partition_no int, lower bigint, upper bigint, closed_ts timestamp, change bigint"
)
_UNBOUNDED_OFFSET = 2**63 - 1


def _open_gaps(changes: DataFrame) -> DataFrame:
    net_changes = changes.groupBy("partition_no", *_GAP_COLUMNS).agg(
        F.sum("change").alias("change")
    )
    return net_changes.where("change != 0")


def gap_size() -> Column:
    """Return the number of offsets in a gap, or null if it is unbounded."""
    return F.col("upper") - F.col("lower") - 1


def gap_changes(records: DataFrame) -> DataFrame:
    """Return the gaps that classified records add (``change`` = 1) and remove (``change`` = -1)."""

    def build_change(sign: int, *gap_values: Column) -> Column:
        fields = (
            value.alias(name)
            for value, name in zip(gap_values, _GAP_COLUMNS, strict=True)
        )
        return F.struct(*fields, F.lit(sign).cast("bigint").alias("change"))

    offset, (lower, upper, closed_ts) = F.col("record_offset"), map(
        F.col("_gap").getField, _GAP_COLUMNS
    )
    changes = F.array(
        build_change(1, F.greatest(lower, "_previous"), offset, F.col("append_ts")),
        F.when(F.col("_is_last"), build_change(1, offset, upper, closed_ts)),
        F.when(
            F.col("_is_last") & F.isnotnull("_gap"),
            build_change(-1, lower, upper, closed_ts),
        ),
    )
    exploded = records.where("is_new").select("partition_no", F.inline(changes))
    return exploded.where(F.isnotnull("change") & ~gap_size().eqNullSafe(0))


def _match_records_to_gaps(records: DataFrame, gaps: DataFrame) -> DataFrame:
    """Match each record to the next gap in its partition, ordering gaps by their upper bound."""
    gap_bounds = gaps.select("partition_no", F.struct(*_GAP_COLUMNS).alias("_gap"))
    offset = F.col("record_offset")
    is_record = F.isnotnull("record_offset")
    sort_keys = [
        F.coalesce(offset, "_end", F.lit(_UNBOUNDED_OFFSET)),
        is_record.cast("int"),
    ]
    combined = records.unionByName(
        gap_bounds.withColumn("_end", F.col("_gap.upper")), True
    )
    timeline = (
        Timeline.of(combined, ["partition_no"], sort_keys)
        .after(
            _next_gap=nearest_non_null(F.col("_gap")),
            _before_record=nearest_non_null(is_record),
        )
        .before(_previous=nearest_non_null(offset))
    )
    return timeline.rows.where(is_record).select(
        *records.columns,
        F.coalesce(offset > F.col("_next_gap.lower"), F.lit(True)).alias("is_new"),
        F.col("_next_gap").alias("_gap"),
        "_previous",
        (~F.col("_before_record").eqNullSafe(True)).alias("_is_last"),
    )


class OffsetTracker:
    """Tracks a job's processed offsets in its checkpoint. Must be called for every batch."""

    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        self._gaps = AccumulatingTable(
            spark, f"{checkpoint}/gaps", _GAP_CHANGES_SCHEMA, _open_gaps
        )

    def skip(self, batch_id: int) -> None:
        """Record an empty batch."""
        self._gaps.add(None, batch_id)

    @contextmanager
    def judging(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield a batch's distinct records and save their offsets when the ``with`` block succeeds.

        ``copies`` counts each record's deliveries in the batch, and ``is_new`` is true if no earlier
        batch contained it. Only gaps that extend above the batch's minimum offsets are read. A
        replayed batch is classified the same way as on its first attempt.
        """
        spark = batch_df.sparkSession
        deduplicated = batch_df.groupBy(*batch_df.columns).agg(
            F.count("*").alias("copies")
        )
        with cached(deduplicated), scratch_tables(spark):
            stats_df = deduplicated.groupBy("partition_no").agg(
                F.min("record_offset"), F.count("*")
            )
            partition_stats = stats_df.collect()
            gap_predicates = (
                f"partition_no = {partition_no} AND upper > {min_offset}"
                for partition_no, min_offset, _ in partition_stats
            )
            changes = self._gaps.unmerged(batch_id).where(
                " OR ".join(["upper IS NULL", *gap_predicates])
            )
            with input_size_hint(
                spark, max((count for *_, count in partition_stats), default=0)
            ):
                classified = _match_records_to_gaps(deduplicated, _open_gaps(changes))
            with cached(classified):
                yield classified
                self._gaps.add(gap_changes(classified), batch_id)
