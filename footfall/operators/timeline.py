"""Skew-aware running aggregates over the preceding or following rows of each key.

A window partitioned by key sends all rows of a key to one task. That is fine for most keys, so
they use a plain window. Rows with hot keys are materialized separately and range-partitioned into
slices of similar size. The window runs within each slice, and one summary row per slice supplies
the aggregate of the preceding slices. Slice boundaries use the full sort order, so even a burst of
rows within one second is split.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.events import all_not_null
from footfall.functions.search import count_boundaries_below
from footfall.operators.skew import HotKeys, find_hot_keys, repartition_for_sort
from footfall.storage import materialize

_SLICE = "_slice"
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding or following rows that can be merged across slices.

    ``fold`` aggregates values in window order. ``summarize`` does the same for an unordered group,
    given each row's sort key. ``merge`` combines two partial aggregates, passed in scan order.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def nearest_non_null(value: Column) -> RunningAggregate:
    """Build an aggregate for the nearest non-null ``value``, or null if there is none."""
    return RunningAggregate(
        value,
        fold=lambda values: F.last(values, ignorenulls=True),
        summarize=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        merge=lambda acc, x: F.coalesce(x, acc),
    )


def total(value: Column) -> RunningAggregate:
    """Build an aggregate for the running sum of ``value``, or 0 if there are no rows."""
    return RunningAggregate(
        value,
        fold=F.sum,
        summarize=lambda values, sort_key: F.sum(values),
        merge=lambda acc, x: F.coalesce(acc, F.lit(0)) + F.coalesce(x, F.lit(0)),
    )


def running_max(value: Column) -> RunningAggregate:
    """Build an aggregate for the running maximum of ``value``, or null if there is none."""
    return RunningAggregate(
        value,
        fold=F.max,
        summarize=lambda values, sort_key: F.max(values),
        merge=F.greatest,
    )


def running_min(value: Column) -> RunningAggregate:
    """Build an aggregate for the running minimum of ``value``, or null if there is none."""
    return RunningAggregate(
        value,
        fold=F.min,
        summarize=lambda values, sort_key: F.min(values),
        merge=F.least,
    )


def _slice_hot_keys(
    hot_df: DataFrame, hot_keys: HotKeys, order: Sequence[Column]
) -> DataFrame:
    """Materialize the rows of hot keys and assign slice IDs using sampled range boundaries."""
    materialized_df = materialize(hot_df)
    sort_key = (hot_keys.fingerprint, *order)
    fraction = min(1.0, _SAMPLES_PER_SLICE / hot_keys.sorted_slice_rows)
    sample = materialized_df.select(*sort_key).sample(fraction, seed=2).collect()
    boundaries = sorted(sample)[:: max(1, round(fraction * hot_keys.sorted_slice_rows))]
    return materialized_df.withColumn(
        _SLICE, count_boundaries_below(sort_key, boundaries)
    )


def _preceding_rows_window(keys: Sequence[str], *order: Column) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Build it with :meth:`of` and read the result from ``rows``.

    >>> Timeline.of(logins, ["user_id"]).before(previous_ts=nearest_non_null(F.col("ts"))).rows
    """

    _keys: Sequence[str]
    _order: Sequence[Column]
    _cold: DataFrame | None
    _hot: DataFrame | None = None
    _hot_rows: float = 0
    _hot_is_stored: bool = True

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None
    ) -> Self:
        """Order ``df`` per key by non-null integer columns, by default by ``ts`` and ``seq``.

        Rows with a null key are dropped. With no keys, all rows form one timeline. This samples
        the input, so materialize it first if it is expensive to compute.
        """
        keyed_df = df.where(all_not_null(*keys))
        order = order or (F.unix_micros("ts"), F.col("seq"))
        hot_keys = find_hot_keys(keyed_df, keys)
        if not hot_keys:
            return cls(keys, order, keyed_df)
        cold_df = keyed_df.where(~hot_keys.is_hot()) if keys else None
        return cls(
            keys,
            order,
            cold_df,
            _slice_hot_keys(keyed_df.where(hot_keys.is_hot()), hot_keys, order),
            hot_keys.row_count,
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows with the columns added so far."""
        dfs = (df.drop(_SLICE) for df in (self._cold, self._hot) if df is not None)
        return reduce(DataFrame.unionByName, dfs)

    def before(self, **aggregates: RunningAggregate) -> Self:
        """Add columns that aggregate the key's rows strictly before each row."""
        return self._scan(aggregates, backwards=False)

    def after(self, **aggregates: RunningAggregate) -> Self:
        """Add columns that aggregate the key's rows strictly after each row."""
        return self._scan(aggregates, backwards=True)

    def _scan(
        self, aggregates: Mapping[str, RunningAggregate], backwards: bool
    ) -> Self:
        # Bitwise NOT reverses the order of integers and, unlike negation, cannot overflow.
        *order, slice_order = (
            F.bitwise_not(column) if backwards else column
            for column in (*self._order, F.col(_SLICE))
        )

        def build_window_columns(
            keys: Sequence[str], get_prefix: Callable[[str], Column]
        ) -> dict[str, Column]:
            window = _preceding_rows_window(keys, *order)
            return {
                name: agg.merge(get_prefix(name), agg.fold(agg.value).over(window))
                for name, agg in aggregates.items()
            }

        cold_df, hot_df = self._cold, self._hot
        if cold_df is not None:
            cold_df = cold_df.withColumns(
                build_window_columns(self._keys, lambda name: F.lit(None))
            )
        if hot_df is not None:
            # The rows are read twice, so materialize them to avoid recomputing earlier steps.
            hot_df = hot_df if self._hot_is_stored else materialize(hot_df)
            slice_keys = [*self._keys, _SLICE]
            # Safe to broadcast: one row per slice, and the number of slices is bounded.
            prefix_df = F.broadcast(
                self._carries(hot_df, aggregates, F.struct(*order), slice_order)
            )
            hot_df = repartition_for_sort(hot_df, slice_keys, self._hot_rows)
            hot_df = hot_df.join(prefix_df, slice_keys, "left").select(
                *hot_df.columns, "_carried"
            )
            hot_df = hot_df.withColumns(
                build_window_columns(slice_keys, F.col("_carried").getField)
            ).drop("_carried")
        return replace(self, _cold=cold_df, _hot=hot_df, _hot_is_stored=False)

    def _carries(
        self,
        hot_df: DataFrame,
        aggregates: Mapping[str, RunningAggregate],
        sort_key: Column,
        slice_order: Column,
    ) -> DataFrame:
        """For each slice of a hot key, aggregate all preceding slices in scan order."""
        summary_df = hot_df.groupBy(*self._keys, _SLICE).agg(
            *(
                agg.summarize(agg.value, sort_key).alias(name)
                for name, agg in aggregates.items()
            )
        )
        window = _preceding_rows_window(self._keys, slice_order)
        prefix_cols = (
            agg.fold(F.col(name)).over(window).alias(name)
            for name, agg in aggregates.items()
        )
        return summary_df.select(
            *self._keys, _SLICE, F.struct(*prefix_cols).alias("_carried")
        )


def with_global_rank(
    df: DataFrame, order: Sequence[Column], rank_col: str
) -> DataFrame:
    """Add a 1-based row number by the integer columns ``order``, without a single-task sort."""
    indexed_df = Timeline.of(df, [], order).before(**{rank_col: total(F.lit(1))}).rows
    return indexed_df.withColumn(rank_col, F.col(rank_col) + 1)
