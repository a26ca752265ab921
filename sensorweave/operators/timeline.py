"""Skew-resistant window operations over time series.

``Window.partitionBy(key).orderBy(time)`` sorts a whole series in one task, which fails when one
sensor accounts for a third of a table. A :class:`Timeline` partitions each series into time slices: a day,
or part of a day where the series is dense. Windows run within slices, and a second, small window over one
or two rows per slice propagates state across slice boundaries. Results are exact.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorweave.functions.times import DAY, SECOND, to_seconds
from sensorweave.operators.skew import SALT_BUCKETS, repartition_by_size, find_hot_keys

TIME = "timestamp"
_SLICE = "_slice"
# Dense days are split into slices of about rows_per_group rows. A slice above this multiple of that size is hot.
_HOT_THRESHOLD_GROUPS = 4


@dataclass(frozen=True)
class MergeableAggregate:
    """A single-column aggregate whose partial results for two time ranges can be merged."""

    column: str
    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]

    @classmethod
    def total(cls, column: str) -> MergeableAggregate:
        """Build a sum aggregate that returns 0 when there are no values."""
        return cls(
            column, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
        )

    @classmethod
    def highest(cls, column: str) -> MergeableAggregate:
        """Build a max aggregate that ignores nulls. For structs with a leading timestamp, it picks the latest."""
        return cls(column, F.max, F.greatest)

    @classmethod
    def lowest(cls, column: str) -> MergeableAggregate:
        """Build a min aggregate that ignores nulls. For structs with a leading timestamp, it picks the earliest."""
        return cls(column, F.min, F.least)


class Timeline:
    """Time series aggregated to one row (an instant) per key and ``timestamp``.

    ``aggregates`` combine rows with the same key and timestamp. Rows with a null key or timestamp
    are dropped. Dense days are detected by scanning the keys and timestamps of ``df``, or of ``skewed_like``,
    a cheaper table with the same dense days. If there are any, a second scan finds their
    hot slices.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        *aggregates: Column,
        skewed_like: DataFrame | None = None,
    ):
        self._keys = list(keys)
        valid_df = df.where(
            " AND ".join(f"`{name}` IS NOT NULL" for name in (*keys, TIME))
        )
        day = F.col(TIME).cast("date")
        skew_source = df if skewed_like is None else skewed_like
        dense_days = find_hot_keys(skew_source.withColumn("_day", day), [*keys, "_day"])
        day_start = F.expr(f"unix_date(_day) * {DAY // SECOND}L")
        second_of_day = to_seconds(TIME) % (DAY // SECOND)
        slice_width = F.expr(f"ceil({DAY // SECOND} / {SALT_BUCKETS})")

        def assign_slices(table: DataFrame, how: str) -> DataFrame:
            joined = table.withColumn("_day", day).join(
                dense_days, [*keys, "_day"], how
            )
            return joined.withColumn(
                _SLICE,
                day_start
                + F.when(F.isnull(SALT_BUCKETS), 0).otherwise(
                    second_of_day - second_of_day % slice_width
                ),
            )

        # Regular slices use one shuffle for both aggregation and windowing. In a hot slice, a single
        # timestamp may have any number of rows, so aggregate before repartitioning by slice.
        slice_key = [*keys, _SLICE]
        hot_slices = find_hot_keys(
            assign_slices(skew_source, "inner"),
            slice_key,
            weight=f"1D / {_HOT_THRESHOLD_GROUPS}",
        )
        regular_df, hot_df = (
            assign_slices(valid_df, "left").join(hot_slices, slice_key, how)
            for how in ("left_anti", "left_semi")
        )
        regular_df = (
            repartition_by_size(regular_df, slice_key, sized_like=skew_source)
            .groupBy(*slice_key, TIME)
            .agg(*aggregates)
        )
        hot_df = repartition_by_size(
            hot_df.groupBy(*slice_key, TIME).agg(*aggregates),
            slice_key,
            sized_like=skew_source,
        )
        self._instants = regular_df.union(hot_df)
        self._columns = [name for name in self._instants.columns if name != _SLICE]

    def where(self, condition: Column) -> Timeline:
        """Return a timeline filtered by ``condition``."""
        return self._over(self._instants.where(condition))

    def with_previous(self, *columns: str) -> DataFrame:
        """Add a ``previous`` struct holding ``columns`` from the preceding row in the series."""
        return self._with_neighbour("previous", F.lag, columns)

    def with_next(self, *columns: str) -> DataFrame:
        """Add a ``next`` struct holding ``columns`` from the following row in the series."""
        return self._with_neighbour("next", F.lead, columns)

    def with_nearest(self, condition: Column) -> DataFrame:
        """Add ``before`` and ``after`` structs holding the nearest earlier and later rows that match ``condition``."""
        # Packing all non-key columns gives both aggregation passes the same input, so it is computed only once.
        matching_row = F.when(condition, F.struct(*self._columns[len(self._keys) :]))
        timeline = self._over(self._instants.withColumn("_whole", matching_row))
        return timeline.with_folds(
            before={"before": MergeableAggregate.highest("_whole")},
            after={"after": MergeableAggregate.lowest("_whole")},
        )

    def with_folds(
        self,
        *,
        before: Mapping[str, MergeableAggregate] | None = None,
        after: Mapping[str, MergeableAggregate] | None = None,
    ) -> DataFrame:
        """Add named cumulative aggregates over strictly earlier (``before``) and strictly later (``after``) rows."""
        slice_aggs = []
        carry_aggs = []
        local_aggs = {}
        merged_aggs = []
        for aggregates, direction in ((before, F.asc), (after, F.desc)):
            across_slices = _preceding_rows(
                Window.partitionBy(*self._keys).orderBy(direction(_SLICE))
            )
            within_slice = _preceding_rows(
                Window.partitionBy(*self._keys, _SLICE).orderBy(direction(TIME))
            )
            for name, agg in (aggregates or {}).items():
                carry_column = f"_carry_{name}"
                slice_aggs.append(agg.aggregate(agg.column).alias(carry_column))
                carry_aggs.append(
                    agg.aggregate(carry_column).over(across_slices).alias(carry_column)
                )
                local_aggs[name] = agg.aggregate(agg.column).over(within_slice)
                merged_aggs.append(
                    agg.merge(F.col(carry_column), F.col(name)).alias(name)
                )
        slice_key = [*self._keys, _SLICE]
        carry_df = (
            self._instants.groupBy(*slice_key)
            .agg(*slice_aggs)
            .select(*slice_key, *carry_aggs)
        )
        # The join reuses the windows' shuffle and sort. As a left join, it can only broadcast carry_df.
        return (
            self._instants.withColumns(local_aggs)
            .join(carry_df, slice_key, "left")
            .select(*self._columns, *merged_aggs)
        )

    def runs(
        self,
        state: Column,
        value_column: str,
        *,
        keep: Column,
        max_step: timedelta | None = None,
    ) -> DataFrame:
        """Find maximal runs of consecutive rows with equal ``state``, at most ``max_step`` apart (gaps and islands).

        Returns the keys, ``state``, ``start_time``, ``end_time``, ``instants`` (row count), ``lowest`` (minimum
        of ``value_column``) and ``next_time`` (first timestamp after the run). ``keep`` is a filter on those
        columns; it is passed in so that unwanted runs are dropped before the final shuffle.
        """
        within_slice = self._in_slice()
        is_continuation = _continues_run(within_slice, TIME, TIME, max_step)
        partial_runs = (
            self._instants.withColumn("state", state)
            .withColumns(
                {
                    "_starts": ~is_continuation,
                    "_border": self._at_border(),
                    "next_time": F.lead(TIME).over(within_slice),
                }
            )
            .withColumn("_run", F.count_if("_starts").over(within_slice))
            .groupBy(*self._keys, _SLICE, "_run", "state")
            .agg(
                F.expr(f"min({TIME}) AS start_time"),
                F.expr(f"max({TIME}) AS end_time"),
                F.expr("count(*) AS instants"),
                F.min(value_column).alias("lowest"),
                F.expr(f"max_by(next_time, {TIME}) AS next_time"),
                F.expr("bool_or(_border) AS _border"),
            )
            .where(F.col("_border") | keep)
        )
        return self._join_pieces(partial_runs, max_step).where(keep)

    def _join_pieces(
        self, partial_runs: DataFrame, max_step: timedelta | None
    ) -> DataFrame:
        """Merge partial runs across slices. Only runs at a slice boundary enter the series-wide window."""
        merge_window = Window.partitionBy(*self._keys, "_lane").orderBy("start_time")
        crosses_boundary = F.lag(_SLICE).over(merge_window) != F.col(_SLICE)
        is_continuation = (
            _continues_run(merge_window, "start_time", "end_time", max_step)
            & crosses_boundary
        )
        next_time = F.coalesce("next_time", F.lead("start_time").over(merge_window))
        return (
            partial_runs.withColumn("_lane", F.expr(f"if(_border, NULL, {_SLICE})"))
            .withColumns({"_starts": ~is_continuation, "next_time": next_time})
            .withColumn("_run", F.count_if("_starts").over(merge_window))
            .groupBy(*self._keys, "_lane", "_run", "state")
            .agg(
                F.expr("min(start_time) AS start_time"),
                F.expr("max(end_time) AS end_time"),
                F.expr("sum(instants) AS instants"),
                F.expr("min(lowest) AS lowest"),
                F.expr("max_by(next_time, end_time) AS next_time"),
            )
            .drop("_lane", "_run")
        )

    def _with_neighbour(
        self, name: str, offset_fn: Callable[[Column], Column], columns: Sequence[str]
    ) -> DataFrame:
        """Apply lag or lead within each slice, then fill missing neighbours from a window over the boundary rows."""
        neighbour = offset_fn(F.struct(*columns))
        windowed = self._instants.withColumns(
            {name: neighbour.over(self._in_slice()), "_border": self._at_border()}
        )
        cross_slice_neighbour = neighbour.over(
            Window.partitionBy(*self._keys).orderBy(TIME)
        )
        boundary_rows = windowed.where("_border").withColumn(
            name, F.coalesce(name, cross_slice_neighbour)
        )
        return (
            windowed.where("NOT _border")
            .unionByName(boundary_rows)
            .select(*self._columns, name)
        )

    def _over(self, instants: DataFrame) -> Timeline:
        timeline = copy.copy(self)
        timeline._instants = instants
        return timeline

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._keys, _SLICE).orderBy(TIME)

    def _at_border(self) -> Column:
        within_slice = self._in_slice()
        return (
            F.lag(TIME).over(within_slice).isNull()
            | F.lead(TIME).over(within_slice).isNull()
        )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _continues_run(
    window: WindowSpec, start_column: str, end_column: str, max_step: timedelta | None
) -> Column:
    """Build a non-null predicate for whether a row continues the previous row's run."""
    previous_end = F.lag(end_column).over(window)
    same_state = previous_end.isNotNull() & F.lag("state").over(window).eqNullSafe(
        F.col("state")
    )
    return (
        same_state
        if max_step is None
        else same_state & (F.col(start_column) - previous_end <= F.lit(max_step))
    )
