"""Time series views over tables of readings. A series is all points with the same ``resource`` and ``id``."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorweave.functions.columns import ColumnOrName, as_column
from sensorweave.functions.numbers import MAX_DOUBLE
from sensorweave.functions.times import floor_time, format_utc
from sensorweave.operators.lookups import lookup_rows
from sensorweave.operators.skew import number_duplicates, split_by_hot_keys, salted_join
from sensorweave.series.aggregates import PARTIAL_AGGREGATES, get_required_partials

SERIES_KEY = ["resource", "id"]
PERIOD = "period_start"
# Resources are measurement types, comparable to table columns. Graphs that exceed this limit are rejected.
MAX_RESOURCES = 100_000

Period = timedelta | Literal["month", "year"]


@dataclass(frozen=True)
class Selection:
    """Filter criteria for a view's points. ``until`` is exclusive and the other bounds are inclusive.

    ``key_ranges`` is set by :meth:`narrowed_to`. It is a data-skipping hint that views may ignore.
    """

    resources: Sequence[str] | None = None
    since: datetime | None = None
    until: datetime | None = None
    at_least: float | None = None
    at_most: float | None = None
    ids: Collection[str] | None = None
    key_ranges: Mapping[tuple[str, str], Sequence] = field(
        default_factory=dict, hash=False
    )

    def narrowed_to(self, series_df: DataFrame, view: SeriesView) -> Selection:
        """Return a copy restricted to the resources in ``series_df``, with each resource's stored key ranges.

        One small aggregation computes both, so the query plan does not grow with the number of series.
        """
        keys = sorted(view.stored_keys())
        ranges = F.expr(
            f"struct({', '.join(f'array(min({key}), max({key}))' for key in keys)})"
        )
        stats = lookup_rows(series_df.groupBy("resource").agg(ranges), MAX_RESOURCES)
        key_ranges = {
            (name, key): bounds
            for name, row in stats
            for key, bounds in zip(keys, row)
            if None not in bounds
        }
        return replace(
            self,
            resources=self.among(sorted(name for name, _ in stats)),
            key_ranges=key_ranges,
        )

    def key_range(self, key: str, resources: Iterable[str]) -> tuple | None:
        """Return the min and max stored key needed for ``resources``, or None if unknown."""
        bounds = [
            bound
            for name in resources
            for bound in self.key_ranges.get((name, key), ())
        ]
        return (min(bounds), max(bounds)) if bounds else None

    def among(self, available: Sequence[str]) -> list[str]:
        """Return the available resources that match this selection."""
        return [
            name
            for name in available
            if self.resources is None or name in self.resources
        ]

    def of_series(self, df: DataFrame) -> DataFrame:
        """Filter rows to the selected ``resource`` and ``id`` values."""
        for column, allowed in zip(SERIES_KEY, (self.resources, self.ids)):
            df = (
                df if allowed is None else df.where(F.col(column).isin(sorted(allowed)))
            )
        return df

    def allows_time(self, time: str) -> str:
        """Return a Spark SQL predicate that checks a timestamp is non-null and within bounds."""
        bounds = [(">=", self.since), ("<", self.until)]
        conditions = [
            f"{time} {op} TIMESTAMP_NTZ '{format_utc(bound)}'"
            for op, bound in bounds
            if bound is not None
        ]
        return " AND ".join([f"{time} IS NOT NULL", *conditions])

    def value_range(self) -> tuple[float, float]:
        """Return the lower and upper value bounds, clamped to the finite double range."""
        lower_bound = (
            -MAX_DOUBLE
            if self.at_least is None
            else max(float(self.at_least), -MAX_DOUBLE)
        )
        return lower_bound, (
            MAX_DOUBLE if self.at_most is None else min(float(self.at_most), MAX_DOUBLE)
        )

    def allows_value(self, value: str) -> str:
        """Return a Spark SQL predicate that checks a value is finite and within bounds."""
        lower_bound, upper_bound = self.value_range()
        return (
            f"{value} >= double('{lower_bound}') AND {value} <= double('{upper_bound}')"
        )


SELECT_ALL = Selection()


@dataclass(frozen=True)
class IdFormat:
    """A pattern for building series ids from a table's ``{key}`` and, optionally, the ``{resource}``."""

    pattern: str = "{key}"

    def __post_init__(self):
        if self.pattern.count("{key}") != 1:
            raise ValueError(f"{self.pattern!r} must hold {{key}} exactly once")

    def column(self, key: ColumnOrName, resource: ColumnOrName) -> Column:
        """Build the series id from the key and resource columns."""
        fields = {"{key}": key, "{resource}": resource}
        tokens = [
            token
            for token in re.split(r"(\{key\}|\{resource\})", self.pattern)
            if token
        ]
        return F.concat(
            *(fields[token] if token in fields else F.lit(token) for token in tokens)
        )

    def key_sql(self) -> str:
        """Return Spark SQL that extracts the key, given the ``id`` and ``resource`` columns of a series."""
        prefix_len, suffix_len = (
            f"({len(part.replace('{resource}', ''))} + {part.count('{resource}')} * length(resource))"
            for part in self.pattern.split("{key}")
        )
        return f"substr(id, 1 + {prefix_len}, length(id) - {prefix_len} - {suffix_len})"

    def keys_of(self, ids: Iterable[str], resources: Iterable[str]) -> list[str]:
        """Extract the keys from series ids. Predicate pushdown works on stored keys, but not on derived ids."""
        patterns = [
            "(.*)".join(
                re.escape(part.replace("{resource}", resource))
                for part in self.pattern.split("{key}")
            )
            for resource in resources
        ]
        matches = (
            re.fullmatch(pattern, series_id, re.DOTALL)
            for series_id in ids
            for pattern in patterns
        )
        return sorted({match[1] for match in matches if match})


class SeriesView(ABC):
    """A lazy view of time series. Points require an id, a timestamp and a finite value; duplicates are kept."""

    @abstractmethod
    def points(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """Return the ``resource``, ``id``, ``timestamp`` and ``value`` of each selected point."""

    @abstractmethod
    def stored_keys(self) -> set[str]:
        """Return the view's data-skipping keys as Spark SQL expressions over ``resource`` and ``id``."""

    def summaries(
        self,
        aggregates: Collection[str],
        selection: Selection = SELECT_ALL,
        period: Period | None = None,
    ) -> DataFrame:
        """Compute the partial aggregates that ``aggregates`` require, per series and optionally per period."""
        partials = [
            _partial_aggregate(name, "value").alias(name)
            for name in get_required_partials(aggregates)
        ]
        return (
            self.points(selection)
            .groupBy(*SERIES_KEY, *period_columns(period))
            .agg(*partials)
        )

    def labelled_points(self, context: DataFrame | None = None) -> DataFrame:
        """Return all points, each with a ``label`` that is unique within its series.

        The label combines the row's content with a sequence number among duplicates, so it is independent of
        the storage layout. If ``context`` is given, points are joined to it on ``resource`` and ``id``.
        """
        points = _prefix_label_with_content(
            number_duplicates(self.points(), "label"), ["value"]
        )
        return (
            points
            if context is None
            else salted_join(points, context, SERIES_KEY, skewed_like=self.points())
        )


class LongTable(SeriesView):
    """A long-format table with one row per value. The keyword arguments name its source columns."""

    def __init__(
        self,
        table: DataFrame,
        *,
        resource: str = "resource",
        key: str = "id",
        time: str = "timestamp",
        value: str = "value",
    ):
        self._rows = table.selectExpr(
            f"string(`{resource}`) AS resource",
            f"string(`{key}`) AS id",
            f"`{time}` AS timestamp",
            f"double(`{value}`) AS value",
        ).where("resource IS NOT NULL AND id IS NOT NULL")

    def points(self, selection: Selection = SELECT_ALL) -> DataFrame:
        condition = f"{selection.allows_time('timestamp')} AND {selection.allows_value('value')}"
        df = _filter_by_range(
            self._rows, "id", selection.key_range("id", selection.resources or ())
        )
        return selection.of_series(df).where(condition)

    def stored_keys(self) -> set[str]:
        return {"id"}


class WideTable(SeriesView):
    """A wide-format table with multiple resources per row and a ``key`` that identifies the entity.

    ``resources`` lists columns, or maps names to expressions. ``key`` and ``time`` may also be expressions.
    """

    def __init__(
        self,
        table: DataFrame,
        *,
        key: ColumnOrName,
        resources: Sequence[str] | Mapping[str, ColumnOrName],
        ids: IdFormat = IdFormat(),
        time: ColumnOrName = "timestamp",
    ):
        value_cols = (
            resources
            if isinstance(resources, Mapping)
            else {name: name for name in resources}
        )
        columns = [("_key", key), ("timestamp", time), *value_cols.items()]
        missing_cols = [
            col
            for _, col in columns
            if isinstance(col, str) and col not in table.columns
        ]
        if missing_cols or not resources:
            raise ValueError(
                f"expected key, time and resource columns; the table lacks {missing_cols}"
            )
        self._table = table.select(
            *(
                as_column(f"`{col}`" if isinstance(col, str) else col).alias(name)
                for name, col in columns
            )
        )
        self._resources, self._ids = list(resources), ids
        # Only strings and integers are guaranteed to keep their sort order after a round trip through Python.
        key_type = self._table.dtypes[0][1]
        preserves_order = key_type in ("string", "int", "bigint")
        self._stored_key = (
            f"try_cast({ids.key_sql()} AS {key_type})" if preserves_order else "NULL"
        )

    def stored_keys(self) -> set[str]:
        return {self._stored_key}

    def points(self, selection: Selection = SELECT_ALL) -> DataFrame:
        df, resources = self._selected(selection)
        return selection.of_series(
            self._by_series(df, resources, ["timestamp"], "value")
        ).where("value IS NOT NULL")

    def summaries(
        self,
        aggregates: Collection[str],
        selection: Selection = SELECT_ALL,
        period: Period | None = None,
    ) -> DataFrame:
        """Aggregate all resource columns by the raw key in a single pass, then unpivot them into series."""
        df, resources = self._selected(selection)
        partials = [
            F.struct(
                *(
                    _partial_aggregate(name, col).alias(name)
                    for name in get_required_partials(aggregates)
                )
            ).alias(col)
            for col in resources
        ]
        wide_df = df.groupBy("_key", *period_columns(period)).agg(*partials)
        period_cols = [PERIOD] if period else []
        series_df = selection.of_series(
            self._by_series(wide_df, resources, period_cols, "_summary")
        )
        return series_df.select(*SERIES_KEY, *period_cols, "_summary.*").where(
            "_points > 0"
        )

    def labelled_points(self, context: DataFrame | None = None) -> DataFrame:
        """Label and join in wide format, so a row with a non-skewed key is shuffled once for all its points.

        Joined points are sorted by series and time within partitions, so names derived from them compress well.
        """
        df, resources = self._selected(SELECT_ALL)
        df = df.withColumn("_key", F.expr("string(_key)"))
        regular_df, hot_df = split_by_hot_keys(df, ["_key"])
        regular_df = number_duplicates(regular_df, "label", large_sets=False)
        hot_df = number_duplicates(hot_df, "label")
        if context is None:
            labelled_df = _prefix_label_with_content(
                regular_df.unionByName(hot_df), resources
            )
            return self._by_series(
                labelled_df, resources, ["timestamp", "label"], "value"
            ).where("value IS NOT NULL")

        key = F.expr(self._ids.key_sql())
        links_df = context.where(self._ids.column(key, "resource") == F.col("id"))
        links_df = links_df.select(
            key.alias("_key"),
            F.col("resource").alias("_resource"),
            F.struct("*").alias("_link"),
        )
        hot_df = salted_join(hot_df, links_df, ["_key"], skewed_like=df, repeats=False)
        value = F.coalesce(
            *(
                F.when(F.col("_resource") == name, F.col(f"`{name}`"))
                for name in resources
            )
        )
        joined_df = (
            regular_df.join(links_df, "_key")
            .unionByName(hot_df)
            .where(value.isNotNull())
        )
        labelled_df = _prefix_label_with_content(
            joined_df.sortWithinPartitions("_key", "_resource", "timestamp"), resources
        )
        return labelled_df.select("_link.*", "timestamp", "label", value.alias("value"))

    def _selected(self, selection: Selection) -> tuple[DataFrame, list[str]]:
        """Return the rows containing a selected point, with other values nulled, and the resource column names."""
        selected = selection.among(self._resources)
        table, resources = (
            (self._table, selected)
            if selected
            else (self._table.limit(0), self._resources)
        )
        table = _filter_by_range(
            table, "_key", selection.key_range(self._stored_key, resources)
        )
        if selection.ids is not None:
            table = table.where(
                F.expr("string(_key)").isin(self._ids.keys_of(selection.ids, resources))
            )
        value_filters = {
            name: selection.allows_value(f"double(`{name}`)") for name in resources
        }
        value_exprs = [
            f"if({value_filters[name]}, double(`{name}`), NULL) AS `{name}`"
            for name in resources
        ]
        key_time_filter = f"_key IS NOT NULL AND {selection.allows_time('timestamp')}"
        filtered_df = table.where(
            f"{key_time_filter} AND ({' OR '.join(value_filters.values())})"
        )
        return filtered_df.selectExpr("_key", "timestamp", *value_exprs), resources

    def _by_series(
        self,
        wide_df: DataFrame,
        resources: Sequence[str],
        passthrough_cols: Sequence[str],
        value_col: str,
    ) -> DataFrame:
        series_id = self._ids.column("_key", "resource")
        # Without the aliases, Spark does not reuse the shuffle exchange when the result is used twice.
        id_cols = [
            F.expr("string(_key) AS _key"),
            *(F.expr(f"{name} AS {name}") for name in passthrough_cols),
        ]
        long_df = wide_df.unpivot(
            id_cols, [f"`{name}`" for name in resources], "resource", value_col
        )
        return long_df.select(
            "resource", series_id.alias("id"), *passthrough_cols, value_col
        )


class Catalog(SeriesView):
    """A union of series views, which may be backed by different data stores."""

    def __init__(self, first: SeriesView, *others: SeriesView):
        self._views = [first, *others]

    def points(self, selection: Selection = SELECT_ALL) -> DataFrame:
        return reduce(
            DataFrame.unionByName, (view.points(selection) for view in self._views)
        )

    def stored_keys(self) -> set[str]:
        return set().union(*(view.stored_keys() for view in self._views))

    def summaries(
        self,
        aggregates: Collection[str],
        selection: Selection = SELECT_ALL,
        period: Period | None = None,
    ) -> DataFrame:
        """Union each view's partial aggregates. A series that spans multiple views gets a row from each."""
        partial_dfs = (
            view.summaries(aggregates, selection, period) for view in self._views
        )
        return reduce(DataFrame.unionByName, partial_dfs)


def period_columns(period: Period | None) -> list[Column]:
    """Return the grouping column for a fixed-length or calendar period, or an empty list if there is no period."""
    if period in ("month", "year"):
        return [
            F.expr(
                f"CAST(trunc(date(timestamp), '{period}') AS timestamp_ntz) AS {PERIOD}"
            )
        ]
    return [floor_time("timestamp", period).alias(PERIOD)] if period else []


def _filter_by_range(df: DataFrame, column: str, bounds: tuple | None) -> DataFrame:
    return df.where(F.col(column).between(*bounds)) if bounds else df


def _prefix_label_with_content(
    numbered_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Prefix ``label``, the row's sequence number among duplicates, with its timestamp and values."""
    values_sql = ", ".join(f"coalesce(string(`{name}`), '')" for name in value_cols)
    label_sql = (
        f"concat_ws('_', replace(string(timestamp), ' ', 'T'), {values_sql}, label)"
    )
    return numbered_df.withColumn("label", F.expr(label_sql))


def _partial_aggregate(name: str, column: str) -> Column:
    return F.expr(
        PARTIAL_AGGREGATES[name].format(value=f"`{column}`", time="timestamp")
    )
