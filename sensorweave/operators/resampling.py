"""Resampling, trailing means and as-of joins for irregular time series."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorweave.functions.times import (
    MICROSECOND,
    floor_time,
    hours_between,
    to_microseconds,
)
from sensorweave.operators.skew import (
    repartition_by_size,
    approx_semi_join,
    rows_per_group,
    split_by_hot_keys,
    salted_join,
)
from sensorweave.operators.timeline import TIME, MergeableAggregate, Timeline
from sensorweave.workspace import materialize

# A series with at most this many values per window duration is sparse enough to recompute each window's sum.
_SPARSE_VALUES = 300
# Sparse series are processed in chunks of this many window durations.
_SPANS_PER_CHUNK = 32


def resample(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    step: timedelta,
    max_gap: timedelta,
) -> DataFrame:
    """Resample each series at every multiple of ``step`` between its first and last timestamps.

    Returns the keys, ``grid_time``, the value column and its ``origin``: ``observed`` for an exact match,
    ``interpolated`` (linearly) between observations at most ``max_gap`` apart, and otherwise ``gap``,
    with a null value. Rows with the same timestamp are averaged.
    """
    intervals = Timeline(df, keys, F.avg(value_col).alias("_value")).with_next(
        TIME, "_value"
    )
    start = F.col(TIME)
    end = F.col(f"next.{TIME}")
    grid_time = F.col("grid_time")
    step_count = F.call_function(
        "div", F.coalesce(end, start) - F.col("_base"), F.lit(step)
    )
    is_observed = grid_time == start
    can_interpolate = end - start <= F.lit(max_gap)
    fraction = hours_between(start, grid_time) / hours_between(start, end)
    interpolated = F.col("_value") + F.expr("next._value - _value") * fraction
    return (
        intervals.withColumn("_base", floor_time(TIME, step))
        .withColumn("_step", F.explode(F.sequence(F.lit(0), step_count)))
        .withColumn("grid_time", F.col("_base") + F.lit(step) * F.col("_step"))
        .where(is_observed | ((grid_time > start) & (grid_time < end)))
        .select(
            *keys,
            grid_time,
            F.when(is_observed, F.col("_value"))
            .when(can_interpolate, interpolated)
            .alias(value_col),
            F.when(is_observed, "observed")
            .when(can_interpolate, "interpolated")
            .otherwise("gap")
            .alias("origin"),
        )
    )


def forward_fill_hours(
    timeline: Timeline, *, at_most: timedelta, last: timedelta
) -> DataFrame:
    """Compute each observation's forward-fill duration per date, as ``reading_date`` and ``hours``.

    An observation is valid until the next one, capped at ``at_most``; the final observation of a
    series is valid for ``last``. Intervals that cross midnight produce one row per date.
    """
    start = F.col(TIME)
    next_time = F.col(f"next.{TIME}")
    end = F.when(next_time.isNull(), start + F.lit(last)).otherwise(
        F.least(next_time, start + F.lit(at_most))
    )
    clipped_start = F.expr(f"greatest({TIME}, CAST(reading_date AS timestamp_ntz))")
    clipped_end = F.expr("least(_end, CAST(reading_date + 1 AS timestamp_ntz))")
    return (
        timeline.with_next(TIME)
        .withColumn("_end", end)
        .selectExpr(
            "*", f"explode(sequence(0, datediff(date(_end), date({TIME})))) AS _days"
        )
        .selectExpr("*", f"date({TIME}) + _days AS reading_date")
        .where("CAST(reading_date AS timestamp_ntz) < _end")
        .withColumn("hours", hours_between(clipped_start, clipped_end))
        .drop("next", "_end", "_days")
    )


def trailing_mean(
    df: DataFrame, keys: Sequence[str], value_col: str, duration: timedelta
) -> DataFrame:
    """Compute the count (``readings``) and ``mean`` over a trailing window of ``duration`` at each timestamp.

    A sliding frame needs only one sort but recomputes each window's sum, which is quadratic for dense series.
    An eager counting pass therefore finds the series with any dense period, and those use running sums
    instead. Neither method subtracts values, so an outlier leaves no rounding error in later windows.
    """
    values = df.select(*keys, TIME, F.col(value_col).alias("_value"))
    values = values.where(
        " AND ".join(f"`{name}` IS NOT NULL" for name in values.columns)
    )
    period = F.call_function(
        "div", to_microseconds(TIME), F.lit(duration // MICROSECOND)
    )
    period_counts = values.groupBy(*keys, period).agg(F.expr("count(*) AS _rows"))
    dense_keys = period_counts.where(
        F.col("_rows") > min(_SPARSE_VALUES, rows_per_group(df.sparkSession))
    )
    dense_keys = materialize(dense_keys.select(*keys).distinct(), "dense-series")
    sparse_means = _sliding_window_means(
        salted_join(values, dense_keys, keys, "left_anti"), keys, duration
    )
    return sparse_means.unionByName(
        _running_sum_means(
            salted_join(values, dense_keys, keys, "left_semi"), keys, duration
        )
    )


def _sliding_window_means(
    values: DataFrame, keys: Sequence[str], duration: timedelta
) -> DataFrame:
    """Compute sliding-window means per time chunk, replicating each chunk's last ``duration`` into the next."""
    lookback_us = duration // MICROSECOND - 1
    chunk_us = _SPANS_PER_CHUNK * duration // MICROSECOND
    chunk_ids = F.expr(
        f"explode(sequence(_at div {chunk_us}, (_at + {lookback_us}) div {chunk_us}))"
    )
    chunked = values.withColumn("_at", to_microseconds(TIME)).withColumn(
        "_stretch", chunk_ids
    )
    window = Window.partitionBy(*keys, "_stretch").orderBy("_at")
    frame = window.rangeBetween(-lookback_us, 0)
    window_cols = {
        "readings": F.count("*").over(frame),
        "_sum": F.sum("_value").over(frame),
        "_previous": F.lag("_at").over(window),
    }
    return (
        repartition_by_size(chunked, [*keys, "_stretch"])
        .withColumns(window_cols)
        .where(f"_stretch = _at div {chunk_us} AND _at IS DISTINCT FROM _previous")
        .select(*keys, TIME, "readings", F.expr("_sum / readings AS mean"))
    )


def _running_sum_means(
    values: DataFrame, keys: Sequence[str], duration: timedelta
) -> DataFrame:
    """Compute trailing means from prefix and suffix sums over fixed periods of length ``duration``.

    Each window is a prefix of its own period plus a suffix of the previous one, so every value is
    replicated into the next period.
    """
    replicated = (
        values.selectExpr("*", "explode(array(0, 1)) AS _age")
        .withColumn(TIME, F.col(TIME) + F.lit(duration) * F.col("_age"))
        .withColumn("_period", floor_time(TIME, duration))
    )
    timeline = Timeline(
        replicated,
        [*keys, "_period"],
        F.expr("count_if(_age = 0) AS _new_count"),
        F.expr("count_if(_age = 1) AS _old_count"),
        F.expr("sum(if(_age = 0, _value, 0)) AS _new_sum"),
        F.expr("sum(if(_age = 1, _value, 0)) AS _old_sum"),
    )
    sums = timeline.with_folds(
        before={
            "_head_count": MergeableAggregate.total("_new_count"),
            "_head_sum": MergeableAggregate.total("_new_sum"),
        },
        after={
            "_tail_count": MergeableAggregate.total("_old_count"),
            "_tail_sum": MergeableAggregate.total("_old_sum"),
        },
    )
    reading_count = F.expr("_tail_count + _head_count + _new_count")
    mean = F.expr("_tail_sum + _head_sum + _new_sum") / reading_count
    return sums.where("_new_count > 0").select(
        *keys, TIME, reading_count.alias("readings"), mean.alias("mean")
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    within: timedelta,
) -> DataFrame:
    """Join each row to the latest non-null ``value_col`` in ``history`` at or before its timestamp.

    The match is added as a ``known`` struct of ``timestamp`` and ``value``, or null if nothing matches
    inside the ``within`` tolerance. Timestamp ties are broken by the highest value. Both sides are
    unioned into one timeline to avoid a range join. ``df`` is scanned several times, so materialize
    it first if it is expensive to compute.
    """
    left = df.select(*keys, TIME, F.lit(True).alias("asked"))
    right = history.select(*keys, TIME, F.col(value_col).alias("value"))
    combined = left.unionByName(right, allowMissingColumns=True)
    key_casts = {
        key.name: F.col(key.name).cast(key.dataType)
        for key in combined.select(*keys).schema
    }
    candidates = approx_semi_join(
        right.withColumns(key_casts),
        df.select(*keys).withColumns(key_casts).distinct(),
        keys,
    )
    timeline = Timeline(
        left.unionByName(candidates, allowMissingColumns=True),
        keys,
        F.expr("bool_or(asked) AS asked"),
        F.expr("max(value) AS value"),
        skewed_like=combined,
    )
    latest = F.expr(
        f"if(value IS NULL, struct(before.{TIME}, before.value), struct({TIME}, value))"
    )
    as_of_match = F.when(F.col(TIME) - latest[TIME] <= F.lit(within), latest)
    matches = (
        timeline.with_nearest(F.isnotnull("value"))
        .where("asked")
        .select(*keys, TIME, as_of_match.alias("known"))
    )
    # A (key, timestamp) pair can only be hot if its key is hot, so limit skew detection to those series.
    _, hot_key_rows = split_by_hot_keys(left, keys)
    return salted_join(
        df, matches, [*keys, TIME], "left", skewed_like=hot_key_rows, by_size=True
    )
