"""Sessionization and gap detection for time series.

Rows in the same time bucket of length ``max_gap`` are never more than ``max_gap`` apart. Each bucket is
therefore pre-aggregated to one interval before any shuffle, so downstream window functions process at
most one row per bucket, however dense the series is.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorweave.functions.times import floor_time
from sensorweave.operators.timeline import TIME


def sessionize(
    df: DataFrame, keys: Sequence[str], max_gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Aggregate rows into one partial session (``start_time``, ``end_time``) per key and ``max_gap`` time bucket."""
    return (
        df.groupBy(*keys, floor_time(TIME, max_gap).alias("_period"))
        .agg(
            F.min(TIME).alias("start_time"), F.max(TIME).alias("end_time"), *aggregates
        )
        .drop("_period")
    )


def merge_spans(
    intervals: DataFrame, keys: Sequence[str], max_gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Merge intervals that overlap or are at most ``max_gap`` apart. The result can be merged again."""
    window = Window.partitionBy(*keys).orderBy("start_time", "end_time")
    previous_max_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_starts", F.col("start_time") - previous_max_end > F.lit(max_gap)
        )
        .withColumn("_session", F.count_if("_starts").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *aggregates
        )
        .drop("_session")
    )


def find_gaps(df: DataFrame, keys: Sequence[str], max_gap: timedelta) -> DataFrame:
    """Return pairs of consecutive timestamps (``gap_start``, ``gap_end``) that are more than ``max_gap`` apart."""
    next_start = F.lead("start_time").over(
        Window.partitionBy(*keys).orderBy("start_time")
    )
    return (
        sessionize(df, keys, max_gap)
        .select(
            *keys, F.col("end_time").alias("gap_start"), next_start.alias("gap_end")
        )
        .where(F.col("gap_end") - F.col("gap_start") > F.lit(max_gap))
    )
