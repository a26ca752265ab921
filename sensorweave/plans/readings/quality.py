"""Data quality checks for the measurement table: missing stations, conflicts, outages and bad values."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorweave.functions.numbers import exceeds_tolerance
from sensorweave.functions.times import HOUR, floor_time, hours_between
from sensorweave.operators.ranking import exact_median
from sensorweave.operators.sessions import find_gaps
from sensorweave.operators.skew import (
    repartition_by_size,
    hot_key_condition,
    join_summary,
    apply_bloom_filter,
)
from sensorweave.operators.timeline import Timeline
from sensorweave.plans.stations.register import complete_stations
from sensorweave.sources.tables import read_table
from sensorweave.workspace import materialize

# Stations report every one, three or six hours; a longer interval is an outage.
MAX_READING_INTERVAL = timedelta(hours=6)

_READING_KEY = ["station_id", "timestamp"]
_VALUE_COLUMNS = ["temperature", "wind_speed", "precipitation"]


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data completeness per station, including unregistered stations and those with no readings.

    Hours with readings are tracked in bitmaps, 64 hours per row, rather than as one row per hour.
    """
    count_columns = ["readings", "wind_readings", "precipitation_readings"]
    coverage = (
        read_table(spark, data_dir, "measurements")
        .selectExpr(
            "*", "24L * unix_date(date(timestamp)) + hour(timestamp) AS hour_no"
        )
        .groupBy("station_id", F.expr("shiftright(hour_no, 6)"))
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("count(wind_speed) AS wind_readings"),
            F.expr("count(precipitation) AS precipitation_readings"),
            F.expr("bit_or(shiftleft(1L, int(hour_no & 63))) AS hour_bits"),
            F.expr("min(timestamp) AS first_time"),
            F.expr("max(timestamp) AS last_time"),
        )
        .groupBy("station_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.expr("sum(bit_count(hour_bits)) AS hours"),
            F.expr("min(first_time) AS first_time"),
            F.expr("max(last_time) AS last_time"),
        )
    )
    listed = (
        read_table(spark, data_dir, "stations")
        .select("station_id")
        .distinct()
        .selectExpr("*", "true AS listed")
    )
    return listed.join(coverage, "station_id", "full").fillna(False).fillna(0)


def reading_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (station, timestamp) keys with conflicting values. Exact duplicates are not conflicts.

    Nearly every key is unique, so map-side aggregation would buffer a task's whole input without reducing the
    shuffle. It is used only for hot keys; the remaining rows are sorted in partitions of bounded size.
    """
    readings = read_table(spark, data_dir, "measurements")
    is_hot_key = hot_key_condition(readings, _READING_KEY)
    cold_key_counts = _count_versions_by_sorting(
        repartition_by_size(readings.where(~is_hot_key), _READING_KEY)
    )
    return cold_key_counts.unionByName(
        _count_versions_by_grouping(readings.where(is_hot_key))
    ).where("versions > 1")


def _count_versions_by_sorting(readings: DataFrame) -> DataFrame:
    """Count rows and distinct versions per key with a window ordered by value. The last row holds the totals."""
    ordered_window = Window.partitionBy(*_READING_KEY).orderBy(*_VALUE_COLUMNS)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Adding zero normalizes -0.0 to 0.0, matching groupBy.
    temperature = F.col("temperature") + 0.0
    totals = readings.select(
        *_READING_KEY,
        F.count("*").over(running_window).alias("row_count"),
        F.dense_rank().over(ordered_window).cast("bigint").alias("versions"),
        F.min(temperature).over(running_window).alias("min_temp"),
        F.max(temperature).over(running_window).alias("max_temp"),
        F.lead(F.lit(False), default=True).over(ordered_window).alias("is_last"),
    )
    return totals.where("is_last").drop("is_last")


def _count_versions_by_grouping(readings: DataFrame) -> DataFrame:
    """Count rows and distinct versions per key in two stages, to avoid shuffling all of a key's rows to one task."""
    return (
        readings.groupBy(*_READING_KEY, *_VALUE_COLUMNS)
        .agg(F.expr("count(*) AS copies"))
        .groupBy(*_READING_KEY)
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("count(*) AS versions"),
            F.expr("min(temperature) AS min_temp"),
            F.expr("max(temperature) AS max_temp"),
        )
    )


def reading_gaps(
    spark: SparkSession, data_dir: str, *, longer_than: timedelta = MAX_READING_INTERVAL
) -> DataFrame:
    """Find outages: gaps between a station's consecutive readings that exceed ``longer_than``."""
    gaps = find_gaps(
        read_table(spark, data_dir, "measurements"), ["station_id"], longer_than
    )
    return gaps.withColumn("gap_hours", hours_between("gap_start", "gap_end"))


def stuck_sensors(
    spark: SparkSession,
    data_dir: str,
    *,
    min_length: timedelta = timedelta(hours=12),
    min_instants: int = 6
) -> DataFrame:
    """Find runs of constant temperature that span at least ``min_length`` and ``min_instants`` timestamps."""
    readings = read_table(spark, data_dir, "measurements")
    timeline = Timeline(
        readings, ["station_id"], F.expr("max(temperature) AS temperature")
    )
    is_stuck = (F.expr("end_time - start_time") >= F.lit(min_length)) & (
        F.col("instants") >= min_instants
    )
    runs = timeline.runs(F.col("temperature"), "temperature", keep=is_stuck)
    return runs.selectExpr(
        "station_id", "start_time", "end_time", "instants", "state AS temperature"
    )


def peer_temperature_outliers(
    spark: SparkSession, data_dir: str, *, tolerance: float = 10.0, min_peers: int = 3
) -> DataFrame:
    """Find temperatures that deviate from their municipality's hourly median by more than ``tolerance``.

    The peer median is a median of station medians, so stations have equal weight however often they report. The
    first scan computes the station medians. The second fetches readings for the few station-hours whose minimum or
    maximum is an outlier. To find those, station-hours are joined only to municipality-hours with an outlier.

    The station medians and their join with the register share one shuffle, regardless of the register's size.
    It partitions by station and hour of day to spread a high-volume station across tasks.
    """
    stations = complete_stations(read_table(spark, data_dir, "stations")).select(
        "station_id", "muni_name"
    )
    # Spark's size estimate ignores the explode, so force a sort-merge join to prevent a broadcast.
    stations = stations.selectExpr("*", "explode(sequence(0, 23)) AS hour_of_day").hint(
        "merge"
    )
    readings = read_table(spark, data_dir, "measurements").select(
        "station_id",
        "timestamp",
        "temperature",
        floor_time("timestamp", HOUR).alias("hour"),
    )
    station_hour_key = ["station_id", "hour"]
    muni_hour_key = ["muni_name", "hour"]
    shuffle_key = ["station_id", "hour_of_day"]
    keyed_readings = readings.withColumn("hour_of_day", F.hour("hour"))
    hourly_stats = exact_median(
        keyed_readings, [*shuffle_key, "hour"], "temperature", dealt_by=shuffle_key
    )
    station_hours = materialize(
        hourly_stats.join(stations, shuffle_key).drop("hour_of_day"), "station-hours"
    )
    peers = exact_median(
        station_hours,
        muni_hour_key,
        "median",
        ends=("lowest", "highest"),
        repeats=False,
    )
    peers = peers.withColumnsRenamed(
        {"median": "peer_median", "values": "peers"}
    ).where(F.col("peers") >= min_peers)

    def is_outlier(column: str) -> Column:
        return exceeds_tolerance(column, "peer_median", tolerance)

    has_outlier = is_outlier("lowest") | is_outlier("highest")
    peers = materialize(peers.where(has_outlier).drop("lowest", "highest"), "peers")
    candidates = join_summary(
        apply_bloom_filter(station_hours, peers, muni_hour_key),
        peers,
        muni_hour_key,
        "peers",
    )
    candidates = materialize(candidates.where(has_outlier), "suspect-hours")
    return (
        join_summary(
            apply_bloom_filter(readings, candidates, station_hour_key),
            candidates,
            station_hour_key,
            "values",
        )
        .where(is_outlier("temperature"))
        .select("station_id", "timestamp", "temperature", "muni_name", "peer_median")
    )
