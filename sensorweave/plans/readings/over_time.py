"""Per-station time series analysis over irregularly spaced readings that may contain duplicates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.functions.times import DAY, HOUR
from sensorweave.operators.resampling import forward_fill_hours, resample, trailing_mean
from sensorweave.operators.timeline import Timeline
from sensorweave.plans.readings.quality import MAX_READING_INTERVAL
from sensorweave.sources.tables import read_table

_STATION_KEY = ["station_id"]


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's temperature hourly. Values are observed, interpolated, or null during an outage."""
    readings = read_table(spark, data_dir, "measurements")
    return resample(
        readings, _STATION_KEY, "temperature", step=HOUR, max_gap=MAX_READING_INTERVAL
    )


def rolling_temperature(
    spark: SparkSession, data_dir: str, *, span: timedelta = DAY
) -> DataFrame:
    """Compute the trailing mean temperature over ``span`` for each station and timestamp."""
    means = trailing_mean(
        read_table(spark, data_dir, "measurements"), _STATION_KEY, "temperature", span
    )
    return means.withColumnRenamed("mean", "avg_temp")


def time_weighted_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean temperature and total precipitation, weighting each reading by its duration."""
    timeline = Timeline(
        read_table(spark, data_dir, "measurements"),
        _STATION_KEY,
        F.expr("avg(temperature) AS temperature"),
        F.expr("avg(precipitation) AS precipitation"),
    )
    return (
        forward_fill_hours(timeline, at_most=MAX_READING_INTERVAL, last=HOUR)
        .groupBy("station_id", "reading_date")
        .agg(
            F.expr("sum(hours) AS hours_covered"),
            F.expr("sum(temperature * hours) / sum(hours) AS avg_temp"),
            F.expr("sum(precipitation * hours) AS precipitation_mm"),
        )
    )


def frost_spells(
    spark: SparkSession, data_dir: str, *, min_length: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Find periods of at least ``min_length`` in which a station stayed below zero without an outage."""
    readings = read_table(spark, data_dir, "measurements")
    timeline = Timeline(
        readings, _STATION_KEY, F.expr("min(temperature) AS temperature")
    )
    is_long_frost = F.col("state") & (
        F.expr("end_time - start_time") >= F.lit(min_length)
    )
    runs = timeline.runs(
        F.expr("temperature < 0"),
        "temperature",
        keep=is_long_frost,
        max_step=MAX_READING_INTERVAL,
    )
    return runs.selectExpr(
        "station_id", "start_time", "end_time", "instants", "lowest AS min_temp"
    )


def series_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each temperature series so that forward filling reconstructs it to within one degree.

    A point is kept when ``floor(temperature)`` changes. Unlike a comparison with the last retained
    value, this depends only on the previous point, so a series can be split across tasks.
    """
    readings = read_table(spark, data_dir, "measurements")
    return (
        Timeline(readings, _STATION_KEY, F.expr("max(temperature) AS temperature"))
        .with_previous("temperature")
        .where("floor(temperature) IS DISTINCT FROM floor(previous.temperature)")
        .drop("previous")
    )
