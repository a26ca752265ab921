"""Readings aggregated by station attributes from the register.

Where possible, readings are pre-aggregated by station, so the register is joined to
a few rows per station rather than to the raw readings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.operators.ranking import top_per_group
from sensorweave.operators.skew import salted_join
from sensorweave.plans.stations.mapping import RESOURCES
from sensorweave.plans.stations.register import complete_stations
from sensorweave.series import WideTable, aggregates
from sensorweave.sources.tables import read_table

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def _read_complete_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_stations(read_table(spark, data_dir, "stations"))


def municipality_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all temperature, wind and precipitation readings by municipality and day."""
    station_days = (
        read_table(spark, data_dir, "measurements")
        .groupBy("station_id", F.expr("date(timestamp) AS reading_date"))
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("sum(temperature) AS temp_sum"),
            F.expr("min(temperature) AS min_temp"),
            F.expr("max(temperature) AS max_temp"),
            F.expr("max(wind_speed) AS max_wind"),
            F.expr("sum(precipitation) AS rain_sum"),
            F.expr("count(precipitation) AS rain_readings"),
        )
    )
    return (
        station_days.join(_read_complete_stations(spark, data_dir), "station_id")
        .groupBy("muni_name", "reading_date")
        .agg(
            F.expr("count(*) AS stations"),
            F.expr("sum(readings) AS readings"),
            F.expr("sum(temp_sum) / sum(readings) AS avg_temp"),
            F.expr("min(min_temp) AS min_temp"),
            F.expr("max(max_temp) AS max_temp"),
            F.expr("max(max_wind) AS max_wind"),
            F.expr(
                "try_divide(sum(rain_sum), sum(rain_readings)) AS avg_precipitation"
            ),
        )
    )


def context_cube(
    spark: SparkSession, data_dir: str, *, band_degrees: int = 2
) -> DataFrame:
    """Cube each measurand by station type and latitude band. Null dimensions mark subtotals and totals."""
    series = WideTable(
        read_table(spark, data_dir, "measurements"),
        key="station_id",
        resources=RESOURCES,
    )
    dimensions = _read_complete_stations(spark, data_dir).selectExpr(
        "station_id AS id",
        "station_type",
        f"int(floor(latitude / {band_degrees:d}) * {band_degrees:d}) AS latitude_band",
    )
    return (
        series.summaries(aggregates.VALUE_STATS.values())
        .join(dimensions, "id")
        .cube("resource", "station_type", "latitude_band")
        .agg(
            F.expr("count(*) AS stations"),
            *aggregates.merge_partials(aggregates.VALUE_STATS),
        )
        .where("resource IS NOT NULL")
    )


def windiest_per_municipality(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return each municipality's top ``count`` stations by peak wind speed, and when each peak first occurred."""
    peaks = (
        read_table(spark, data_dir, "measurements")
        .where("wind_speed IS NOT NULL")
        .groupBy("station_id")
        .agg(
            F.expr("max(wind_speed) AS max_wind"),
            F.expr("min(struct(-wind_speed, timestamp)).timestamp AS peak_time"),
        )
    )
    enriched_peaks = peaks.join(_read_complete_stations(spark, data_dir), "station_id")
    ranked = top_per_group(
        enriched_peaks, ["muni_name"], [F.desc("max_wind"), "station_id"], count
    )
    return ranked.select("muni_name", "place", "station_id", "max_wind", "peak_time")


def wet_and_windy_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    min_wind: float = 10.8,
    min_precipitation: float = 1.0,
) -> DataFrame:
    """Find timestamps at which a coastal station met both the wind and precipitation thresholds.

    The two values may come from different rows with the same timestamp, so the pre-filter keeps rows meeting either.
    """
    is_windy = F.col("wind_speed") >= min_wind
    is_wet = F.col("precipitation") >= min_precipitation
    matching_readings = (
        read_table(spark, data_dir, "measurements")
        .where(is_windy | is_wet)
        .groupBy("station_id", "timestamp")
        .agg(
            F.expr("max(wind_speed) AS wind_speed"),
            F.expr("max(precipitation) AS precipitation"),
        )
        .where(is_windy & is_wet)
    )
    coastal = (
        _read_complete_stations(spark, data_dir)
        .where("station_type = 'coastal'")
        .select("station_id", "name")
    )
    return salted_join(matching_readings, coastal, ["station_id"]).select(
        "station_id", "timestamp", "name", "wind_speed", "precipitation"
    )


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles per measurand and municipality using mergeable sketches."""
    stations = _read_complete_stations(spark, data_dir).select(
        "station_id", "muni_name"
    )
    sketches = [F.expr(f"""struct(
                count({name}) AS points,
                percentile_approx({name}, array(0.05, 0.5, 0.95), {QUANTILE_ACCURACY}) AS at
            ) AS {name}""") for name in RESOURCES]
    return (
        salted_join(
            read_table(spark, data_dir, "measurements"), stations, ["station_id"]
        )
        .groupBy("muni_name")
        .agg(*sketches)
        .unpivot("muni_name", RESOURCES, "resource", "sketch")
        .select("muni_name", "resource", "sketch.*")
        .where("points > 0")
        .selectExpr(
            "muni_name",
            "resource",
            "points",
            "at[0] AS p05",
            "at[1] AS p50",
            "at[2] AS p95",
        )
    )
