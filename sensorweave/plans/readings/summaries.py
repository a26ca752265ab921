"""Summaries of the measurement table that need no station metadata. Rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.functions.numbers import rounded_mean
from sensorweave.sources.tables import read_table


def summarize_measurements(measurements: DataFrame) -> DataFrame:
    """Return a single row with the row count and the earliest and latest timestamps."""
    return measurements.selectExpr(
        "count(*) AS row_count",
        "min(timestamp) AS first_time",
        "max(timestamp) AS last_time",
    )


def build_temperature_report(measurements: DataFrame) -> DataFrame:
    """Compute each station's row count and its min, mean and max temperature, rounded to one decimal."""
    return measurements.groupBy("station_id").agg(
        F.expr("round(min(temperature), 1) AS min_temp"),
        rounded_mean("temperature", 1).alias("avg_temp"),
        F.expr("round(max(temperature), 1) AS max_temp"),
        F.expr("count(*) AS data_points"),
    )


def warmest(measurements: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` stations by rounded mean temperature, breaking ties by ascending station ID."""
    report = build_temperature_report(measurements).select(
        "station_id", "avg_temp", "min_temp", "max_temp"
    )
    return report.orderBy(F.desc("avg_temp"), "station_id").limit(count)


def measurement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurement table's row count and time range, as a sanity check after a load."""
    return summarize_measurements(read_table(spark, data_dir, "measurements"))


def station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's min, mean and max temperature and reading count, sorted by descending mean."""
    return build_temperature_report(
        read_table(spark, data_dir, "measurements")
    ).orderBy(F.desc("avg_temp"), "station_id")


def warmest_stations(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the top ``count`` stations by mean temperature."""
    return warmest(read_table(spark, data_dir, "measurements"), count)


def first_readings(
    spark: SparkSession, data_dir: str, *, station_id: str = "ST001", count: int = 48
) -> DataFrame:
    """Return a station's earliest readings as a preview of its data."""
    columns = ["timestamp", "temperature", "wind_speed", "precipitation"]
    readings = read_table(spark, data_dir, "measurements").where(
        F.col("station_id") == station_id
    )
    return readings.select(*columns).orderBy(*columns).limit(count)


def approx_busiest_stations(
    spark: SparkSession, data_dir: str, *, percent: float = 1.0
) -> DataFrame:
    """Find stations that each account for at least ``percent`` percent of all rows.

    Counts are aggregated map-side, so exact counts cost no more than a sketch would.
    """
    readings = read_table(spark, data_dir, "measurements")
    return (
        readings.groupBy("station_id")
        .agg(F.expr("count(*) AS readings"))
        .withColumn("total", readings.selectExpr("count(*)").scalar())
        .where(F.col("readings") * 100 >= F.col("total") * percent)
    )
