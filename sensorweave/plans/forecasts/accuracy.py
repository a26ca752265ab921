"""Temperature forecast accuracy metrics and revisions across fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.plans.forecasts.ingest import read_forecasts
from sensorweave.plans.stations.register import complete_stations
from sensorweave.sources.forecasts import VERSION_COLUMNS
from sensorweave.sources.tables import read_table


def observed_temperatures(measurements: DataFrame) -> DataFrame:
    """Return the mean temperature per station and timestamp as the ground truth (``truth``) for forecasts."""
    return measurements.groupBy("station_id", "timestamp").agg(
        F.expr("avg(temperature) AS truth")
    )


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast bias, MAE and RMSE by station type and lead time in whole days.

    Identical forecasts are pre-aggregated before the measurements join, and errors are summed by station
    before the register join, so frequently fetched stations do not skew either join.
    """
    forecast_counts = (
        read_forecasts(spark, data_dir)
        .where("timestamp >= fetched_at")
        .selectExpr(
            "*", "int((timestamp - fetched_at) div INTERVAL 1 DAY) AS lead_days"
        )
        .groupBy("station_id", "timestamp", "lead_days", "temperature")
        .agg(F.expr("count(*) AS forecasts"))
    )
    station_errors = (
        forecast_counts.join(
            observed_temperatures(read_table(spark, data_dir, "measurements")),
            ["station_id", "timestamp"],
        )
        .selectExpr("*", "temperature - truth AS error")
        .groupBy("station_id", "lead_days")
        .agg(
            F.expr("sum(forecasts) AS forecasts"),
            F.expr("sum(forecasts * error) AS errors"),
            F.expr("sum(forecasts * abs(error)) AS absolute_errors"),
            F.expr("sum(forecasts * error * error) AS squared_errors"),
        )
    )
    return (
        station_errors.join(
            complete_stations(read_table(spark, data_dir, "stations")), "station_id"
        )
        .groupBy("station_type", "lead_days")
        .agg(
            F.expr("sum(forecasts) AS forecasts"),
            F.expr("sum(errors) / sum(forecasts) AS bias"),
            F.expr("sum(absolute_errors) / sum(forecasts) AS mae"),
            F.expr("sqrt(sum(squared_errors) / sum(forecasts)) AS rmse"),
        )
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first, last, min and max forecast for each station and timestamp found in multiple documents."""
    version = F.struct(*VERSION_COLUMNS)
    return (
        read_forecasts(spark, data_dir)
        .groupBy("station_id", "timestamp")
        .agg(
            F.expr("count(DISTINCT fetch_id) AS documents"),
            F.min_by("temperature", version).alias("first_temp"),
            F.max_by("temperature", version).alias("last_temp"),
            F.expr("min(temperature) AS min_temp"),
            F.expr("max(temperature) AS max_temp"),
        )
        .where("documents > 1")
    )
