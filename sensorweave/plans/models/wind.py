"""Imputation of missing wind speeds from neighbouring readings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.functions.times import hours_between
from sensorweave.operators.regression import LinearFit
from sensorweave.operators.skew import salted_join
from sensorweave.operators.timeline import Timeline
from sensorweave.sources.sinks import replace_table
from sensorweave.sources.tables import read_table
from sensorweave.workspace import materialize, new_scratch_path

# The target and features are centred on each station's mean, so a single model covers all stations.
_FIT = LinearFit("excess_wind", ["wind_before", "wind_after", "excess_rain"])
# Exponential decay time constant: hours for a wind anomaly to fall to 1/e of its initial value.
_DECAY_HOURS = 24.0


@dataclass(frozen=True)
class WindImputation:
    """Wind speed estimates, and their RMSE on the held-out set compared with a station-mean baseline."""

    estimates: DataFrame
    errors: DataFrame


def impute_wind(
    measurements: DataFrame, output: str, *, held_out_hour: int = 12
) -> WindImputation:
    """Impute missing wind speeds, holding out one hour of each day for evaluation.

    Each estimate is the station mean plus a regression on the nearest known wind speeds before and after,
    and the precipitation at that timestamp. Stations with no wind data fall back to the mean across stations.
    Results are written to ``{output}/estimates`` and ``{output}/reports/wind_error``.
    """
    readings = measurements.selectExpr(
        "*", f"if(hour(timestamp) = {held_out_hour:d}, NULL, wind_speed) AS seen"
    )
    features = materialize(_build_features(readings), "wind-instants")

    coefficients = _FIT.solve(
        _FIT.moments(features.where("excess_wind IS NOT NULL"), []), ridge=1e-3
    )
    # Round away floating-point differences caused by summation order, so reruns give identical results.
    estimate = F.round(
        F.greatest(F.col("usual_wind") + F.zeroifnull(_FIT.prediction()), F.lit(0.0)), 4
    )
    estimates = replace_table(
        features.where("excess_wind IS NULL")
        .withColumn("solution", coefficients.selectExpr("struct(*)").scalar())
        .select("*", "solution.*")
        .select(
            "station_id",
            "timestamp",
            "actual",
            estimate.alias("estimate"),
            "usual_wind",
        ),
        f"{output}/estimates",
    )
    metrics = estimates.selectExpr(
        "count(actual) AS held_out",
        "sqrt(avg(pow(estimate - actual, 2))) AS rmse",
        "sqrt(avg(pow(usual_wind - actual, 2))) AS rmse_of_station_mean",
    )
    return WindImputation(
        estimates.drop("usual_wind"),
        replace_table(metrics, f"{output}/reports/wind_error"),
    )


def _build_features(readings: DataFrame) -> DataFrame:
    """Build the features for each station and timestamp.

    To prevent data leakage, wind features use only ``seen``; held-out values appear only in ``actual``.
    """
    station_means = readings.groupBy("station_id").agg(
        F.expr("avg(seen) AS usual_wind"), F.expr("avg(precipitation) AS usual_rain")
    )
    global_mean_wind = station_means.selectExpr("coalesce(avg(usual_wind), 0)").scalar()
    station_means = station_means.withColumn(
        "usual_wind", F.coalesce("usual_wind", global_mean_wind)
    )
    timeline = Timeline(
        readings,
        ["station_id"],
        F.expr("avg(wind_speed) AS actual"),
        F.expr("avg(precipitation) AS rain"),
        F.expr("avg(seen) AS seen"),
    )
    with_neighbours = timeline.with_nearest(F.isnotnull("seen"))
    return salted_join(
        with_neighbours, station_means, ["station_id"], skewed_like=readings
    ).select(
        "station_id",
        "timestamp",
        "actual",
        "usual_wind",
        F.expr("seen - usual_wind AS excess_wind"),
        F.expr("coalesce(rain - usual_rain, 0) AS excess_rain"),
        _decayed_wind_anomaly("before").alias("wind_before"),
        _decayed_wind_anomaly("after").alias("wind_after"),
    )


def _decayed_wind_anomaly(neighbour_col: str) -> Column:
    gap_hours = F.abs(hours_between(f"{neighbour_col}.timestamp", "timestamp"))
    return F.zeroifnull(
        F.expr(f"{neighbour_col}.seen - usual_wind") * F.exp(-gap_hours / _DECAY_HOURS)
    )


def wind_speed_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wind speed estimates for missing values and for the noon hour, which is held out for evaluation."""
    return impute_wind(
        read_table(spark, data_dir, "measurements"), new_scratch_path(spark, "wind")
    ).estimates
