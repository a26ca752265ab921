"""Bias correction of temperature forecasts using historical forecast errors."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.functions.times import time_literal
from sensorweave.operators.regression import LinearFit
from sensorweave.operators.skew import salted_join
from sensorweave.plans.forecasts.accuracy import observed_temperatures
from sensorweave.plans.forecasts.ingest import read_forecasts
from sensorweave.sources.sinks import replace_table
from sensorweave.sources.tables import read_table
from sensorweave.workspace import materialize, new_scratch_path

# Forecast models smooth the terrain, so their error grows with station elevation.
_ELEVATION_REGRESSION = LinearFit("bias", ["km"])
# Number of forecasts at which a station's mean error and the elevation trend get equal weight.
_TRUST_AFTER = 10
# Clip errors to this magnitude; larger ones are sensor spikes rather than forecast errors.
_MAX_ERROR = 10.0
# Round away floating-point differences caused by summation order, so reruns give identical results.
_DIGITS = 6


@dataclass(frozen=True)
class BiasModel:
    """Forecast bias (forecast minus observed): per station in ``stations``, with ``fallback`` for all others."""

    stations: DataFrame
    fallback: DataFrame

    @classmethod
    def train(cls, errors: DataFrame, register: DataFrame, path: str) -> BiasModel:
        """Train on the ``station_id`` and ``error`` columns and save the model to ``path``.

        A station's bias is its mean error shrunk towards an elevation-based estimate, more strongly for
        stations with fewer forecasts. Stations with no forecasts use the elevation-based estimate alone.
        """
        elevations = (
            register.selectExpr("station_id", "elevation_m / 1000 AS km")
            .dropna()
            .distinct()
        )
        error_stats = errors.groupBy("station_id").agg(
            F.expr("count(*) AS forecasts"),
            F.expr(f"avg(greatest(-{_MAX_ERROR}, least({_MAX_ERROR}, error))) AS bias"),
        )
        stations = materialize(
            error_stats.join(elevations, "station_id", "full"), "station-errors"
        )
        global_bias = stations.selectExpr(
            f"round(coalesce(avg(bias), 0), {_DIGITS}) AS bias"
        )
        fallback = replace_table(global_bias, f"{path}/fallback")
        coefficients = _ELEVATION_REGRESSION.solve(
            _ELEVATION_REGRESSION.moments(stations.dropna(), []), ridge=0.01
        )
        biases = (
            stations.withColumn(
                "line", coefficients.selectExpr("struct(intercept, slope_km)").scalar()
            )
            .select("*", "line.*")
            .withColumn(
                "expected",
                F.coalesce(_ELEVATION_REGRESSION.prediction(), fallback.scalar()),
            )
            .withColumn("trust", F.expr(f"forecasts / (forecasts + {_TRUST_AFTER})"))
            .selectExpr(
                "station_id",
                f"round(expected + coalesce((bias - expected) * trust, 0), {_DIGITS}) AS bias",
            )
        )
        return cls(replace_table(biases, f"{path}/stations"), fallback)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BiasModel:
        """Load a saved model from ``path``."""
        return cls(
            spark.read.parquet(f"{path}/stations"),
            spark.read.parquet(f"{path}/fallback"),
        )

    def correct(self, forecasts: DataFrame) -> DataFrame:
        """Add ``corrected_temp`` to rows with ``station_id`` and ``raw_temp``."""
        corrected_temp = F.col("raw_temp") - F.coalesce("bias", self.fallback.scalar())
        joined = salted_join(forecasts, self.stations, ["station_id"], "left")
        return joined.select(*forecasts.columns, corrected_temp.alias("corrected_temp"))


@dataclass(frozen=True)
class BiasCorrection:
    """Corrected forecasts, and the MAE before and after correction for those with a matching observation."""

    forecasts: DataFrame
    errors: DataFrame


def correct_forecasts(
    readings: DataFrame,
    measurements: DataFrame,
    register: DataFrame,
    cutoff: datetime,
    output: str,
) -> BiasCorrection:
    """Train a bias model on data before ``cutoff`` and correct the forecasts fetched at or after it.

    The model is saved to ``{output}/model`` and the error metrics to ``{output}/reports/forecast_error``.
    """
    forecasts = readings.groupBy(
        "fetch_id", "timestamp", "station_id", "fetched_at"
    ).agg(F.expr("max_by(temperature, step_no) AS raw_temp"))
    with_truth = forecasts.join(
        observed_temperatures(measurements), ["station_id", "timestamp"], "left"
    )
    with_truth = materialize(with_truth, "checked-forecasts")

    training = with_truth.where(F.col("timestamp") < time_literal(cutoff)).where(
        "truth IS NOT NULL"
    )
    model = BiasModel.train(
        training.selectExpr("station_id", "raw_temp - truth AS error"),
        register,
        f"{output}/model",
    )
    corrected = model.correct(
        with_truth.where(F.col("fetched_at") >= time_literal(cutoff))
    )
    metrics = corrected.selectExpr(
        "count(truth) AS forecasts",
        "avg(abs(raw_temp - truth)) AS mae_before",
        "avg(abs(corrected_temp - truth)) AS mae_after",
    )
    return BiasCorrection(
        corrected.select(
            "fetch_id", "timestamp", "station_id", "raw_temp", "corrected_temp"
        ),
        replace_table(metrics, f"{output}/reports/forecast_error"),
    )


def forecast_bias_correction(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = datetime(2025, 3, 25)
) -> DataFrame:
    """Return the temperature forecasts fetched at or after ``cutoff``, bias-corrected using earlier errors."""
    measurements, register = (
        read_table(spark, data_dir, name) for name in ("measurements", "stations")
    )
    output = new_scratch_path(spark, "forecast-bias")
    return correct_forecasts(
        read_forecasts(spark, data_dir), measurements, register, cutoff, output
    ).forecasts
