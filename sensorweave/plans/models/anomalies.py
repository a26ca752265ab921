"""Anomaly detection for logger readings, based on deviation from each logger's baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.graph import Graph
from sensorweave.operators.regression import LinearFit
from sensorweave.operators.resampling import as_of_join
from sensorweave.operators.skew import join_summary, salted_join
from sensorweave.plans.equipment.context import (
    equipment_graph,
    logger_series,
    series_stations,
)
from sensorweave.plans.readings.quality import MAX_READING_INTERVAL
from sensorweave.series.views import SERIES_KEY
from sensorweave.sources.sinks import replace_table
from sensorweave.sources.tables import read_table
from sensorweave.workspace import materialize, new_scratch_path

# Battery readings track the solar cycle, cabinet readings the air temperature. no_weather flags a missing temperature.
_REGRESSION = LinearFit("value", ["sun_cos", "sun_sin", "air", "no_weather"])
# Shrinkage weight of the mean across a resource's loggers, as an equivalent number of observations.
_PEER_WEIGHT = 12
# Converts the median absolute residual to a standard deviation, assuming normally distributed residuals.
_MEDIAN_TO_SD = 1.4826
# Lower bound on the spread, to avoid division by zero for a logger with constant readings.
_MIN_SPREAD = 1e-3


def score_readings(
    points: DataFrame,
    graph: Graph,
    measurements: DataFrame,
    output: str,
    *,
    threshold: float = 5.0,
) -> DataFrame:
    """Return each point with its ``expected`` value, anomaly ``score`` and ``is_anomaly`` flag.

    The baseline is a per-series regression on time of day and on the air temperature at the series' station,
    as given by the graph. The score is the absolute residual in units of the series' standard deviation,
    which is estimated from a median to be robust to outliers. For series with little history, slopes and
    spread are shrunk towards those of the resource. The fitted model is written to ``{output}/model``.
    """
    features = materialize(
        _add_features(points, graph, measurements), "logger-readings"
    )
    moments = _shrink_to_peer_mean(
        _REGRESSION.moments(features, SERIES_KEY), _REGRESSION.covariances
    )
    coefficients = replace_table(
        _REGRESSION.solve(moments, ridge=1e-3), f"{output}/model/fits"
    )

    fitted = join_summary(
        features, coefficients, SERIES_KEY, "observations", by_size=True
    )
    fitted = fitted.withColumn("expected", _REGRESSION.prediction())
    spreads = fitted.groupBy(*SERIES_KEY).agg(
        F.expr("count(*) AS observations"),
        F.expr(
            f"{_MEDIAN_TO_SD}D * percentile_approx(abs(value - expected), 0.5) AS spread"
        ),
    )
    spreads = replace_table(
        _shrink_to_peer_mean(spreads, ["spread"]).drop("observations"),
        f"{output}/model/spreads",
    )

    score = F.expr(f"abs(value - expected) / greatest(spread, {_MIN_SPREAD}D)")
    model = coefficients.join(spreads, SERIES_KEY)
    return (
        salted_join(
            features,
            model,
            SERIES_KEY,
            skewed_like=coefficients,
            weight="observations",
            by_size=True,
        )
        .withColumn("expected", _REGRESSION.prediction())
        .select(
            *points.columns,
            "station_id",
            "air_temperature",
            "expected",
            score.alias("score"),
        )
        .withColumn("is_anomaly", F.col("score") > threshold)
    )


def _add_features(
    points: DataFrame, graph: Graph, measurements: DataFrame
) -> DataFrame:
    """Add regression features, using each series' lowest ``station_id``. Unmatched series get no weather data."""
    station_lookup = (
        series_stations(graph)
        .groupBy(*SERIES_KEY)
        .agg(F.expr("min(station_id) AS station_id"))
    )
    station_points = salted_join(
        points,
        materialize(station_lookup, "series-homes"),
        SERIES_KEY,
        "left",
        by_size=True,
    )
    station_points = materialize(station_points, "placed-readings")
    return (
        as_of_join(
            station_points,
            measurements,
            ["station_id"],
            "temperature",
            within=MAX_READING_INTERVAL,
        )
        .selectExpr("*", "radians(15 * hour(timestamp) + minute(timestamp) / 4) AS sun")
        .selectExpr(
            *station_points.columns,
            "known.value AS air_temperature",
            "cos(sun) AS sun_cos",
            "sin(sun) AS sun_sin",
            "coalesce(known.value, 0) AS air",
            "double(known IS NULL) AS no_weather",
        )
    )


def _shrink_to_peer_mean(series_stats: DataFrame, columns: list[str]) -> DataFrame:
    """Shrink each series' ``columns`` towards the resource mean, more strongly for series with fewer observations."""
    series_stats = materialize(series_stats, "series-figures")
    peer_means = series_stats.groupBy("resource").agg(
        *(F.expr(f"avg({name}) AS peer_{name}") for name in columns)
    )
    shrunk_columns = {
        name: F.expr(
            f"(observations * {name} + {_PEER_WEIGHT} * peer_{name}) / (observations + {_PEER_WEIGHT})"
        )
        for name in columns
    }
    return (
        salted_join(series_stats, peer_means, ["resource"])
        .withColumns(shrunk_columns)
        .select(*series_stats.columns)
    )


def equipment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every logger reading by its deviation from that logger's baseline."""
    return score_readings(
        logger_series(spark, data_dir).points(),
        equipment_graph(spark, data_dir),
        read_table(spark, data_dir, "measurements"),
        new_scratch_path(spark, "anomalies"),
    )
