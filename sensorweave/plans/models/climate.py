"""Station climate models: lapse rate regression, climate clustering and station type classification."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StandardScaler,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.functions.names import lower_case
from sensorweave.operators.regression import LinearFit
from sensorweave.operators.skew import salted_join
from sensorweave.plans.stations.register import complete_stations
from sensorweave.sources.folders import Folder
from sensorweave.sources.sinks import replace_table, with_reading_date
from sensorweave.sources.tables import read_table
from sensorweave.workspace import cached, materialize, new_scratch_path

STATION_TYPES = ["coastal", "mountain", "urban"]
# Two days of hourly readings; with fewer, a station's averages are not representative.
MIN_READINGS = 48

_TYPE_FEATURES = ["avg_temp", "sd_temp", "daily_swing", "avg_wind", "avg_precipitation"]
_CLIMATE_FEATURES = ["avg_temp", "sd_temp", "avg_wind"]
_SEED = 1


def build_station_profiles(measurements: DataFrame) -> DataFrame:
    """Compute aggregate features for each station with at least ``MIN_READINGS`` readings.

    ``daily_swing`` is the amplitude of the diurnal temperature cycle, which is smaller near the sea.
    """
    return (
        measurements.selectExpr("*", "radians(15 * hour(timestamp)) AS sun")
        .groupBy("station_id")
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("avg(temperature) AS avg_temp"),
            F.expr("stddev_pop(temperature) AS sd_temp"),
            F.expr(
                "2 * hypot(covar_pop(temperature, cos(sun)), covar_pop(temperature, sin(sun))) AS daily_swing"
            ),
            F.expr("avg(wind_speed) AS avg_wind"),
            F.expr("avg(precipitation) AS avg_precipitation"),
        )
        .where(f"readings >= {MIN_READINGS}")
        .drop("readings")
    )


def temperature_lapse_model(
    spark: SparkSession, data_dir: str, *, min_stations: int = 10
) -> DataFrame:
    """Fit a daily linear regression of station mean temperature on elevation (km) and latitude (degrees north)."""
    regression = LinearFit("temperature", ["km", "latitude"])
    stations = complete_stations(read_table(spark, data_dir, "stations"))
    readings = with_reading_date(read_table(spark, data_dir, "measurements"))
    observations = (
        readings.groupBy("station_id", "reading_date")
        .agg(F.expr("avg(temperature) AS temperature"))
        .join(
            stations.selectExpr("station_id", "elevation_m / 1000 AS km", "latitude"),
            "station_id",
        )
    )
    daily_fits = regression.solve(
        regression.moments(observations, ["reading_date"]).where(
            F.col("observations") >= min_stations
        )
    )
    # Compute RMSE from the residuals; deriving it from the moments loses half the significant digits on a close fit.
    residual = F.col("temperature") - regression.prediction()
    return (
        salted_join(observations, daily_fits, ["reading_date"], skewed_like=readings)
        .groupBy(
            "reading_date", "observations", "intercept", "slope_km", "slope_latitude"
        )
        .agg(F.sqrt(F.avg(residual * residual)))
        .toDF("reading_date", "stations", "intercept", "per_km", "per_degree", "rmse")
    )


def climate_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 5, partitions: int = 16
) -> DataFrame:
    """Cluster stations into local climates (five by default) using k-means on temperature and wind features.

    Training uses ``partitions`` tasks regardless of data size. The random seeding depends only on that count.
    """
    profiles = build_station_profiles(
        read_table(spark, data_dir, "measurements")
    ).where("avg_wind IS NOT NULL")
    profiles = materialize(
        profiles.select("station_id", *_CLIMATE_FEATURES), "climate-profiles"
    )
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0))

    # K-means initialisation samples each partition. For reproducible results, round the averages and
    # fix the partitioning and row order so that none of them depend on the input splits.
    rounded = {f"steady_{name}": F.round(name, 6) for name in _CLIMATE_FEATURES}
    features = VectorAssembler(inputCols=list(rounded), outputCol="unscaled").transform(
        profiles.withColumns(rounded)
    )
    stages = [
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        KMeans(k=clusters, seed=_SEED, maxIter=50, tol=0.01, predictionCol="cluster"),
    ]
    with cached(
        features.repartition(partitions, "station_id").sortWithinPartitions(
            "station_id"
        )
    ) as training:
        model = Pipeline(stages=stages).fit(training)
    return model.transform(features).select(*profiles.columns, "cluster")


@dataclass(frozen=True)
class TypeClassification:
    """Predictions for held-out and unlabelled stations, and accuracy on the held-out set."""

    predictions: DataFrame
    accuracy: DataFrame


def classify_station_types(
    register: DataFrame, measurements: DataFrame, output: str
) -> TypeClassification:
    """Train a station type classifier on the readings, holding out stations whose id ends in 0 or 5.

    The model is saved to ``{output}/model``; ``PipelineModel.load`` returns a transformer that adds ``predicted``
    to the output of :func:`build_station_profiles`. Accuracy is written to ``{output}/reports/accuracy``.
    """
    labels = register.select("station_id", lower_case("station_type").alias("label"))
    labels = labels.where(F.col("label").isin(STATION_TYPES)).distinct()
    profiles = materialize(
        build_station_profiles(measurements).join(labels, "station_id", "left"),
        "type-profiles",
    )
    is_training = F.expr("label IS NOT NULL AND right(station_id, 1) NOT IN ('0', '5')")
    model = _fit_type_classifier(profiles.where(is_training))
    Folder(register.sparkSession, f"{output}/model").claim("model")
    model.write().overwrite().save(f"{output}/model")

    predictions = model.transform(profiles.where(~is_training)).select(
        "station_id", "label", "predicted"
    )
    accuracy = predictions.selectExpr(
        "count(label) AS held_out", "avg(int(label = predicted)) AS accuracy"
    )
    return TypeClassification(
        predictions, replace_table(accuracy, f"{output}/reports/accuracy")
    )


def _fit_type_classifier(training: DataFrame) -> PipelineModel:
    """Fit a Gaussian naive Bayes classifier, which trains in one pass with no random initialisation."""
    stats = training.selectExpr(
        "sort_array(collect_set(label)) AS types",
        *(f"coalesce(avg({name}), 0) AS {name}" for name in _TYPE_FEATURES),
        f"{' + '.join(f'coalesce(var_pop({name}), 0)' for name in _TYPE_FEATURES)} AS spread",
    ).first()
    if len(stats.types) < 2 or not stats.spread:
        default_label = (stats.types or STATION_TYPES)[0]
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, '{default_label}' AS predicted FROM __THIS__"
                )
            ]
        )

    impute_sql = ", ".join(
        f"coalesce({name}, {stats[name]}D) AS filled_{name}" for name in _TYPE_FEATURES
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {impute_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"filled_{name}" for name in _TYPE_FEATURES],
            outputCol="features",
        ),
        NaiveBayes(modelType="gaussian", labelCol="type_no"),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=stats.types),
    ]
    label_index = F.array_position(F.lit(stats.types), F.col("label")) - 1
    return Pipeline(stages=stages).fit(training.withColumn("type_no", label_index))


def station_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the type of unlabelled and held-out stations from their readings."""
    register, measurements = (
        read_table(spark, data_dir, name) for name in ("stations", "measurements")
    )
    return classify_station_types(
        register, measurements, new_scratch_path(spark, "station-types")
    ).predictions
