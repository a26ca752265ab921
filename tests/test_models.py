"""Test that models outperform their baselines on held-out data, avoid data leakage and are reproducible."""

import math
from collections import Counter
from random import Random

import numpy
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from sensorweave import queries
from sensorweave.equivalent_sql import load_sql
from sensorweave.graph import DeliveredGraph
from sensorweave.operators.regression import LinearFit
from sensorweave.plans.forecasts.ingest import read_forecasts
from sensorweave.plans.models.anomalies import score_readings
from sensorweave.plans.models.climate import (
    classify_station_types,
    build_station_profiles,
)
from sensorweave.plans.models.forecast_bias import BiasModel, correct_forecasts
from sensorweave.plans.models.wind import impute_wind
from sensorweave.sources.tables import read_table
from tests.building import march, station, table
from tests.comparing import assert_same_rows, to_tuples, run_sql, sorted_rows


@pytest.fixture
def register(spark, sample_dir):
    return read_table(spark, sample_dir, "stations")


@pytest.fixture
def measurements(spark, sample_dir):
    return read_table(spark, sample_dir, "measurements")


def test_grouped_linear_fit_matches_numpy_least_squares(spark):
    rng = Random(1)
    fit = LinearFit("y", ["a", "b", "c"])
    samples = [[rng.gauss(60, 5) for _ in range(4)] for _ in range(30)]
    rows = [("free", *row) for row in samples]
    rows += [("constant", a, 0.1, c, y) for a, _, c, y in samples]
    rows += [("dependent", a, b, a - 2 * b, y) for a, b, _, y in samples]
    fitted_df = fit.solve(
        fit.moments(
            table(spark, "key string, a double, b double, c double, y double", rows),
            ["key"],
        )
    )
    ((key, *coefficients),) = to_tuples(
        fitted_df.select("key", "intercept", "slope_a", "slope_b", "slope_c")
    )
    expected, *_ = numpy.linalg.lstsq(
        [[1, *row[:3]] for row in samples], [row[3] for row in samples]
    )
    assert (key, coefficients) == ("free", pytest.approx(list(expected)))


def test_climate_clusters_are_compact_and_independent_of_partitioning(
    spark, sample_dir
):
    result_df = queries.climate_clusters(spark, sample_dir)
    profiles_sql = """
        SELECT station_id, avg(temperature) AS avg_temp, stddev_pop(temperature) AS sd_temp, avg(wind_speed) AS avg_wind
        FROM measurements GROUP BY ALL HAVING count(*) >= 48 AND avg_wind IS NOT NULL"""
    assert_same_rows(result_df.drop("cluster"), run_sql(sample_dir, profiles_sql))

    rows = numpy.array([row[1:] for row in to_tuples(result_df)])
    features = (rows[:, :3] - rows[:, :3].mean(0)) / rows[:, :3].std(0)
    clusters = rows[:, 3].astype(int)
    assert set(clusters) == set(range(5))
    centroids = numpy.array(
        [features[clusters == cluster].mean(0) for cluster in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == clusters
    ).mean() >= 0.95
    assert ((features - centroids[clusters]) ** 2).sum() <= (features**2).sum() / 2

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.adaptive.enabled", "false")
    other_session.conf.set("spark.sql.shuffle.partitions", "7")
    assert_same_rows(queries.climate_clusters(other_session, sample_dir), result_df)


def test_kmeans_uses_multiple_partitions_for_small_input(spark, odd_dir, monkeypatch):
    partition_counts, fit = [], KMeans._fit
    monkeypatch.setattr(
        KMeans,
        "_fit",
        lambda self, df: partition_counts.append(df.rdd.getNumPartitions())
        or fit(self, df),
    )
    queries.climate_clusters(spark, odd_dir)
    assert partition_counts == [16]


def test_station_classifier_beats_baseline_without_label_leakage(
    register, measurements, tmp_path
):
    result = classify_station_types(register, measurements, str(tmp_path / "true"))
    held_out = [
        (label, predicted)
        for _, label, predicted in to_tuples(result.predictions)
        if label
    ]
    error_count = sum(label != predicted for label, predicted in held_out)
    assert (
        error_count
        <= (len(held_out) - max(Counter(label for label, _ in held_out).values())) / 2
    )
    assert to_tuples(result.accuracy) == [
        (len(held_out), pytest.approx(1 - error_count / len(held_out)))
    ]

    perturbed_label = F.expr(
        "if(right(station_id, 1) IN ('0', '5'), 'urban', station_type)"
    )
    classify_station_types(
        register.withColumn("station_type", perturbed_label),
        measurements,
        str(tmp_path / "misled"),
    )
    scored_df = PipelineModel.load(str(tmp_path / "misled" / "model")).transform(
        build_station_profiles(measurements)
    )
    assert set(to_tuples(result.predictions.drop("label"))) < set(
        to_tuples(scored_df.select("station_id", "predicted"))
    )


def test_station_classifier_handles_single_class_training_data(spark, tmp_path):
    register_df = table(spark, "stations", [station("A", station_type="Urban")])
    readings_df = table(
        spark,
        "measurements",
        [(key, march(8, n), n, None, None) for key in "AB" for n in range(48)],
    )
    assert to_tuples(
        classify_station_types(register_df, readings_df, str(tmp_path)).predictions
    ) == [("B", None, "urban")]


def test_bias_correction_trains_only_on_data_before_cutoff(
    spark, sample_dir, register, measurements, tmp_path
):
    forecasts = read_forecasts(spark, sample_dir)
    result = correct_forecasts(
        forecasts, measurements, register, march(25), str(tmp_path / "true")
    )
    held_out_sql = f"""
        SELECT fetch_id, timestamp, station_id, last(temperature ORDER BY step_no) AS raw_temp
        FROM ({load_sql("forecast_readings")}) WHERE fetched_at >= '2025-03-25' GROUP BY ALL"""
    assert_same_rows(
        result.forecasts.drop("corrected_temp"), run_sql(sample_dir, held_out_sql)
    )
    metrics_sql = """
        SELECT count(*) AS forecasts, avg(abs(raw_temp - t)) AS mae_before, avg(abs(corrected_temp - t)) AS mae_after
        FROM result JOIN (SELECT station_id, timestamp, avg(temperature) AS t FROM measurements GROUP BY ALL)
        USING (station_id, timestamp)"""
    assert_same_rows(
        result.errors, run_sql(sample_dir, metrics_sql, result=result.forecasts)
    )
    ((_, mae_before, mae_after),) = to_tuples(result.errors)
    assert mae_after < 0.7 * mae_before

    perturbed_df = measurements.withColumn(
        "temperature", F.expr("if(timestamp < '2025-03-25', temperature, 99)")
    )
    correct_forecasts(
        forecasts, perturbed_df, register, march(25), str(tmp_path / "other")
    )
    loaded_model = BiasModel.load(spark, str(tmp_path / "other" / "model"))
    assert_same_rows(
        loaded_model.correct(result.forecasts.drop("corrected_temp")), result.forecasts
    )


def test_bias_correction_is_noop_without_training_data(spark, odd_dir):
    corrected_df = queries.forecast_bias_correction(spark, odd_dir, cutoff=march(1))
    assert set(to_tuples(corrected_df.selectExpr("corrected_temp - raw_temp"))) == {
        (0.0,)
    }


def test_wind_imputation_beats_station_mean_without_leakage(
    sample_dir, measurements, tmp_path
):
    result = impute_wind(measurements, str(tmp_path / "true"))
    actuals_sql = "SELECT station_id, timestamp, avg(wind_speed) AS actual FROM measurements GROUP BY ALL"
    expected_sql = f"FROM ({actuals_sql}) WHERE actual IS NULL OR hour(timestamp) = 12"
    assert_same_rows(
        result.estimates.drop("estimate"), run_sql(sample_dir, expected_sql)
    )
    metrics_sql = f"""
        SELECT sqrt(avg((estimate - actual) ** 2)), sqrt(avg((mean - actual) ** 2)),
               bool_and(coalesce(isfinite(estimate) AND estimate >= 0, false))
        FROM result
        LEFT JOIN (SELECT station_id, avg(actual) AS mean FROM ({actuals_sql}) WHERE hour(timestamp) <> 12 GROUP BY ALL)
        USING (station_id)"""
    ((rmse, baseline_rmse, all_valid),) = to_tuples(
        run_sql(sample_dir, metrics_sql, result=result.estimates)
    )
    assert all_valid and rmse < 0.7 * baseline_rmse
    assert result.errors.first().rmse == pytest.approx(rmse)

    perturbed_df = measurements.withColumn(
        "wind_speed", F.expr("wind_speed + if(hour(timestamp) = 12, 50, 0)")
    )
    perturbed_result = impute_wind(perturbed_df, str(tmp_path / "other"))
    assert_same_rows(
        perturbed_result.estimates.drop("actual"), result.estimates.drop("actual")
    )


def test_wind_imputation_defaults_to_zero_without_wind_data(spark, tmp_path):
    readings_df = table(spark, "measurements", [("A", march(8), 1.0, None, None)])
    assert to_tuples(impute_wind(readings_df, str(tmp_path)).estimates) == [
        ("A", march(8), None, 0.0)
    ]


def test_anomaly_detection_flags_fault_but_not_ambient_temperature_drop(
    spark, tmp_path
):
    rng, hours = Random(1), range(240)
    air_temps = [-25.0 if 100 <= hour < 104 else rng.gauss(0, 2) for hour in hours]
    cabinet_temps = [
        8 + air_temps[hour] + math.sin(hour * math.pi / 12) + rng.gauss(0, 0.1)
        for hour in hours
    ]
    cabinet_temps[50] += 2
    points = [("heat", "L", march(8, hour), cabinet_temps[hour]) for hour in hours] + [
        ("heat", "unlinked", march(8), 5.0)
    ]
    triples = [("s", "installedAt", "wx:A", "iri"), ("s", "hasTimeseries", "n", "iri")]
    triples += [
        ("n", "hasExternalId", "L", "string"),
        ("n", "hasResource", "heat", "string"),
    ]
    scored_df = score_readings(
        table(
            spark,
            "resource string, id string, timestamp timestamp_ntz, value double",
            points,
        ),
        DeliveredGraph(
            table(spark, "s string, p string, o string, o_type string", triples)
        ),
        table(
            spark,
            "measurements",
            [("A", march(8, hour), air_temps[hour], None, None) for hour in hours],
        ),
        str(tmp_path),
    )
    flags = sorted_rows(scored_df.select("is_anomaly", "id", "timestamp"))
    assert [flag for flag, *_ in flags] == [False] * 240 + [True]
    assert flags[-1] == (True, "L", march(8, 50))
