"""Test that queries use their documented sort order, avoid unnecessary scans and run entirely in the JVM."""

import re

import pytest

from sensorweave import queries
from sensorweave.plans.readings import quality
from sensorweave.plans.stations.mapping import read_station_graph
from sensorweave.sources import forecasts
from sensorweave.sources.tables import read_table
from sensorweave.workspace import materialize
from tests.comparing import to_tuples


def _find_scans(plan: str, column: str) -> list[str]:
    """Return the descriptions of scan nodes whose ``ReadSchema`` includes ``column``."""
    return [
        node
        for node in plan.split("\n\n")
        if re.search(rf"ReadSchema: .*\b{column}:", node)
    ]


@pytest.mark.parametrize(
    ("name", "columns", "descending"),
    [
        ("station_stats", ["avg_temp"], True),
        ("warmest_stations", ["avg_temp"], True),
        ("first_readings", ["timestamp", "temperature"], False),
    ],
)
def test_reports_are_sorted(spark, odd_dir, name, columns, descending):
    sort_keys = to_tuples(
        getattr(queries, name)(spark, odd_dir).toArrow().select(columns)
    )
    assert sort_keys == sorted(sort_keys, reverse=descending)


def test_status_filter_does_not_reparse_json(spark, odd_dir, explain):
    parsed_df = forecasts.parse_documents(read_table(spark, odd_dir, "forecast_docs"))
    parse_count = explain(parsed_df).count("from_json(")
    for result_df in (
        forecasts.get_rejected_documents(parsed_df),
        forecasts.readings(parsed_df),
    ):
        assert explain(result_df).count("from_json(") == parse_count


@pytest.mark.parametrize(
    "name", ["rolling_temperature", "hourly_resample", "equipment_weather_asof"]
)
def test_two_pass_time_series_queries_reuse_one_scan(
    spark, odd_dir, executed_plan, name
):
    plan = executed_plan(getattr(queries, name)(spark, odd_dir))
    assert len(re.findall(r"FileScan parquet \[[^]]*\btemperature#", plan)) == 1


def test_rank_limit_is_applied_before_shuffle(spark, odd_dir, explain):
    assert re.search(
        r"row_number\(\), 3, Partial",
        explain(queries.windiest_per_municipality(spark, odd_dir)),
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("municipality_measurand_stats", 1),
    ],
)
def test_station_queries_have_expected_register_scan_count(
    spark, odd_dir, explain, name, scans
):
    assert (
        explain(getattr(queries, name)(spark, odd_dir)).count("stations.parquet")
        == scans
    )


def test_frost_spells_shuffles_non_skewed_days_once(spark, odd_dir, executed_plan):
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?)\)",
        executed_plan(queries.frost_spells(spark, odd_dir)),
    )
    assert (
        len([keys for keys in shuffles if "_slice" in keys or "timestamp" in keys]) == 1
    )


def test_outlier_detection_scans_measurements_twice(
    splitting_spark, odd_dir, explain, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        quality,
        "materialize",
        lambda df, use: plans.append(explain(df)) or materialize(df, use),
    )
    plans.append(explain(queries.peer_temperature_outliers(splitting_spark, odd_dir)))
    assert "".join(plans).count("measurements.parquet") == 2
