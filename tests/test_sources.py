"""Tests for forecast JSON, register CSV and SQL database sources. The malformed inputs are synthetic."""

import os
import uuid
from datetime import timezone

import pytest

from sensorweave import queries
from sensorweave.plans.stations.deliveries import parse_deliveries
from sensorweave.plans.stations.register import read_register
from sensorweave.series import aggregates
from sensorweave.sources import forecasts
from sensorweave.sources.tables import columns_of, read_table
from tests import odd_rows
from tests.building import block, march, payload, step, table
from tests.comparing import to_tuples, sorted_rows

HEADER = ",".join(columns_of("stations"))


def _parse_payloads(spark, payloads):
    documents = [(n, "A", march(8), text) for n, text in enumerate(payloads)]
    return forecasts.parse_documents(table(spark, "forecast_docs", documents))


def test_parse_documents_assigns_validation_status(spark):
    strict_json_cases = [
        ('{"properties": {"timeseries": [],}}', "not_json"),
        ('{"properties": {"timeseries": []}, "x": NaN}', "not_json"),
        ('{"properties": {"timeseries": []}, "x": "a\tb"}', "not_json"),
        ('{"properties": {"timeseries": []}} // fine', "not_json"),
        ('{"x": 1, "x": 2, "properties": {"timeseries": []}}', "ok"),
    ]
    payloads, statuses = zip(*odd_rows.DOCUMENTS, *strict_json_cases)
    parsed_df = _parse_payloads(spark, payloads)
    actual = [
        status for _, status in sorted_rows(parsed_df.select("fetch_id", "status"))
    ]
    assert list(zip(payloads, actual)) == list(zip(payloads, statuses))
    assert sorted_rows(
        forecasts.get_rejected_documents(parsed_df).select("fetch_id", "payload")
    ) == [(n, text) for n, text in enumerate(payloads) if statuses[n] != "ok"]


def test_parses_mistyped_blocks_alongside_duplicate_keys(spark):
    steps = [
        step(march(8), next_6_hours=[], next_1_hours={"a": 1, "b": 2, **block(0.4)}),
        step(march(9), next_1_hours='{"details": {"precipitation_amount": 7}}'),
    ]
    readings = forecasts.readings(
        _parse_payloads(spark, [payload(*steps).replace('"b"', '"a"')])
    )
    assert sorted_rows(readings.select("step_no", "precipitation")) == [
        (1, 0.4),
        (2, None),
    ]


def test_precipitation_falls_back_only_when_hourly_block_is_missing(spark):
    cases = [
        ({"next_1_hours": block(0.4), "next_6_hours": block(6)}, 0.4),
        ({"next_1_hours": block(0), "next_6_hours": block(6)}, 0.0),
        ({"next_1_hours": {"details": {}}, "next_6_hours": block(6)}, None),
        ({"next_1_hours": block(None), "next_6_hours": block(6)}, None),
        ({"next_1_hours": None, "next_6_hours": block(3)}, 0.5),
        ({"next_6_hours": {"details": {}}}, None),
        ({"next_6_hours": block(0.9)}, 0.1),
        ({"next_6_hours": block(1.5)}, 0.2),
        ({"next_6_hours": block(2.7)}, 0.5),
        ({}, None),
    ]
    readings = forecasts.readings(
        _parse_payloads(
            spark, [payload(*(step(march(8), **blocks) for blocks, _ in cases))]
        )
    )
    assert [
        rain for _, rain in sorted_rows(readings.select("step_no", "precipitation"))
    ] == [rain for _, rain in cases]


def test_step_missing_temperature_is_dropped_without_renumbering(spark):
    document = payload(step(march(9, 1), None, 5), step(march(9, 2), 0, None))
    readings = forecasts.readings(_parse_payloads(spark, [document])).select(
        "step_no", "timestamp", "temperature", "wind_speed"
    )
    assert to_tuples(readings) == [(2, march(9, 2), 0.0, None)]


def test_reads_documents_from_json_files(spark, tmp_path):
    json_path = tmp_path / "station_id=007" / "morning.json"
    json_path.parent.mkdir()
    json_path.write_text(payload(step(march(10)), indent=2))
    (json_path.parent / "notes.txt").write_text("not a document")
    fetched_at = march(9, 2.5).replace(tzinfo=timezone.utc).timestamp()
    os.utime(json_path, (fetched_at, fetched_at))
    documents = forecasts.read_documents(spark, str(tmp_path), "json")
    assert to_tuples(documents.drop("fetch_id")) == [
        ("007", march(9, 2.5), json_path.read_text())
    ]


def test_parse_deliveries_assigns_rejection_reasons(spark):
    texts = [line for line, _ in odd_rows.LINES]
    lines = table(
        spark,
        "station_lines",
        [(n, "f.csv", march(8), line) for n, line in enumerate([*texts, "", HEADER])],
    )
    parsed = sorted_rows(parse_deliveries(lines).drop("file_name", "issued_at"))
    assert [(row[1], row[-1]) for row in parsed] == odd_rows.LINES
    assert parsed[2][2:-1] == ("N2", 'a, "b"', None, 1.0, 2.0, "x", 3, 4)
    assert parsed[4][2:-1] == ("N4", "ends\\", "#", 7.5, -0.25, "NULL", 1, 85)


def test_register_files_are_read_verbatim(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f'{HEADER}\n007," Ø, ""x""\n\\","",60.5,"",,7,1950\n', encoding="utf-8"
    )
    register = read_register(spark, str(tmp_path), "csv")
    assert to_tuples(register) == [
        ("007", ' Ø, "x"\n\\', "", 60.5, None, None, 7, 1950)
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (f"{HEADER}\nA,,,north,,,,\n", "cannot read latitude from: north"),
        (f"{HEADER}\nA,too few\n", "MALFORMED"),
        (
            f"{HEADER.replace('latitude,longitude', 'longitude,latitude')}\nA,,,1,2,,,\n",
            "header does not conform",
        ),
    ],
)
def test_read_register_raises_on_malformed_csv(spark, tmp_path, content, complaint):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_register(spark, str(tmp_path), "csv").collect()


@pytest.fixture(scope="module")
def measurements(spark):
    times = [
        march(9, 2.5, 1),
        march(15, 0, -1),
        march(15),
        march(15),
        march(21, 12),
        march(22),
    ]
    rows = [
        (key, time, float(n), n or None, None)
        for n, time in enumerate(times)
        for key in ("Å", "Å ", "å")
    ]
    return table(spark, "measurements", rows)


def _aggregate_summaries(view, selection, interval):
    metrics = {
        **aggregates.VALUE_STATS,
        "first": aggregates.FIRST_TIME,
        "last": aggregates.LAST_TIME,
    }
    summaries = view.summaries(metrics.values(), selection, interval)
    return summaries.groupBy("resource", "id", *["period_start"] * bool(interval)).agg(
        *aggregates.merge_partials(metrics)
    )
