"""Test that jobs maintaining tables are idempotent, handle out-of-order runs and recover from interruptions."""

import logging
import os
from collections import Counter

import pytest

from sensorweave.plans.equipment.upkeep import AccumulatedGraph
from sensorweave.plans.forecasts.incremental import (
    IncrementalForecastLoader,
    MergedMeasurements,
)
from sensorweave.plans.forecasts.ingest import check_documents, ingest_forecasts
from sensorweave.plans.forecasts.report import run_coastal_report
from sensorweave.plans.stations.deliveries import StoredRegister, load_deliveries
from sensorweave.plans.stations.graph_jobs import GraphStore, build_station_graph
from sensorweave.plans.stations.mapping import NS, station_graph
from sensorweave.sources.forecasts import read_documents
from sensorweave.sources.tables import columns_of
from tests.building import march, payload, station, step, table, write_file
from tests.comparing import assert_same_rows, to_tuples, sorted_rows
from tests.stopping import stop_before_mark

# The malformed payload is synthetic test data.
DOCUMENTS = [
    (1, "A", march(8), payload(step(march(10), 1.0), step(march(11), 2.0))),
    (2, "B", march(8), "{broken"),
    (3, "A", march(9), payload(step(march(11), 3.0), step(march(11), 6.0, None))),
]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def landed(tmp_path):
    """Write the forecast documents and station register, and return their paths."""
    write_file(tmp_path / "documents" / "1.parquet", "forecast_docs", DOCUMENTS)
    write_file(
        tmp_path / "register.parquet",
        "stations",
        [station("A"), station("B", elevation_m=None)],
    )
    return str(tmp_path / "documents"), str(tmp_path / "register.parquet")


def test_ingest_overwrites_only_its_own_tables(spark, landed, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not the job's")
    ingest_forecasts(spark, landed[0], str(tmp_path))
    result = ingest_forecasts(spark, landed[0], str(tmp_path))
    assert sorted(row[2] for row in to_tuples(result.measurements)) == [1, 2, 3, 6]
    assert to_tuples(result.quarantine) == [(*DOCUMENTS[1], "not_json")]
    assert sorted_rows(result.counts) == [
        (None, 3, 1, 4),
        ("A", 2, 0, 4),
        ("B", 1, 1, 0),
    ]
    assert to_tuples(result.summary) == [(4, march(10), march(11))]
    assert to_tuples(result.warmest) == [("A", 3, 1, 6)]
    assert unrelated_file.exists()


def test_check_documents_quarantines_invalid_documents(spark, output):
    check_documents(table(spark, "forecast_docs", DOCUMENTS), output)
    assert to_tuples(spark.read.parquet(f"{output}/quarantine")) == [
        (*DOCUMENTS[1], "not_json")
    ]


def test_interrupted_load_recovers_without_data_loss_or_duplicates(spark, output):
    docs_df = table(spark, "forecast_docs", DOCUMENTS)
    loader = IncrementalForecastLoader(spark, output)
    assert loader.load(docs_df.where("fetch_id = 1")) == 1
    with stop_before_mark("complete-2"):
        loader.load(docs_df)
    assert loader.readings().count() == 2

    restarted = IncrementalForecastLoader(spark, output)
    assert [
        restarted.load(docs_df),
        restarted.load(docs_df, 1),
        restarted.load(docs_df),
    ] == [2, 1, 3]
    assert sorted_rows(restarted.readings().select("fetch_id", "load_no")) == [
        (1, 1),
        (1, 1),
        (3, 2),
        (3, 2),
    ]
    assert to_tuples(restarted.quarantine().select("fetch_id", "load_no")) == [(2, 2)]


def test_older_forecast_does_not_overwrite_newer(spark, output):
    unchanged_row = ("A", march(12), 9.0, 9.0, 9.0)
    existing_df = table(
        spark, "measurements", [("A", march(11), 9.0, 9.0, 9.0), unchanged_row] * 2
    )
    docs_df = table(spark, "forecast_docs", DOCUMENTS)
    with stop_before_mark("measurements/_merges/merged-1"):
        MergedMeasurements(existing_df, output).merge(docs_df.where("fetch_id > 1"))
    merged = MergedMeasurements(existing_df, output)
    merged.merge(docs_df.where("fetch_id < 3"))
    assert sorted_rows(merged.read()) == [
        ("A", march(10), 1.0, 2.0, None, 1),
        ("A", march(11), 6.0, None, None, 3),
        (*unchanged_row, None),
        (*unchanged_row, None),
    ]
    assert merged.quarantine.read().count() == 1


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_merge_preserves_unmatched_duplicates_and_null_keys(request, session, output):
    spark = request.getfixturevalue(session)
    unmatched = [
        (None, march(10), 9.0, None, None),
        ("A", None, 9.0, None, None),
        ("A", march(10, 1), None, 9.0, 9.0),
    ]
    matched = [("A", march(10), float(n), None, None) for n in range(9)] + [
        ("B", march(10), 9.0, 9.0, 9.0)
    ]
    documents = [
        (n, "A", march(n), payload(step(march(10), float(n)))) for n in range(1, 9)
    ]
    documents += [
        (9, None, march(1), payload(step(march(10)))),
        (10, "B", None, payload(step(march(10)))),
    ]
    merged = MergedMeasurements(
        table(spark, "measurements", unmatched * 5 + matched), output
    )
    upserted = [
        ("A", march(10), 8.0, 2.0, None, 8),
        (None, march(10), 4.0, 2.0, None, 9),
    ]
    upserted += [("B", march(10), 4.0, 2.0, None, 10)]
    for _ in range(2):
        merged.merge(table(spark, "forecast_docs", documents))
        assert Counter(to_tuples(merged.read())) == Counter(
            [(*row, None) for row in unmatched] * 5 + upserted
        )


@pytest.mark.parametrize("stage", ["readings", "graph", "report"])
def test_report_resumes_from_incomplete_stage(spark, landed, output, caplog, stage):
    with stop_before_mark(f"{stage}-finished"):
        run_coastal_report(spark, *landed, output)
    caplog.clear()
    with caplog.at_level(logging.INFO, "sensorweave"):
        report_df = run_coastal_report(spark, *landed, output)
    assert {
        message.split()[-1]
        for message in caplog.messages
        if message.startswith("running")
    } == {stage, "report"}
    assert to_tuples(report_df) == [("Station A", "Åby", 4, 3, 1, 6)]


def test_report_rerun_includes_new_documents(spark, landed, output, caplog):
    run_coastal_report(spark, *landed, output)
    write_file(
        f"{landed[0]}/2.parquet",
        "forecast_docs",
        [(4, "A", march(9), payload(step(march(12), 8.0)))],
    )
    with caplog.at_level(logging.INFO, "sensorweave"):
        assert to_tuples(run_coastal_report(spark, *landed, output)) == [
            ("Station A", "Åby", 5, 4, 1, 8)
        ]
    assert "keeping the finished stage graph" in caplog.messages


def _land_json(base_dir, temperature, modified):
    json_path = base_dir / "json" / "station_id=A" / "latest.json"
    json_path.parent.mkdir(parents=True, exist_ok=True)
    json_path.write_text(payload(step(march(10), temperature)))
    os.utime(json_path, (modified, modified))
    return str(base_dir / "json")


def test_overwritten_file_is_loaded_as_new_document(spark, tmp_path, output):
    loader = IncrementalForecastLoader(spark, output)
    for temperature in (1.0, 9.0, 9.0):
        loader.load(
            read_documents(spark, _land_json(tmp_path, temperature, modified=1), "json")
        )
    assert sorted_rows(loader.readings().select("load_no", "temperature")) == [
        (1, 1.0),
        (2, 9.0),
    ]


def test_report_detects_overwritten_file_with_same_size(
    spark, landed, tmp_path, output
):
    for temperature in (1.0, 9.0):
        documents_path = _land_json(tmp_path, temperature, modified=temperature)
        report_df = run_coastal_report(
            spark, documents_path, landed[1], output, documents_format="json"
        )
        assert to_tuples(report_df.select("avg_temp")) == [(temperature,)]


def test_rejects_conflicting_rows_for_same_station(spark, tmp_path, output):
    write_file(
        tmp_path / "register.parquet",
        "stations",
        [station("A"), station("A", name=None)],
    )
    with pytest.raises(Exception, match="differing rows for station A"):
        build_station_graph(spark, str(tmp_path / "register.parquet"), output)


def _lines(spark, *deliveries):
    return table(
        spark,
        "station_lines",
        [(day, f"{day}.csv", march(day), line) for day, line in deliveries],
    )


def test_rejected_lines_are_quarantined_with_source_metadata(spark, output):
    valid_df = load_deliveries(_lines(spark, (8, "A,,,,,,,"), (9, "too,few")), output)
    assert to_tuples(valid_df.select("line_id", "station_id")) == [(8, "A")]
    assert to_tuples(spark.read.parquet(f"{output}/quarantine")) == [
        (9, "9.csv", march(9), "too,few", "field_count")
    ]


def test_register_handles_out_of_order_and_duplicate_deliveries(spark, output):
    initial_df = table(spark, "stations", [station("A"), station("B"), station("B")])
    newer_deliveries = [(12, "A,Newer,,,,,,"), (13, "too,few")]
    StoredRegister(initial_df, output).apply(_lines(spark, *newer_deliveries))
    register = StoredRegister(initial_df, output)
    register.apply(
        _lines(spark, (9, "A,Older,Åby,1,1,urban,1,2000"), newer_deliveries[1])
    )
    assert sorted_rows(register.read()) == [("A", "Newer", *[None] * 6), station("B")]
    assert register.quarantine.read().count() == 1


def test_graph_from_csv_register_has_expected_size(spark, tmp_path, output):
    types = ["coastal", "mountain", "urban"]
    records = [
        station(f"S{n}", municipality=f"Øy {n % 11}", station_type=types[n % 3])
        for n in range(12)
    ]
    lines = [
        ",".join(map(str, record)) for record in (columns_of("stations"), *records)
    ]
    (tmp_path / "stations.csv").write_text(
        "\n".join([*lines, lines[-1]]), encoding="utf-8"
    )
    for _ in range(2):
        result = build_station_graph(
            spark, str(tmp_path / "stations.csv"), output, register_format="csv"
        )
        # Expect eight triples per station, one label per municipality and type, three triples per measurand
        # and seven per sensor.
        assert to_tuples(result.size) == [(8 * 12 + 11 + 3 + 3 * 3 + 7 * 36, 12, 36)]


def test_incomplete_station_is_reported_and_keeps_sensors(spark, landed, output):
    result = build_station_graph(spark, landed[1], output)
    assert to_tuples(result.dropped) == [("B", "elevation_m", "missing")]
    assert set(to_tuples(result.graph.triples().where(f"s = '{NS}B'").select("p"))) == {
        (NS + "hasSensor",)
    }


@pytest.mark.parametrize(
    "mark", ["graph_changes/created", "added-1", "staged-1", "merged-1"]
)
def test_interrupted_refresh_recovers_graph_and_change_log(spark, output, mark):
    old, new = (
        station_graph(table(spark, "stations", [row]))
        for row in (station("A"), station("A", name=None))
    )
    GraphStore(spark, output).replace(old)
    with stop_before_mark(mark):
        GraphStore(spark, output).refresh(new)
        GraphStore(spark, output).compact()
    store = GraphStore(spark, output)
    store.refresh(new)
    assert_same_rows(store.read().triples(), new.triples())
    assert to_tuples(
        spark.read.parquet(f"{output}/graph_changes").groupBy("outcome").count()
    ) == [("removed", 8)]


def test_reading_missing_graph_raises_file_not_found(spark, output):
    with pytest.raises(FileNotFoundError):
        GraphStore(spark, output).read()


@pytest.mark.parametrize("mark", ["added-1", "staged-1"])
def test_graph_merge_handles_late_partial_and_duplicate_runs(spark, output, mark):
    def build_batch(*records):
        return table(
            spark,
            "context_triples",
            [("s", "p", o, "iri", march(day)) for o, day in records],
        )

    AccumulatedGraph(spark, output).merge(build_batch(("x", 12), (None, 12)))
    with stop_before_mark(mark):
        AccumulatedGraph(spark, output).merge(build_batch(("x", 9)))
        AccumulatedGraph(spark, output).compact()
    graph = AccumulatedGraph(spark, output)
    graph.merge(build_batch(("x", 9), ("x", 12), ("y", 12), ("y", 12), (None, 12)))
    assert sorted_rows(graph.read().drop("s", "p", "o_type")) == [
        ("x", march(9), 2),
        ("y", march(12), 1),
    ]
    assert graph.quarantine.read().count() == 1
