"""Tests that every job can be run from the CLI."""

import json

import pytest

from sensorweave import cli, queries
from sensorweave.plans.retail.orders import DOMAIN_FILE, QUESTION_FILE
from sensorweave.sources.tables import table_path


@pytest.fixture
def run(spark, odd_dir, tmp_path, capsys, monkeypatch):
    """Run a CLI command and return its stdout, expanding ``@name`` to an input table and ``%name`` to a temp path."""
    monkeypatch.setattr(cli, "start_session", lambda: spark)

    def expand_arg(arg: str) -> str:
        return {"@": table_path(odd_dir, arg[1:]), "%": str(tmp_path / arg[1:])}.get(
            arg[0], arg
        )

    def run_command(command: str) -> str:
        cli.main([expand_arg(arg) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    ("line", "written"),
    [
        ("ingest @forecast_docs %out", "measurements"),
        ("load @forecast_docs %out", "readings"),
        ("upsert @forecast_docs @measurements %out", "measurements"),
        ("compact @measurements %out", "measurements"),
        ("update-register @stations @station_lines %out", "register"),
        ("merge-triples @context_triples %out", "graph"),
        ("coastal-stats @stations @measurements --save-to %out/stats", "stats"),
        ("coastal-report @forecast_docs @stations %out", "coastal_report"),
        ("stream sliding-wind @measurements %out --register @stations", "windows"),
    ],
)
def test_jobs_write_plain_parquet_tables(spark, run, tmp_path, line, written):
    run(line)
    assert spark.read.parquet(str(tmp_path / "out" / written)).count() > 0


def test_stored_graph_can_be_refreshed_queried_and_exported(run, tmp_path):
    query = {
        "prefixes": {"wx": "http://example.org/"},
        "patterns": [["?station", "wx:longitude", 179.99, "double"]],
    }
    (tmp_path / "question.json").write_text(json.dumps(query))
    assert "triples" in run("build-graph @stations %out")
    assert "added" not in run("refresh-graph @stations %out --fold")
    assert "http://example.org/EAST" in run(
        "ask-stations %question.json %out @measurements"
    )
    run("export-graph %out %export")
    assert any(
        "/EAST>" in part_file.read_text(encoding="utf-8")
        for part_file in tmp_path.glob("export/turtle/*.ttl")
    )


def test_domain_query_and_daily_report_commands(run, odd_dir):
    assert "net_revenue" in run(f"ask {QUESTION_FILE} {DOMAIN_FILE} {odd_dir}")
    assert "temperature" in run(f"daily-report {odd_dir} --loggers @series_points")
    with pytest.raises(SystemExit):
        run(f"daily-report {odd_dir} --weather jdbc:derby:memory:without_a_table")


def test_queries_are_listed_and_run_by_name(run, odd_dir):
    assert [
        line.split(":")[0] for line in run("list-queries").splitlines()
    ] == queries.__all__
    assert "1969-12-31 22:30:00" in run(f"query measurement_summary {odd_dir}")


def test_save_fails_if_output_path_exists(run, odd_dir, tmp_path):
    (tmp_path / "taken").mkdir()
    with pytest.raises(Exception, match="already exists"):
        run(f"query measurement_summary {odd_dir} --save-to %taken")


def test_job_does_not_overwrite_its_input(spark, run, odd_dir, tmp_path):
    readings_df = spark.read.parquet(table_path(odd_dir, "measurements"))
    readings_df.write.parquet(str(tmp_path / "out/measurements"))
    with pytest.raises(SystemExit, match="did not write"):
        run("compact %out/measurements %out")
    assert (
        spark.read.parquet(str(tmp_path / "out/measurements")).count()
        == readings_df.count()
    )


def test_stream_exits_if_required_register_is_missing(run):
    with pytest.raises(SystemExit, match="needs --register"):
        run("stream coastal-hourly @measurements %out")
