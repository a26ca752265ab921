"""Tests that each batch writes in proportion to its input and reads only the relevant history."""

from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet
import pytest
from sensorweave.plans.equipment.upkeep import AccumulatedGraph
from sensorweave.plans.stations.deliveries import StoredRegister
from sensorweave.plans.stations.graph_jobs import GraphStore
from sensorweave.plans.stations.mapping import station_graph
from sensorweave.sources.tables import stream_parquet
from sensorweave.streaming.links import SeriesLinks
from sensorweave.streaming.loggers import CleanPoints, PowerJoin, VoltageAlarms
from tests import odd_rows
from tests.building import march, station, table, write_file
from tests.comparing import to_tuples

LARGE, SMALL = 2_000, 40
# Streaming jobs that read history, each with the index of its input's timestamp column.
STATEFUL_JOBS = {
    "stream_power_join": (PowerJoin, 2),
    "stream_voltage_alarms": (VoltageAlarms, 2),
    "stream_series_links": (SeriesLinks, 4),
}


def _count_rows_written(output_dir: Path, action) -> int:
    existing_files = set(output_dir.rglob("*.parquet"))
    action()
    return sum(
        pyarrow.parquet.read_metadata(file).num_rows
        for file in set(output_dir.rglob("*.parquet")) - existing_files
    )


def _corrupt_files(files) -> None:
    """Overwrite files with invalid Parquet so that any attempt to read them fails."""
    assert [file.write_bytes(b"not Parquet") for file in files]


def _points(spark, resource, daily_values):
    return table(
        spark,
        "series_points",
        [(resource, "L", march(day), value, march(30)) for day, value in daily_values],
    )


def test_merge_writes_only_incoming_triples(spark, tmp_path):
    def make_triples(num_rows, day):
        return table(
            spark,
            "context_triples",
            [(f"s{n}", "p", "o", "iri", march(day)) for n in range(num_rows)],
        )

    graph = AccumulatedGraph(spark, str(tmp_path))
    graph.merge(make_triples(LARGE, 8))
    assert (
        _count_rows_written(tmp_path, lambda: graph.merge(make_triples(SMALL, 9)))
        == 2 * SMALL
    )
    graph.compact()
    compacted_df = spark.read.parquet(str(tmp_path / "graph"))
    assert to_tuples(compacted_df.selectExpr("count(*)", "sum(runs)")) == [
        (LARGE, LARGE + SMALL)
    ]


def test_delivery_writes_only_changed_records_and_triples(spark, tmp_path):
    register = StoredRegister(
        table(spark, "stations", [station(str(n)) for n in range(LARGE)]), str(tmp_path)
    )
    graph = GraphStore(spark, str(tmp_path))
    graph.replace(station_graph(register.read()))
    lines = [
        (n, "a.csv", march(8), ",".join(map(str, station(str(n), name="Renamed"))))
        for n in range(SMALL)
    ]
    assert (
        _count_rows_written(
            tmp_path, lambda: register.apply(table(spark, "station_lines", lines))
        )
        == SMALL
    )
    # Each rename deletes one triple and inserts another, and both changes are also written to the changelog.
    assert (
        _count_rows_written(
            tmp_path, lambda: graph.refresh(station_graph(register.read()))
        )
        == 4 * SMALL
    )
    assert graph.read().triples().where("o = 'Renamed'").count() == SMALL


def test_upsert_writes_only_incoming_points(spark, tmp_path):
    def make_batch(num_rows, value):
        return table(
            spark,
            "series_points",
            [("load", str(n), march(8), value, march(9)) for n in range(num_rows)],
        )

    job = CleanPoints(spark, str(tmp_path))
    job.process(make_batch(LARGE, 0.0), 0)
    assert (
        _count_rows_written(tmp_path, lambda: job.process(make_batch(SMALL, 1.0), 1))
        == SMALL
    )
    assert to_tuples(job.result().selectExpr("count(*)", "sum(value)")) == [
        (LARGE, SMALL)
    ]


def test_late_current_reading_scans_only_its_date_partition(spark, tmp_path):
    job = PowerJoin(spark, str(tmp_path))
    job.process(
        _points(spark, "battery_voltage", [(day, 12.0) for day in range(9, 14)]), 0
    )
    _corrupt_files(tmp_path.glob("entries/part=*-1?/*.parquet"))
    job.process(_points(spark, "load_current", [(9, 0.5)]), 1)
    assert to_tuples(job.result()) == [("L", march(9), 12.0, 0.5, 6.0)]


def test_clearing_old_alarm_skips_voltage_history_and_earlier_alarms(spark, tmp_path):
    job = VoltageAlarms(spark, str(tmp_path))
    job.process(
        _points(
            spark,
            "battery_voltage",
            [(1, 11.0), (2, 13.0), (10, 11.5), (11, 10.0), (12, 11.5)],
        ),
        0,
    )
    _corrupt_files(
        [
            *tmp_path.glob("voltages/part=*/*.parquet"),
            *tmp_path.glob("*/part=*-0[12]/*.parquet"),
        ]
    )
    job.process(_points(spark, "battery_voltage", [(20, 13.0)]), 1)
    changes_df = spark.read.parquet(str(tmp_path / "alarms_pending")).where(
        "outcome = 'added'"
    )
    assert to_tuples(changes_df.select("raised_at", "cleared_at", "min_voltage")) == [
        (march(10), march(20), 10.0)
    ]


def test_new_link_scans_one_bucket_and_skips_existing_links(spark, tmp_path):
    triples = [
        (f"n{n}", p, "x", "string", march(8))
        for n in range(50)
        for p in ("hasExternalId", "hasResource")
    ]
    job = SeriesLinks(spark, str(tmp_path))
    job.process(
        table(
            spark,
            "context_triples",
            [*triples, ("old", "hasTimeseries", "n7", "iri", march(8))],
        ),
        0,
    )
    bucket_files = tmp_path.glob("parts/*/*.parquet")
    unrelated_files = [
        file
        for file in bucket_files
        if "n7" not in pyarrow.parquet.read_table(file)["node"].to_pylist()
    ]
    _corrupt_files([*unrelated_files, *tmp_path.glob("links/*/*.parquet")])
    new_link_df = table(
        spark, "context_triples", [("new", "hasTimeseries", "n7", "iri", march(9))]
    )
    assert _count_rows_written(tmp_path, lambda: job.process(new_link_df, 1)) == 2


@pytest.fixture(scope="module")
def long_runs(spark, tmp_path_factory):
    """Run each stateful job over 20 time-ordered micro-batches, delaying every ninth row by up to five batches."""

    def run_job(job_cls, timestamp_index, base_dir):
        rows = sorted(
            odd_rows.all_tables()[job_cls.source_table], key=itemgetter(timestamp_index)
        )
        batch_ids = [
            min(19, 20 * n // len(rows) + 5 * (n % 9 == 0)) for n in range(len(rows))
        ]
        for batch_id in range(20):
            batch_rows = [
                row
                for row, row_batch_id in zip(rows, batch_ids)
                if row_batch_id == batch_id
            ]
            write_file(
                base_dir / "landing" / f"{batch_id:02}.parquet",
                job_cls.source_table,
                batch_rows,
            )
        job = job_cls(spark, str(base_dir / "output"))
        job.compact_every = 7
        return job.catch_up(
            stream_parquet(
                spark,
                str(base_dir / "landing"),
                job_cls.source_table,
                files_per_batch=1,
            )
        )

    with ThreadPoolExecutor() as pool:
        return {
            name: pool.submit(run_job, *job_args, tmp_path_factory.mktemp(name))
            for name, job_args in STATEFUL_JOBS.items()
        }
