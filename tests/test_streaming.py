"""Streaming results match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from sensorweave.equivalent_sql import load_sql
from sensorweave.sources.tables import read_table, stream_parquet
from sensorweave.streaming.forecasts import ForecastIngest, LatestForecast
from sensorweave.streaming.links import SeriesLinks
from sensorweave.streaming.loggers import CleanPoints, PowerJoin, VoltageAlarms
from sensorweave.streaming.weather import (
    CoastalHourly,
    SlidingWind,
    WindEpisodes,
    WindowedStats,
)
from tests import odd_rows
from tests.building import march, table, write_file
from tests.comparing import assert_same_rows, to_tuples, run_sql, sorted_rows

JOBS = {
    "stream_forecast_ingest": ForecastIngest,
    "stream_latest_forecast": LatestForecast,
    "stream_coastal_hourly": CoastalHourly,
    "stream_sliding_wind": SlidingWind,
    "stream_wind_episodes": WindEpisodes,
    "stream_point_upsert": CleanPoints,
    "stream_power_join": PowerJoin,
    "stream_voltage_alarms": VoltageAlarms,
    "stream_series_links": SeriesLinks,
}


def _run_with_failure_and_restart(spark, kind, odd_dir, folder):
    """Run a job on two files, fail after writing the second batch, then add a third file and restart."""

    def create_job():
        context = (
            read_table(spark, odd_dir, "stations")
            if issubclass(kind, WindowedStats)
            else spark
        )
        return kind(context, str(folder / "output"))

    def write_and_stream(part):
        path = folder / "landing" / f"{part}.parquet"
        write_file(
            path, kind.source_table, odd_rows.all_tables()[kind.source_table][part::3]
        )
        os.utime(path, (part + 1, part + 1))
        return stream_parquet(
            spark, str(path.parent), kind.source_table, files_per_batch=1
        )

    def process_and_fail(batch_df, batch_id):
        kind.process(failing_job, batch_df, batch_id)
        if batch_id == 1:
            raise OSError("stopped by the test")

    write_and_stream(0)
    failing_job = create_job()
    failing_job.process = process_and_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        failing_job.catch_up(write_and_stream(1))
    restarted_job = create_job()
    restarted_job.catch_up(write_and_stream(2))
    return restarted_job


@pytest.fixture(scope="module")
def restarted_jobs(spark, odd_dir, tmp_path_factory):
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                _run_with_failure_and_restart,
                spark,
                kind,
                odd_dir,
                tmp_path_factory.mktemp(name),
            )
            for name, kind in JOBS.items()
        }


def test_invalid_records_are_quarantined_exactly_once(restarted_jobs, odd_dir):
    bad_points = (
        restarted_jobs["stream_point_upsert"]
        .result()
        .quarantine.read()
        .drop("batch_no")
    )
    assert_same_rows(
        bad_points,
        run_sql(odd_dir, "FROM series_points WHERE isfinite(value) IS NOT TRUE"),
    )
    bad_documents = (
        restarted_jobs["stream_forecast_ingest"]
        .result()
        .quarantine.read()
        .drop("batch_no")
    )
    rejected_sql = f"""
        SELECT forecast_docs.*, status
        FROM forecast_docs JOIN ({load_sql("forecast_document_check")}) USING (fetch_id) WHERE status <> 'ok'"""
    assert_same_rows(bad_documents, run_sql(odd_dir, rejected_sql))


def test_late_reading_merges_two_episodes(spark, tmp_path):
    job = WindEpisodes(spark, str(tmp_path))
    for batch_id, hours in enumerate([[21, 27], [], [24]]):
        job.process(
            table(
                spark,
                "measurements",
                [("A", march(8, hour), 0.0, hour, None) for hour in hours],
            ),
            batch_id,
        )
    assert to_tuples(job.result()) == [("A", march(8, 21), march(9, 3), 3, 27.0)]


def test_late_voltage_readings_update_and_split_alarms(spark, tmp_path):
    job = VoltageAlarms(spark, str(tmp_path))

    def process_batch(batch_id, voltages):
        points = [
            ("battery_voltage", "L", march(day), value, march(20))
            for day, value in voltages.items()
        ]
        job.process(table(spark, "series_points", points), batch_id)
        return [
            (start.day, end and end.day, min_voltage)
            for _, start, end, min_voltage in sorted_rows(job.result())
        ]

    assert process_batch(0, {8: 11.0, 9: 12.4, 10: 11.5, 11: 12.0, 13: 11.2}) == [
        (8, 9, 11.0),
        (10, None, 11.2),
    ]
    assert process_batch(1, {12: 13.0}) == [
        (8, 9, 11.0),
        (10, 12, 11.5),
        (13, None, 11.2),
    ]
    assert process_batch(2, {9: 12.0, 14: 12.5}) == [(8, 12, 11.0), (13, 14, 11.2)]


def test_running_query_processes_new_files(spark, tmp_path):
    write_file(
        tmp_path / "landing/0.parquet",
        "series_points",
        [("battery_voltage", "L", march(8), 12.0, march(8))],
    )
    job = PowerJoin(spark, str(tmp_path / "output"))
    query = job.start(
        stream_parquet(spark, str(tmp_path / "landing"), job.source_table)
    )
    try:
        query.processAllAvailable()
        assert to_tuples(job.result()) == []
        write_file(
            tmp_path / "1.parquet",
            "series_points",
            [("load_current", "L", march(8), 0.5, march(20))],
        )
        (tmp_path / "1.parquet").rename(tmp_path / "landing/1.parquet")
        query.processAllAvailable()
        assert to_tuples(job.result()) == [("L", march(8), 12.0, 0.5, 6.0)]
    finally:
        query.stop()
