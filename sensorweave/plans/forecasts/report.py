"""End-to-end pipeline from landed documents and the station register to the coastal temperature report."""

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sensorweave.plans.forecasts.ingest import write_measurements
from sensorweave.plans.stations.graph_jobs import GraphStore, build_station_graph
from sensorweave.plans.stations.questions import coastal_temperatures
from sensorweave.sources.folders import Folder, fingerprint
from sensorweave.sources.forecasts import parse_documents, read_documents
from sensorweave.sources.sinks import replace_table
from sensorweave.sources.tables import read_parquet, table_path
from sensorweave.workspace import cached, new_scratch_path, run_concurrently

log = logging.getLogger(__name__)

REPORT_SCHEMA = "name string, muni_name string, data_points bigint, avg_temp double, min_temp double, max_temp double"


def run_coastal_report(
    spark: SparkSession,
    documents_path: str,
    register_path: str,
    output: str,
    *,
    documents_format: str = "parquet",
    register_format: str = "parquet",
    measurands_path: str | None = None,
) -> DataFrame:
    """Write the measurement table, the station graph and ``{output}/coastal_report``, and return the report.

    A rerun skips completed stages whose inputs are unchanged and runs the rest, so it both
    resumes after a failure and picks up new files.
    """

    def load_readings() -> None:
        with cached(
            parse_documents(read_documents(spark, documents_path, documents_format))
        ) as parsed:
            write_measurements(parsed, output)

    def build_graph() -> None:
        build_station_graph(
            spark,
            register_path,
            output,
            register_format=register_format,
            measurands_path=measurands_path,
        )

    def write_report() -> None:
        measurements = read_parquet(spark, f"{output}/measurements", "measurements")
        replace_table(
            coastal_temperatures(GraphStore(spark, output).read(), measurements),
            f"{output}/coastal_report",
        )

    marker_dir = Folder(spark, f"{output}/stages")
    documents_fingerprint = _fingerprint_inputs(spark, documents_path)
    register_fingerprint = _fingerprint_inputs(spark, register_path, measurands_path)
    run_concurrently(
        spark,
        lambda: _run_stage(
            marker_dir, "readings", documents_fingerprint, load_readings
        ),
        lambda: _run_stage(marker_dir, "graph", register_fingerprint, build_graph),
    )
    _run_stage(
        marker_dir, "report", documents_fingerprint + register_fingerprint, write_report
    )
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{output}/coastal_report")


def _fingerprint_inputs(spark: SparkSession, *paths: str | None) -> str:
    fingerprints = [(path, fingerprint(spark, path)) for path in paths if path]
    return hashlib.sha256(repr(fingerprints).encode()).hexdigest()[:16]


def _run_stage(
    marker_dir: Folder, name: str, input_fingerprint: str, stage_fn: Callable[[], None]
) -> None:
    """Run ``stage_fn`` unless the stage's latest attempt completed with the same input fingerprint."""
    last_attempt = max(map(int, marker_dir.marks(f"{name}-started-")), default=0)
    if marker_dir.is_marked(f"{name}-finished-{last_attempt}-{input_fingerprint}"):
        log.info("keeping the finished stage %s", name)
        return
    log.info("running the stage %s", name)
    marker_dir.mark(f"{name}-started-{last_attempt + 1}")
    stage_fn()
    marker_dir.mark(f"{name}-finished-{last_attempt + 1}-{input_fingerprint}")


def forecast_to_coastal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the landed documents and return the coastal temperature report."""
    return run_coastal_report(
        spark,
        table_path(data_dir, "forecast_docs"),
        table_path(data_dir, "stations"),
        new_scratch_path(spark, "coastal-report"),
        measurands_path=table_path(data_dir, "measurands"),
    )
