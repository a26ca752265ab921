"""Full load of landed forecast documents into a measurement table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.plans.readings.summaries import summarize_measurements, warmest
from sensorweave.sources import forecasts
from sensorweave.sources.sinks import replace_table
from sensorweave.sources.tables import table_path
from sensorweave.workspace import cached, new_scratch_path, run_concurrently


@dataclass(frozen=True)
class IngestResult:
    """Output tables of an ingestion run."""

    measurements: DataFrame
    quarantine: DataFrame
    counts: DataFrame
    summary: DataFrame
    warmest: DataFrame


def ingest_forecasts(
    spark: SparkSession,
    documents_path: str,
    output: str,
    *,
    documents_format: str = "parquet",
) -> IngestResult:
    """Overwrite ``{output}/measurements`` with the readings from the landed documents.

    Rejected documents are written to ``{output}/quarantine`` and load metrics to ``{output}/reports``.
    All tables depend only on the input, so the job is safe to rerun after a failure.
    """
    documents = forecasts.read_documents(spark, documents_path, documents_format)
    with cached(forecasts.parse_documents(documents)) as parsed:
        measurements, quarantine = write_measurements(parsed, output)
        reports = run_concurrently(
            spark,
            lambda: replace_table(
                count_by_station(parsed), f"{output}/reports/ingest_counts"
            ),
            lambda: replace_table(
                summarize_measurements(measurements),
                f"{output}/reports/measurement_summary",
            ),
            lambda: replace_table(
                warmest(measurements), f"{output}/reports/warmest_stations"
            ),
        )
    return IngestResult(measurements, quarantine, *reports)


def write_measurements(parsed: DataFrame, output: str) -> list[DataFrame]:
    """Overwrite the measurement and quarantine tables under ``output`` and return both."""
    readings = forecasts.readings(parsed).select(*forecasts.READING_COLUMNS)
    return run_concurrently(
        parsed.sparkSession,
        lambda: replace_table(readings, f"{output}/measurements"),
        lambda: replace_table(
            forecasts.get_rejected_documents(parsed), f"{output}/quarantine"
        ),
    )


def count_by_station(parsed: DataFrame) -> DataFrame:
    """Count documents, rejected documents and readings per station, plus a totals row with a null ``station_id``."""
    station_counts = parsed.groupBy("station_id").agg(
        F.expr("count(*) AS documents"),
        F.expr("count_if(status <> 'ok') AS rejected"),
        F.expr("sum(array_size(array_compact(steps.temperature))) AS data_points"),
    )
    totals = station_counts.selectExpr(
        "NULL", "sum(documents)", "sum(rejected)", "sum(data_points)"
    )
    return station_counts.union(totals).fillna(0)


def check_documents(documents: DataFrame, output: str) -> DataFrame:
    """Write each document's status to ``{output}/statuses`` and rejected documents to ``{output}/quarantine``."""
    parsed = forecasts.parse_documents(documents).withColumn(
        "step_count", F.expr("bigint(array_size(steps))")
    )
    with cached(parsed.drop("steps")) as validation_results:
        statuses, _ = run_concurrently(
            documents.sparkSession,
            lambda: replace_table(
                validation_results.drop("fetched_at", "payload"), f"{output}/statuses"
            ),
            lambda: replace_table(
                forecasts.get_rejected_documents(validation_results),
                f"{output}/quarantine",
            ),
        )
    return statuses


def read_landed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw forecast documents from ``data_dir``."""
    return forecasts.read_documents(spark, table_path(data_dir, "forecast_docs"))


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast readings in ``data_dir``, each with its source document and step number."""
    return forecasts.readings(
        forecasts.parse_documents(read_landed_documents(spark, data_dir))
    )


def forecast_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed forecast documents into a measurement table and return it."""
    return ingest_forecasts(
        spark, table_path(data_dir, "forecast_docs"), new_scratch_path(spark, "ingest")
    ).measurements


def forecast_document_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each landed document, including the reason for any rejection."""
    return check_documents(
        read_landed_documents(spark, data_dir),
        new_scratch_path(spark, "document-check"),
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-station and total ingestion counts as a dry run, without writing any tables."""
    return count_by_station(
        forecasts.parse_documents(read_landed_documents(spark, data_dir))
    )


def forecast_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all steps of the valid documents, including those with no temperature, for tracing lineage."""
    return forecasts.explode_steps(
        forecasts.parse_documents(read_landed_documents(spark, data_dir))
    )
