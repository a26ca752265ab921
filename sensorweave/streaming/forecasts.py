"""Streaming ingestion of forecast documents."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from sensorweave.operators.skew import ensure_parallelism
from sensorweave.sources import forecasts
from sensorweave.sources.sinks import AppendTable, keep_latest_by, with_reading_date
from sensorweave.sources.tables import SCHEMAS, stream_table
from sensorweave.streaming.job import StreamJob
from sensorweave.workspace import cached, new_scratch_path, run_concurrently


class _ForecastDocumentJob(StreamJob):
    """Base job that parses each batch once, quarantines invalid documents and passes readings to ``_take``."""

    source_table = "forecast_docs"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.quarantine = AppendTable(
            spark, f"{output}/quarantine", forecasts.QUARANTINE_SCHEMA
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            forecasts.parse_documents(ensure_parallelism(batch_df, "fetch_id"))
        ) as parsed:
            run_concurrently(
                self.spark,
                lambda: self._take(forecasts.readings(parsed), batch_id),
                lambda: self.quarantine.write(
                    forecasts.get_rejected_documents(parsed), batch_id
                ),
            )

    @abstractmethod
    def _take(self, readings: DataFrame, batch_id: int) -> None:
        """Write the readings from one micro-batch."""


class ForecastIngest(_ForecastDocumentJob):
    """Appends every forecast step that has a temperature to ``{output}/readings``."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = f"fetch_id bigint, step_no int, {SCHEMAS['measurements']}"
        self._readings = AppendTable(spark, f"{output}/readings", schema)

    def _take(self, readings: DataFrame, batch_id: int) -> None:
        self._readings.write(
            readings.select("fetch_id", "step_no", *forecasts.READING_COLUMNS), batch_id
        )

    def result(self) -> DataFrame:
        return self._readings.read().drop("batch_no")


class LatestForecast(_ForecastDocumentJob):
    """Upserts the most recently fetched forecast per station and timestamp into ``{output}/latest``."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = f"{forecasts.READING_SCHEMA}, reading_date date"
        keep_latest = keep_latest_by(
            ["station_id", "timestamp"], forecasts.VERSION_COLUMNS
        )
        self._latest = self._buffered_table(
            "latest", schema, "reading_date", keep_latest
        )

    def _take(self, readings: DataFrame, batch_id: int) -> None:
        self._latest.add(with_reading_date(readings), batch_id)

    def result(self) -> DataFrame:
        return self._latest.read().drop("step_no", "reading_date")


def stream_forecast_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each streamed forecast document exactly once and return the stored readings."""
    job = ForecastIngest(spark, new_scratch_path(spark, "stream-ingest"))
    return job.catch_up(stream_table(spark, data_dir, job.source_table))


def stream_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast per station and timestamp from a stream of possibly out-of-order documents."""
    job = LatestForecast(spark, new_scratch_path(spark, "stream-latest"))
    return job.catch_up(stream_table(spark, data_dir, job.source_table))
