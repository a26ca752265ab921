"""Incremental loads and upserts of newly landed forecasts into existing tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorweave.functions.times import time_literal
from sensorweave.operators.ranking import latest_by
from sensorweave.operators.skew import repartition_by_size, hot_key_condition
from sensorweave.plans.forecasts.ingest import read_landed_documents
from sensorweave.sources import forecasts
from sensorweave.sources.folders import Folder
from sensorweave.sources.sinks import (
    AppendTable,
    MergeTable,
    set_union,
    unsorted_writes,
    with_reading_date,
)
from sensorweave.sources.tables import SCHEMAS, read_table
from sensorweave.workspace import cached, new_scratch_path, run_concurrently

_INSTANT_KEY = ["station_id", "timestamp"]


class IncrementalForecastLoader:
    """Idempotent loader that appends each document's readings to ``{output}/readings`` exactly once.

    Each load writes the new fetch ids, their readings and the rejected documents, then commits with a
    completion marker. Partial output from an interrupted load is ignored until it is overwritten.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._progress = Folder(spark, f"{output}/loads")
        self._readings, self._quarantine, self._taken = (
            AppendTable(spark, f"{output}/{name}", schema, "load_no")
            for name, schema in (
                ("readings", f"fetch_id bigint, {SCHEMAS['measurements']}"),
                ("quarantine", forecasts.QUARANTINE_SCHEMA),
                ("taken", "fetch_id bigint"),
            )
        )

    def load(self, documents: DataFrame, load_no: int | None = None) -> int:
        """Append the documents that have not been processed yet and return the load number.

        ``load_no`` defaults to the next available number. Rerunning a completed load is a no-op.
        """
        completed_loads = self._complete_loads()
        load_no = max(completed_loads, default=0) + 1 if load_no is None else load_no
        if load_no in completed_loads:
            return load_no
        # Anti-join only ids against the growing history. Payloads join the new ids, whose size is known once written.
        fetch_ids = documents.select("fetch_id")
        self._taken.write(
            fetch_ids.join(
                self._of_complete_loads(self._taken), "fetch_id", "left_anti"
            ),
            load_no,
        )
        new_documents = documents.join(
            self._taken.batch(load_no), "fetch_id", "left_semi"
        )
        with cached(forecasts.parse_documents(new_documents)) as parsed:
            readings = forecasts.readings(parsed).select(
                "fetch_id", *forecasts.READING_COLUMNS
            )
            run_concurrently(
                self._spark,
                lambda: self._readings.write(readings, load_no),
                lambda: self._quarantine.write(
                    forecasts.get_rejected_documents(parsed), load_no
                ),
            )
        self._progress.mark(f"complete-{load_no}")
        return load_no

    def readings(self) -> DataFrame:
        """Return the readings from completed loads, with their ``fetch_id`` and ``load_no``."""
        return self._of_complete_loads(self._readings)

    def quarantine(self) -> DataFrame:
        """Return the rejected documents from completed loads, without duplicates."""
        return self._of_complete_loads(self._quarantine)

    def _complete_loads(self) -> list[int]:
        return [int(load_no) for load_no in self._progress.marks("complete-")]

    def _of_complete_loads(self, table: AppendTable) -> DataFrame:
        return table.read().where(F.col("load_no").isin(self._complete_loads()))


class MergedMeasurements:
    """A copy of the measurement table in ``{output}/measurements`` that forecasts are upserted into.

    The latest forecast for a station and timestamp replaces all stored rows with that key. Rows track their
    source document, so late-arriving older versions have no effect. Only affected date partitions are rewritten.
    """

    def __init__(self, measurements: DataFrame, output: str):
        """Open the table, initialising it from ``measurements`` if it does not exist."""
        self._spark = measurements.sparkSession
        schema = f"{forecasts.READING_SCHEMA}, reading_date date"
        self._table = MergeTable(
            self._spark, f"{output}/measurements", schema, "reading_date"
        )
        self.quarantine = MergeTable(
            self._spark, f"{output}/quarantine", forecasts.QUARANTINE_SCHEMA, "status"
        )
        if not self._table.exists():
            with unsorted_writes(self._spark):
                self._table.replace(
                    with_reading_date(measurements).to(StructType.fromDDL(schema))
                )

    def merge(self, documents: DataFrame) -> None:
        """Upsert the readings from valid documents and quarantine the rejected documents."""
        with cached(forecasts.parse_documents(documents)) as parsed, unsorted_writes(
            self._spark
        ):
            run_concurrently(
                self._spark,
                lambda: self._table.merge(
                    with_reading_date(forecasts.readings(parsed)), _upsert_forecasts
                ),
                lambda: self.quarantine.merge(
                    forecasts.get_rejected_documents(parsed), set_union
                ),
            )

    def read(self) -> DataFrame:
        """Return all rows. ``fetch_id`` is set only for rows that come from a forecast."""
        return self._table.read().select(*forecasts.READING_COLUMNS, "fetch_id")


def _upsert_forecasts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    latest = _get_latest_forecasts(stored.where("fetch_id IS NOT NULL"), incoming)
    observed = stored.where("fetch_id IS NULL").drop(*forecasts.VERSION_COLUMNS)
    return _anti_join_instants(observed, incoming.select(*_INSTANT_KEY)).unionByName(
        latest, allowMissingColumns=True
    )


def _get_latest_forecasts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest forecast for each station and timestamp.

    Deduplicating before the shuffle sorts all forecast steps in an input split, so it is done only for hot keys.
    Other rows are first repartitioned by station and date, which keeps adjacent steps together for better compression.
    """
    candidates = existing.unionByName(incoming)
    day_key = ["station_id", "reading_date"]
    is_hot = hot_key_condition(candidates, day_key)
    subsets = _repartition(
        candidates.where(~is_hot), day_key, sized_like=incoming
    ), candidates.where(is_hot)
    non_skewed, skewed = (
        latest_by(df, [*day_key, "timestamp"], forecasts.VERSION_COLUMNS)
        for df in subsets
    )
    return non_skewed.unionByName(skewed)


def _anti_join_instants(observed: DataFrame, instants: DataFrame) -> DataFrame:
    """Anti-join with bounded task sizes. Hot keys are joined separately so Spark can split skewed partitions.

    Only ``instants`` is explicitly repartitioned. ``observed`` is shuffled to match, unless ``instants`` is broadcast.
    """
    is_hot = hot_key_condition(observed, _INSTANT_KEY)
    repartitioned = _repartition(
        instants.where(~is_hot),
        _INSTANT_KEY,
        sized_like=observed.select(*_INSTANT_KEY).unionByName(instants),
    )
    non_skewed = observed.where(~is_hot).join(repartitioned, _INSTANT_KEY, "left_anti")
    return non_skewed.unionByName(
        observed.where(is_hot).join(instants.where(is_hot), _INSTANT_KEY, "left_anti")
    )


def _repartition(df: DataFrame, keys: list[str], *, sized_like: DataFrame) -> DataFrame:
    # Use at least spark.sql.shuffle.partitions, or a downstream join would shuffle the data again.
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return repartition_by_size(
        df, keys, sized_like=sized_like, min_tasks=shuffle_partitions
    )


def forecast_incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load_until: datetime = datetime(2025, 3, 23),
) -> DataFrame:
    """Load documents fetched before ``first_load_until``, then all documents, and report which load ingested each."""
    documents = read_landed_documents(spark, data_dir)
    loader = IncrementalForecastLoader(spark, new_scratch_path(spark, "forecast-loads"))
    loader.load(
        documents.where(F.col("fetched_at") < time_literal(first_load_until)), 1
    )
    loader.load(documents, 2)
    return (
        loader.readings()
        .groupBy("fetch_id", "station_id", "load_no")
        .agg(
            F.expr("count(*) AS data_points"),
            F.expr("min(timestamp) AS first_time"),
            F.expr("max(timestamp) AS last_time"),
        )
    )


def measurement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurement table after upserting the latest forecast for each station and timestamp."""
    table = MergedMeasurements(
        read_table(spark, data_dir, "measurements"), new_scratch_path(spark, "upsert")
    )
    table.merge(read_landed_documents(spark, data_dir))
    return table.read()
