"""Streaming jobs for the logger feed, which contains duplicate, corrected and late-arriving values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.functions.numbers import is_finite
from sensorweave.operators.changes import apply_difference, row_difference
from sensorweave.operators.skew import salted_join
from sensorweave.operators.timeline import Timeline
from sensorweave.series import LongTable, Selection
from sensorweave.sources.sinks import (
    AppendTable,
    BufferedTable,
    keep_latest_by,
    with_reading_date,
)
from sensorweave.sources.tables import SCHEMAS, stream_table
from sensorweave.streaming.job import StreamJob
from sensorweave.workspace import cached, new_scratch_path, run_concurrently

# History is partitioned by day and logger hash bucket. Use more buckets for large feeds.
DAY_BUCKETS = 2

_POINT_KEY = ["id", "timestamp"]
_OPEN_END_TIMESTAMP = "TIMESTAMP_NTZ '9999-12-31 00:00:00'"


def _with_partition(
    df: DataFrame, table: BufferedTable, time_expr: str = "timestamp"
) -> DataFrame:
    """Add the partition column ``part``, combining bucket and date, such as ``1_2025-03-08``."""
    return df.withColumn(
        "part", F.concat_ws("_", table.bucket_of("id"), F.expr(f"date({time_expr})"))
    )


def _read_partitions_since(
    table: BufferedTable, starts: DataFrame, time_expr: str
) -> DataFrame:
    """Read the buckets of the loggers in ``starts``, each from its earliest start date onward."""
    parts = (
        sorted(
            table.partitions_of(_with_partition(starts, table, time_expr)), reverse=True
        )
        if table.exists()
        else []
    )
    min_by_bucket = {part.partition("_")[0]: part for part in parts}
    return table.read(
        {
            part
            for part in table.partitions()
            if part >= min_by_bucket.get(part.partition("_")[0], "~")
        }
    )


class CleanPoints(StreamJob):
    """Upserts the most recently received valid value per series and timestamp into ``{output}/points``."""

    source_table = "series_points"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = SCHEMAS[self.source_table]
        keep_latest = keep_latest_by(
            ["resource", *_POINT_KEY], ["received_at", "value"]
        )
        self._points = self._buffered_table(
            "points", f"{schema}, reading_date date", "reading_date", keep_latest
        )
        self.quarantine = AppendTable(spark, f"{output}/quarantine", schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.isnotnull("value") & is_finite("value")
        run_concurrently(
            self.spark,
            lambda: self._points.add(
                with_reading_date(batch_df.where(is_valid)), batch_id
            ),
            lambda: self.quarantine.write(batch_df.where(~is_valid), batch_id),
        )

    def result(self) -> DataFrame:
        return self._points.read().drop("reading_date")


class PowerJoin(StreamJob):
    """Appends a logger's power to ``{output}/power`` once its voltage and current have both arrived.

    ``{output}/entries`` stores all distinct readings received so far. A joined row is written by the batch that
    contains its later-arriving side, so each is written exactly once regardless of the delay between the two.
    """

    source_table = "series_points"

    def __init__(self, spark: SparkSession, output: str, *, buckets: int = DAY_BUCKETS):
        super().__init__(spark, output)
        key_ddl = "id string, timestamp timestamp_ntz"
        entry_ddl = f"resource string, {key_ddl}, value double, part string"
        self._entries = self._buffered_table(
            "entries", entry_ddl, "part", DataFrame.unionByName, buckets=buckets
        )
        self._power = AppendTable(
            spark,
            f"{output}/power",
            f"{key_ddl}, voltage double, amperes double, power double",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < self._entries.next_number():
            return
        incoming = _with_partition(
            LongTable(batch_df).points(Selection(["battery_voltage", "load_current"])),
            self._entries,
        )
        stored = self._entries.read_around(incoming)
        with cached(
            incoming.distinct().join(stored, incoming.columns, "left_anti")
        ) as new:
            self._power.write(
                _power(new, stored.union(new)).union(_power(stored, new)), batch_id
            )
            self._entries.add(new, batch_id)

    def result(self) -> DataFrame:
        return self._power.read().drop("batch_no")


def _power(voltage_source: DataFrame, current_source: DataFrame) -> DataFrame:
    voltages = voltage_source.where("resource = 'battery_voltage'").selectExpr(
        *_POINT_KEY, "value AS voltage"
    )
    currents = current_source.where("resource = 'load_current'").selectExpr(
        *_POINT_KEY, "value AS amperes"
    )
    return salted_join(voltages, currents, _POINT_KEY).selectExpr(
        "*", "voltage * amperes AS power"
    )


class VoltageAlarms(StreamJob):
    """Maintains each logger's low-battery alarms in ``{output}/alarms``.

    Alarms use hysteresis to avoid flapping: they are raised below ``raise_below`` and cleared at ``clear_at``.
    Late data can shift, split or merge alarms, so readings are stored in ``{output}/voltages`` and each day's runs
    of consecutive low or high readings in ``{output}/runs``. A batch reads voltages only for the days it affects.
    Alarms are then recomputed from the runs, starting at the earliest alarm that could change.
    """

    source_table = "series_points"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        *,
        raise_below: float = 11.8,
        clear_at: float = 12.4,
        buckets: int = DAY_BUCKETS,
    ):
        if clear_at < raise_below:
            raise ValueError("an alarm cannot clear below the voltage that raises it")
        super().__init__(spark, output)
        self._raise_below = raise_below
        self._clear_at = clear_at
        voltage_ddl = "id string, timestamp timestamp_ntz, part string, value double"
        alarm_ddl = "id string, raised_at timestamp_ntz, cleared_at timestamp_ntz, min_voltage double, part string"
        diff_options = {"change_columns": ["outcome string"], "buckets": buckets}
        self._voltages = self._buffered_table(
            "voltages", voltage_ddl, "part", _merge_min_voltages, buckets=buckets
        )
        self._runs = self._buffered_table(
            "runs", voltage_ddl, "part", apply_difference, **diff_options
        )
        self._alarms = self._buffered_table(
            "alarms", alarm_ddl, "part", apply_difference, **diff_options
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        voltages = _with_partition(
            LongTable(batch_df).points(Selection(["battery_voltage"])).drop("resource"),
            self._voltages,
        )
        self._voltages.add(voltages, batch_id)
        day_start_expr = "CAST(date(timestamp) AS timestamp_ntz) AS midnight"
        with cached(
            voltages.selectExpr("id", "part", day_start_expr).distinct()
        ) as days:
            self._runs.add(self._changed_runs(days), batch_id)
            self._alarms.add(
                self._changed_alarms(
                    days.groupBy("id").agg(F.expr("min(midnight) AS restart"))
                ),
                batch_id,
            )

    def _changed_runs(self, days: DataFrame) -> DataFrame:
        """Diff recomputed and stored runs. Each run is stored like a reading, with its start time and minimum value."""
        parts = self._voltages.partitions_of(days)
        voltages, stored_runs = (
            salted_join(table.read(parts), days, ["id", "part"], "left_semi")
            for table in (self._voltages, self._runs)
        )
        runs = self._runs_in(voltages, ["id", "part"], keep=F.lit(True))
        return row_difference(
            stored_runs,
            runs.selectExpr("id", "part", "start_time AS timestamp", "lowest AS value"),
        )

    def _changed_alarms(self, first_days: DataFrame) -> DataFrame:
        """Diff recomputed and stored alarms.

        Alarms are partitioned by clear date, so those cleared before a logger's first affected day are skipped.
        """
        stored = (
            _read_partitions_since(self._alarms, first_days, "restart")
            .join(first_days, "id")
            .where(f"coalesce(cleared_at, {_OPEN_END_TIMESTAMP}) >= restart")
            .drop("restart")
        )
        starts = (
            first_days.union(stored.select("id", "raised_at"))
            .groupBy("id")
            .agg(F.expr("min(restart) AS restart"))
        )
        runs = (
            _read_partitions_since(self._runs, starts, "restart")
            .join(starts, "id")
            .where("timestamp >= restart")
        )
        new = self._runs_in(runs, ["id"], keep=F.col("state")).selectExpr(
            "id",
            "start_time AS raised_at",
            "next_time AS cleared_at",
            "lowest AS min_voltage",
        )
        return row_difference(
            stored,
            _with_partition(
                new, self._alarms, f"coalesce(cleared_at, {_OPEN_END_TIMESTAMP})"
            ),
        )

    def _runs_in(self, voltages: DataFrame, keys: list[str], keep: Column) -> DataFrame:
        """Group voltages into runs of consecutive low or high values.

        Values between the thresholds cannot change the alarm state and are dropped, so an alarm is a run of low values.
        """
        is_low = F.col("value") < self._raise_below
        timeline = Timeline(voltages, keys, F.expr("min(value) AS value"))
        return timeline.where(is_low | (F.col("value") >= self._clear_at)).runs(
            is_low, "value", keep=keep
        )

    def result(self) -> DataFrame:
        return self._alarms.read().drop("part")


def _merge_min_voltages(stored: DataFrame, voltages: DataFrame) -> DataFrame:
    return (
        stored.unionByName(voltages)
        .groupBy(*_POINT_KEY, "part")
        .agg(F.expr("min(value) AS value"))
    )


def stream_point_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logger feed and return the latest valid value per series and timestamp."""
    job = CleanPoints(spark, new_scratch_path(spark, "stream-points"))
    return job.catch_up(stream_table(spark, data_dir, job.source_table))


def stream_power_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logger's power by joining voltage and current readings that may arrive days apart."""
    job = PowerJoin(spark, new_scratch_path(spark, "stream-power"))
    return job.catch_up(stream_table(spark, data_dir, job.source_table))


def stream_voltage_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logger feed and return each logger's open and cleared low-battery alarms."""
    job = VoltageAlarms(spark, new_scratch_path(spark, "stream-alarms"))
    return job.catch_up(stream_table(spark, data_dir, job.source_table))
