"""Incremental aggregations over a stream of measurements."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.operators.sessions import sessionize, merge_spans
from sensorweave.plans.stations.register import complete_stations
from sensorweave.sources.sinks import MergeTable
from sensorweave.sources.tables import read_table, stream_table
from sensorweave.streaming.job import StreamJob
from sensorweave.workspace import new_scratch_path


class WindowedStats(StreamJob):
    """Maintains the count, sum, min and max of the ``reading`` column per station group and time window.

    ``groups`` has one row per station to include, with its ``station_id`` and the string columns to group
    by. The output table, ``{output}/windows``, is partitioned by day. Changes to ``groups`` apply only to
    later batches.
    """

    source_table = "measurements"

    def __init__(
        self, groups: DataFrame, output: str, *, reading: str, length: str, slide: str
    ):
        super().__init__(groups.sparkSession, output)
        self._groups = groups
        self._reading = reading
        self._length = length
        self._slide = slide
        self._keys = [name for name in groups.columns if name != "station_id"]
        schema = (
            f"{', '.join(f'{name} string' for name in self._keys)}, window_start timestamp_ntz, "
            "readings bigint, total double, lowest double, highest double, window_date date"
        )
        self._windows = MergeTable(
            self.spark, f"{output}/windows", schema, "window_date"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        station_stats = (
            batch_df.where(F.isnotnull(self._reading))
            .groupBy(
                "station_id",
                F.window("timestamp", self._length, self._slide).start.alias(
                    "window_start"
                ),
            )
            .agg(
                F.count("*").alias("readings"),
                F.sum(self._reading).alias("total"),
                F.min(self._reading).alias("lowest"),
                F.max(self._reading).alias("highest"),
            )
        )
        changes = station_stats.join(self._groups, "station_id").drop("station_id")
        self._windows.merge(
            changes.selectExpr("*", "date(window_start) AS window_date"),
            self._add,
            number=batch_id,
        )

    def _add(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        return (
            stored.unionByName(changes)
            .groupBy(*self._keys, "window_start", "window_date")
            .agg(
                F.expr("sum(readings) AS readings"),
                F.expr("sum(total) AS total"),
                F.expr("min(lowest) AS lowest"),
                F.expr("max(highest) AS highest"),
            )
        )

    def result(self) -> DataFrame:
        return self._windows.read().selectExpr(
            *self._keys,
            "window_start",
            "readings",
            "total / readings AS mean",
            "lowest",
            "highest",
        )


class CoastalHourly(WindowedStats):
    """Hourly temperature statistics for coastal stations, grouped by name and municipality."""

    def __init__(self, register: DataFrame, output: str):
        coastal_stations = complete_stations(register).where("station_type = 'coastal'")
        groups = coastal_stations.select("station_id", "name", "muni_name")
        super().__init__(
            groups, output, reading="temperature", length="1 hour", slide="1 hour"
        )

    def result(self) -> DataFrame:
        hourly_stats = super().result()
        return hourly_stats.toDF(
            "name",
            "muni_name",
            "hour_start",
            "data_points",
            "avg_temp",
            "min_temp",
            "max_temp",
        )


class SlidingWind(WindowedStats):
    """Wind speed statistics per municipality over six-hour windows that slide every three hours."""

    def __init__(self, register: DataFrame, output: str):
        groups = complete_stations(register).select("station_id", "muni_name")
        super().__init__(
            groups, output, reading="wind_speed", length="6 hours", slide="3 hours"
        )

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .drop("lowest")
            .withColumnsRenamed({"mean": "avg_wind", "highest": "max_wind"})
        )


class WindEpisodes(StreamJob):
    """Sessionizes each station's high-wind readings into episodes, stored in ``{output}/episodes``.

    The default threshold is near-gale force. A late reading may extend an episode or merge two episodes.
    """

    source_table = "measurements"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        *,
        at_least: float = 13.9,
        gap: timedelta = timedelta(hours=3),
    ):
        super().__init__(spark, output)
        self._at_least, self._gap = at_least, gap
        schema = (
            "station_id string, start_time timestamp_ntz, end_time timestamp_ntz, "
            "readings bigint, max_wind double, end_date date"
        )
        self._episodes = MergeTable(spark, f"{output}/episodes", schema, "end_date")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        high_wind = batch_df.where(F.col("wind_speed") >= self._at_least)
        spans = sessionize(
            high_wind,
            ["station_id"],
            self._gap,
            F.expr("count(*) AS readings"),
            F.expr("max(wind_speed) AS max_wind"),
        )
        # Episodes that ended more than one session gap before the batch's earliest reading cannot change.
        lookback = high_wind.select(
            (F.col("timestamp") - F.lit(self._gap)).cast("date").alias("end_date")
        )
        self._episodes.merge(
            spans,
            self._join,
            number=batch_id,
            scope=lambda: self._episodes.partitions_from(lookback),
        )

    def _join(self, stored: DataFrame, spans: DataFrame) -> DataFrame:
        return merge_spans(
            stored.drop("end_date").unionByName(spans),
            ["station_id"],
            self._gap,
            F.expr("sum(readings) AS readings"),
            F.expr("max(max_wind) AS max_wind"),
        ).selectExpr("*", "date(end_time) AS end_date")

    def result(self) -> DataFrame:
        return self._episodes.read().drop("end_date")


def stream_coastal_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly temperature statistics for coastal stations from a stream of readings."""
    job = CoastalHourly(
        read_table(spark, data_dir, "stations"),
        new_scratch_path(spark, "stream-coastal"),
    )
    return job.catch_up(stream_table(spark, data_dir, job.source_table))


def stream_sliding_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind statistics per municipality over sliding six-hour windows from a stream of readings."""
    job = SlidingWind(
        read_table(spark, data_dir, "stations"), new_scratch_path(spark, "stream-wind")
    )
    return job.catch_up(stream_table(spark, data_dir, job.source_table))


def stream_wind_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's high-wind episodes from a stream of readings."""
    job = WindEpisodes(spark, new_scratch_path(spark, "stream-episodes"))
    return job.catch_up(stream_table(spark, data_dir, job.source_table))
