"""Logger activity metrics, computed from compact daily summaries retained longer than the raw points."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.functions.sketches import distinct_sketch
from sensorweave.plans.equipment.context import logger_series
from sensorweave.sources.sinks import MergeTable, with_reading_date
from sensorweave.workspace import new_scratch_path


class DailyActivity:
    """A table of point counts and HyperLogLog sketches of series IDs, per resource and day."""

    def __init__(self, spark: SparkSession, output: str):
        schema = (
            "resource string, reading_date date, points bigint, ids binary, month date"
        )
        self._table = MergeTable(spark, f"{output}/daily_activity", schema, "month")

    def summarise(self, points: DataFrame) -> None:
        """Aggregate ``points`` and upsert the summaries by resource and day."""
        daily_summaries = (
            with_reading_date(points)
            .groupBy("resource", "reading_date")
            .agg(F.expr("count(*) AS points"), distinct_sketch("id").alias("ids"))
            .withColumn("month", F.trunc("reading_date", "month"))
        )
        self._table.merge(
            daily_summaries,
            lambda existing, updates: existing.join(
                updates, ["resource", "reading_date"], "left_anti"
            ).unionByName(updates),
        )

    def between(self, start: date, end: date) -> DataFrame:
        """Return ``points`` and estimated ``active`` series per resource from ``start`` to ``end``, inclusive."""
        return (
            self._table.read()
            .where(
                F.col("month").between(start.replace(day=1), end)
                & F.col("reading_date").between(start, end)
            )
            .groupBy("resource")
            .agg(
                F.expr("sum(points) AS points"),
                F.expr("hll_sketch_estimate(hll_union_agg(ids)) AS active"),
            )
        )

    def by_day(self) -> DataFrame:
        """Return the point count and estimated daily and trailing 7-day active series, per resource and day."""
        return (
            self._table.read()
            .selectExpr("*", "explode(sequence(0, 6)) AS age")
            .groupBy("resource", F.expr("reading_date + age AS reading_date"))
            .agg(
                F.expr("sum(if(age = 0, points, 0)) AS points"),
                F.expr("max(if(age = 0, hll_sketch_estimate(ids), 0)) AS active_day"),
                F.expr("hll_sketch_estimate(hll_union_agg(ids)) AS active_week"),
            )
            .where("points > 0")
        )


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active logger series per day and over the trailing 7 days."""
    activity = DailyActivity(spark, new_scratch_path(spark, "activity"))
    activity.summarise(logger_series(spark, data_dir).points())
    return activity.by_day()
