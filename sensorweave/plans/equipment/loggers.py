"""Queries that combine logger series with the equipment graph."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.functions.numbers import is_finite
from sensorweave.functions.times import DAY, HOUR, floor_time
from sensorweave.graph import Triple, Var
from sensorweave.operators.paths import ancestors
from sensorweave.operators.resampling import as_of_join
from sensorweave.operators.skew import salted_join
from sensorweave.plans.equipment.context import (
    INSTALLED_AT,
    LINKS,
    equipment_federation,
    equipment_graph,
    logger_series,
    series_stations,
)
from sensorweave.plans.readings.quality import MAX_READING_INTERVAL
from sensorweave.series import Question, Readings, Selection, aggregates
from sensorweave.series.links import NODE
from sensorweave.series.views import SERIES_KEY
from sensorweave.sources.tables import read_table
from sensorweave.workspace import materialize

LOGGER_RESOURCES = [
    "battery_voltage",
    "load_current",
    "cabinet_temperature",
    "signal_strength",
]

DAILY_EQUIPMENT_HEALTH = Question(
    [INSTALLED_AT, LINKS.of_sensor(), Triple(NODE, "hasUnit", Var("unit"))],
    series=[
        Readings(NODE, {**aggregates.VALUE_STATS, "last_value": aggregates.LAST_VALUE})
    ],
    group_by=["station", "resource", "unit"],
    every=DAY,
)


def federated_pattern_query(
    spark: SparkSession, data_dir: str, *, question: Question = DAILY_EQUIPMENT_HEALTH
) -> DataFrame:
    """Run a declarative query over the equipment graph and the logger series.

    The default query returns the daily count, mean, range and last value per station, resource and unit.
    """
    return equipment_federation(spark, data_dir).answer(question)


def graph_series_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each point to every sensor whose series node matches its ID and resource."""
    question = Question(
        [LINKS.of_sensor()],
        series=[Readings(NODE)],
        select=["sensor", "resource", "id", "timestamp", "value"],
    )
    return equipment_federation(spark, data_dir).answer(question)


def series_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and range per station and resource. A series is counted once per linked sensor."""
    question = Question(
        [INSTALLED_AT, LINKS.of_sensor()],
        series=[Readings(NODE, aggregates.VALUE_STATS)],
        group_by=["station", "resource"],
    )
    return equipment_federation(spark, data_dir).answer(question)


def hierarchy_series_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the count, mean and range of the series to each asset in the hierarchy, up to the station.

    A series is counted once per asset, even if several sensors or paths connect them.
    """
    graph = equipment_graph(spark, data_dir)
    sensor_assets = ancestors(graph.edges("componentOf"), with_cycles=True).selectExpr(
        "node AS sensor", "ancestor AS asset"
    )
    asset_series = (
        graph.match(*LINKS.patterns())
        .join(sensor_assets, "sensor")
        .select("asset", *SERIES_KEY)
        .distinct()
    )
    return (
        logger_series(spark, data_dir)
        .summaries(aggregates.VALUE_STATS.values())
        .join(asset_series, SERIES_KEY)
        .groupBy("asset", "resource")
        .agg(
            F.expr("count(*) AS series"),
            *aggregates.merge_partials(aggregates.VALUE_STATS),
        )
    )


def series_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each series as ``linked``, ``unlinked`` (has data but no sensor references it) or ``no_points``."""
    sensor_counts = (
        equipment_graph(spark, data_dir)
        .match(*LINKS.patterns())
        .groupBy(*SERIES_KEY)
        .agg(F.expr("count(DISTINCT sensor) AS sensors"))
    )
    point_counts = (
        logger_series(spark, data_dir)
        .points()
        .groupBy(*SERIES_KEY)
        .agg(F.expr("count(*) AS points"))
    )
    status = "CASE WHEN points = 0 THEN 'no_points' WHEN sensors = 0 THEN 'unlinked' ELSE 'linked' END"
    return (
        sensor_counts.join(point_counts, SERIES_KEY, "full")
        .fillna(0)
        .selectExpr("*", f"{status} AS status")
    )


def series_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the logger history into a wide table with each resource's last value per hour.

    Timestamp ties are broken by ``received_at``, so a late correction supersedes the original value.
    """
    last_values = [
        F.expr(
            f"max(if(resource = '{resource}', struct(timestamp, received_at, value), NULL)).value AS {resource}"
        )
        for resource in LOGGER_RESOURCES
    ]
    return (
        read_table(spark, data_dir, "series_points")
        .where(is_finite("value") & F.col("resource").isin(LOGGER_RESOURCES))
        .groupBy("id", floor_time("timestamp", HOUR).alias("hour_start"))
        .agg(*last_values)
    )


def equipment_weather_asof(
    spark: SparkSession, data_dir: str, *, within: timedelta = MAX_READING_INTERVAL
) -> DataFrame:
    """As-of join each battery voltage to its station's latest air temperature, with ``within`` as the tolerance."""
    resource = "battery_voltage"
    stations = series_stations(equipment_graph(spark, data_dir)).where(
        F.col("resource") == resource
    )
    points = logger_series(spark, data_dir).points(Selection([resource]))
    voltages = salted_join(points, stations, SERIES_KEY, by_size=True)
    weather = read_table(spark, data_dir, "measurements")
    joined = as_of_join(
        materialize(voltages, "voltages"),
        weather,
        ["station_id"],
        "temperature",
        within=within,
    )
    return joined.selectExpr(
        "station_id",
        "id",
        "timestamp",
        "value AS voltage",
        "known.timestamp AS weather_time",
        "known.value AS temperature",
    )
