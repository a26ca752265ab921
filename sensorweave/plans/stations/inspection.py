"""Inspect individual parts of the station mapping to validate a register before building its graph."""

from pyspark.sql import DataFrame, SparkSession

from sensorweave.graph import RDF_TYPE, Triple, Var
from sensorweave.plans.stations.mapping import (
    LINKS,
    SENSOR_TEMPLATE,
    explode_measurands,
    build_label_graph,
    measurement_series,
    read_station_graph,
    build_sensors,
    station_iris,
)
from sensorweave.plans.stations.register import deduplicate_stations
from sensorweave.series import Selection
from sensorweave.sources.tables import read_table


def station_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IRIs that identify each station, its municipality and its type in external graph tools."""
    iris = station_iris()
    return (
        read_table(spark, data_dir, "stations")
        .select(*iris)
        .distinct()
        .select("station_id", *iris.values())
        .toDF("station_id", "station", "municipality", "station_type")
    )


def station_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sensor per station and measurand, with all its identifiers."""
    stations = deduplicate_stations(read_table(spark, data_dir, "stations"))
    return build_sensors(
        stations, explode_measurands(read_table(spark, data_dir, "measurands"))
    ).select(
        "station_id",
        "resource",
        "measurand",
        "id",
        station_iris()["station_id"].alias("station"),
        "sensor",
        "node",
    )


def sensor_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triples that describe the sensors, including the edges to and from their stations."""
    return SENSOR_TEMPLATE.expand(
        station_sensors(spark, data_dir), station_iris(), keys=["sensor"]
    ).triples()


def series_link_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triples that link each sensor to the ID and resource of its time series."""
    return (
        LINKS.template()
        .expand(station_sensors(spark, data_dir), keys=["node"])
        .triples()
    )


def category_label_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label triples of municipalities and station types, which reveal spelling variants in the register."""
    return build_label_graph(read_table(spark, data_dir, "stations")).triples()


def class_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every station, sensor and measurand in the graph with its RDF class."""
    return read_station_graph(spark, data_dir).match(
        Triple(Var("node"), RDF_TYPE, Var("class"))
    )


def measurand_series(
    spark: SparkSession, data_dir: str, *, resource: str = "wind_speed"
) -> DataFrame:
    """Return one measurement column as (id, timestamp, value) points, using the graph's series IDs."""
    series = measurement_series(read_table(spark, data_dir, "measurements"))
    return series.points(Selection([resource])).drop("resource")
