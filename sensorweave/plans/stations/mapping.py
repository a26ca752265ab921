"""Map the register to a graph of stations and sensors, linked to time series in the measurement table."""

import json
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.functions.names import build_iri, title_case
from sensorweave.graph import (
    RDF_TYPE,
    RDFS_LABEL,
    Graph,
    Kind,
    MappedGraph,
    Template,
    Triple,
    Var,
    category_labels,
    label_template,
)
from sensorweave.operators.lookups import lookup_rows
from sensorweave.plans.stations.register import deduplicate_stations
from sensorweave.series import Federation, IdFormat, Links, SeriesView, WideTable
from sensorweave.sources.database import DatabaseTable, Store
from sensorweave.sources.tables import columns_of, read_parquet, read_table

NS = "http://example.org/"
LINKS = Links(NS)
# Series ID format shared by the graph and the measurement table.
EXTERNAL_ID = IdFormat("{key}_sensor_{resource}")

# The measured quantities: column name, IRI local name, label and unit.
MEASURANDS = [
    ("temperature", "MeasurandTemperature", "Temperature", "unit:DEG_C"),
    ("wind_speed", "MeasurandWindSpeed", "Wind Speed", "unit:M-PER-SEC"),
    ("precipitation", "MeasurandPrecipitation", "Precipitation", "unit:MilliM"),
]
RESOURCES = [column for column, *_ in MEASURANDS]
MAX_MEASURANDS = 1_000


def _build_entity_template(
    subject: Var, class_iri: str, properties: dict[str, Var]
) -> Template:
    """Build a template for an instance of an RDF class, with one parameter per property."""
    body = [
        Triple(subject, predicate, value) for predicate, value in properties.items()
    ]
    parameters = [subject, *properties.values()]
    return Template(
        parameters,
        [Triple(subject, RDF_TYPE, class_iri), *body],
        non_blank=[subject.name],
    )


# Parameters are named after the register's columns so that violations are reported by source column name.
STATION_TEMPLATE = _build_entity_template(
    Var("station_id"),
    NS + "WeatherStation",
    {
        RDFS_LABEL: Var("name", Kind.STRING),
        NS + "municipality": Var("municipality"),
        NS + "latitude": Var("latitude", Kind.DOUBLE),
        NS + "longitude": Var("longitude", Kind.DOUBLE),
        NS + "stationType": Var("station_type"),
        NS + "elevation": Var("elevation_m", Kind.LONG),
        NS + "installedYear": Var("installed_year", Kind.YEAR),
    },
)

STATION = Var("station")
SENSOR = Var("sensor")
MEASURAND = Var("measurand")

MEASURAND_TEMPLATE = _build_entity_template(
    MEASURAND,
    NS + "Measurand",
    {RDFS_LABEL: Var("label", Kind.STRING), NS + "hasUnit": Var("unit", Kind.STRING)},
)

SENSOR_TEMPLATE = _build_entity_template(
    SENSOR,
    NS + "Sensor",
    {NS + "measurand": MEASURAND, NS + "installedAt": Var("station_id")},
).with_inverse(NS + "installedAt", NS + "hasSensor")


@cache
def station_iris() -> Mapping[str, Column]:
    """Return the IRI expressions for a register row, keyed by source column."""
    return {
        "station_id": build_iri(NS, "station_id"),
        "municipality": build_iri(NS + "municipality/", "municipality"),
        "station_type": build_iri(NS + "StationType", title_case("station_type")),
    }


@cache
def _sensor_identifier_columns() -> Mapping[str, Column]:
    series_id = EXTERNAL_ID.column("station_id", "resource")
    return {
        "id": series_id,
        "sensor": build_iri(NS, series_id),
        "node": build_iri(NS + "ts/", series_id),
    }


def explode_measurands(measurands: DataFrame | None) -> Column:
    """Return an expression that generates one row per measurand, with its ``resource``, IRI, ``label`` and ``unit``.

    The few measurands are embedded as an array literal, so rows are exploded without a join or shuffle.
    """
    rows = (
        MEASURANDS
        if measurands is None
        else lookup_rows(measurands[columns_of("measurands")], MAX_MEASURANDS)
    )
    records = [
        {"resource": name, "measurand": NS + local_name, "label": label, "unit": unit}
        for name, local_name, label, unit in rows
    ]
    schema = (
        "array<struct<resource string, measurand string, label string, unit string>>"
    )
    return F.inline(F.from_json(F.lit(json.dumps(records)), schema))


def build_sensors(stations: DataFrame, measurands: Column) -> DataFrame:
    """Expand each station row with :func:`explode_measurands` and add the sensor and series identifiers."""
    return stations.select("*", measurands).withColumns(_sensor_identifier_columns())


def build_label_graph(register: DataFrame) -> MappedGraph:
    """Build a graph that labels each municipality and station type node with all its spelling variants."""
    iris = station_iris()
    muni_labels, type_labels = (
        category_labels(register, name, iris[name])
        for name in ("municipality", "station_type")
    )
    return muni_labels.merge(type_labels)


def station_graph(
    register: DataFrame, measurands: DataFrame | None = None
) -> MappedGraph:
    """Build the full graph as a view over the register. ``measurands`` defaults to the three in ``MEASURANDS``.

    A station with a null attribute gets no type or attribute triples, but keeps its sensors and series. Conflicting
    rows for a station fail the job. Sensor rows are denormalized with station, municipality and measurand
    attributes, so most queries need no join. Only station types can have multiple labels and need a lookup.
    """
    measurand_expr = explode_measurands(measurands)
    one_row = register.sparkSession.range(1, numPartitions=1)
    stations = deduplicate_stations(register)
    muni_template = label_template("municipality")
    arguments = {**station_iris(), "municipality_label": F.col("municipality")}
    graph = STATION_TEMPLATE.expand(
        stations, arguments, keys=["station_id"], carrying=[muni_template]
    ).merge(
        build_label_graph(register),
        MEASURAND_TEMPLATE.expand(one_row.select(measurand_expr), keys=["measurand"]),
        SENSOR_TEMPLATE.together_with(LINKS.template()).expand(
            build_sensors(stations, measurand_expr),
            arguments,
            keys=["sensor", "node"],
            carrying=[STATION_TEMPLATE, muni_template, MEASURAND_TEMPLATE],
        ),
    )
    return graph.with_nodes_apart(
        "station_id", "municipality", "station_type", "measurand", "sensor", "node"
    )


def read_station_graph(spark: SparkSession, data_dir: str) -> MappedGraph:
    """Build the station graph from the register and measurand tables in ``data_dir``."""
    return station_graph(
        read_table(spark, data_dir, "stations"),
        read_table(spark, data_dir, "measurands"),
    )


def measurement_series(measurements: DataFrame) -> WideTable:
    """Expose the measurement columns as time series, keyed by the graph's series IDs."""
    return WideTable(
        measurements, key="station_id", resources=RESOURCES, ids=EXTERNAL_ID
    )


def read_measurement_series(spark: SparkSession, store: Store) -> SeriesView:
    """Read the measurement time series from Parquet files or a database table."""
    if isinstance(store, str):
        return measurement_series(read_parquet(spark, store, "measurements"))
    return DatabaseTable(
        spark, *store, key="station_id", resources=RESOURCES, ids=EXTERNAL_ID
    )


def federation(graph: Graph, measurements: DataFrame) -> Federation:
    """Combine a mapped or stored station graph with a measurement table for federated queries."""
    return Federation(graph, measurement_series(measurements), LINKS)
