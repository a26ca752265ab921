"""Sensor inventory queries over the equipment graph. Only asserted triples are used, with no inference."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.graph import Const, Kind, Triple, Var
from sensorweave.operators.skew import salted_join
from sensorweave.plans.equipment.context import (
    HAS_SENSOR,
    INSTALLED_AT,
    IS_GATEWAY,
    IS_SENSOR,
    LINKS,
    equipment_graph,
)
from sensorweave.series.links import NODE, SENSOR

_LABEL = Triple(SENSOR, "label", Var("label", Kind.STRING))
_NAMEPLATE = [
    _LABEL,
    Triple(SENSOR, "serialNumber", Var("serial_number", Kind.STRING)),
    Triple(SENSOR, "installedYear", Var("installed_year", Kind.YEAR)),
]


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensors that have a label, serial number and installation year, with one row per combination."""
    return equipment_graph(spark, data_dir).match(*_NAMEPLATE, IS_SENSOR)


def chain_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each station's sensors, return the parent (``holder``) of the sensor's device and the parent's label."""
    device, holder = Var("device"), Var("holder")
    matches = equipment_graph(spark, data_dir).match(
        HAS_SENSOR,
        Triple(SENSOR, "componentOf", device),
        Triple(device, "componentOf", holder),
        Triple(holder, "label", Var("holder_label", Kind.STRING)),
    )
    return matches.select("station", "holder", "holder_label")


def constraint_semi_join(
    spark: SparkSession, data_dir: str, *, resource: str = "battery_voltage"
) -> DataFrame:
    """Return all sensors of the gateway stations that monitor ``resource``, without duplicates."""
    graph = equipment_graph(spark, data_dir)
    resource_matches = graph.match(
        Triple(NODE, "hasResource", Const(resource, Kind.STRING)),
        LINKS.of_sensor(),
        HAS_SENSOR,
    )
    gateways = (
        resource_matches.select("station")
        .distinct()
        .join(graph.match(IS_GATEWAY), "station", "left_semi")
    )
    return salted_join(graph.match(HAS_SENSOR), gateways, ["station"], "left_semi")


def sensor_property_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a flat inventory with one row per sensor and nulls for missing properties.

    Multi-valued properties resolve to their minimum. A single aggregation by subject avoids a join per property.
    """
    properties = [*_NAMEPLATE, INSTALLED_AT]

    def extract_object(pattern: Triple) -> Column:
        return F.expr(
            f"if(p = '{pattern.predicate}' AND o_type = '{pattern.object.kind.value}', o, NULL)"
        )

    return (
        equipment_graph(spark, data_dir)
        .statements()
        .where(
            F.col("p").isin([pattern.predicate for pattern in (IS_SENSOR, *properties)])
        )
        .groupBy(F.col("s").alias("sensor"))
        .agg(
            *(
                F.min(extract_object(pattern)).alias(pattern.object.name)
                for pattern in properties
            ),
            F.count(extract_object(_LABEL)).alias("label_count"),
            F.bool_or(extract_object(IS_SENSOR) == IS_SENSOR.object.value).alias(
                "is_sensor"
            ),
        )
        .where("is_sensor")
        .drop("is_sensor")
    )
