"""Queries over the equipment hierarchy and the station-to-gateway relay topology."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.functions.names import strip_prefix
from sensorweave.functions.times import HOUR, floor_time
from sensorweave.graph import Graph
from sensorweave.operators.components import component_roots
from sensorweave.operators.paths import ancestors, dominators, nearest_targets
from sensorweave.operators.skew import (
    repartition_by_size,
    hot_key_condition,
    salted_join,
)
from sensorweave.plans.equipment.context import (
    IS_GATEWAY,
    STATION_PREFIX,
    equipment_graph,
)
from sensorweave.sources.tables import read_table
from sensorweave.workspace import materialize

_RELAYS_TO = "relaysTo"
# Relative tolerance below which differences between hourly means are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-11
_MAX_HOURS_PER_MONTH = 31 * 24


def _gateways(graph: Graph) -> DataFrame:
    return graph.match(IS_GATEWAY).toDF("node")


def _relay_nodes(graph: Graph) -> DataFrame:
    """Return all gateways and relay link endpoints, with an ``is_gateway`` flag."""
    endpoints = graph.edges(_RELAYS_TO).selectExpr(
        "explode(array(s, o)) AS node", "false AS is_gateway"
    )
    nodes = endpoints.union(_gateways(graph).selectExpr("node", "true"))
    return nodes.groupBy("node").agg(F.expr("bool_or(is_gateway) AS is_gateway"))


def equipment_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive closure of ``componentOf``, with the distance to each ancestor."""
    return ancestors(equipment_graph(spark, data_dir).edges("componentOf"))


def relay_hops_to_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's nearest gateway and hop count. Both are null if no gateway is reachable."""
    graph = equipment_graph(spark, data_dir)
    routes = nearest_targets(graph.edges(_RELAYS_TO), _gateways(graph))
    return (
        _relay_nodes(graph)
        .join(routes, "node", "left")
        .selectExpr("node", "hops", "target AS gateway")
    )


def relay_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's connected component, identified by its smallest node, with node and gateway counts."""
    graph = equipment_graph(spark, data_dir)
    members = (
        _relay_nodes(graph)
        .join(component_roots(graph.edges(_RELAYS_TO)), "node", "left")
        .selectExpr("node", "coalesce(root, node) AS network", "is_gateway")
    )
    sizes = members.groupBy("network").agg(
        F.expr("count(*) AS nodes"), F.expr("count_if(is_gateway) AS gateways")
    )
    return salted_join(members, sizes, ["network"]).select(
        "node", "network", "nodes", "gateways"
    )


def relay_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single points of failure and count the stations that lose all gateway routes when each one fails."""
    graph = equipment_graph(spark, data_dir)
    node_dominators = dominators(graph.edges(_RELAYS_TO), _gateways(graph))
    return node_dominators.groupBy(F.col("dominator").alias("node")).agg(
        F.expr("count(*) AS cut_off")
    )


def _aggregate_station_days(readings: DataFrame) -> DataFrame:
    """Aggregate to one row per station and ``day``, with 24 hourly ``means`` and a ``heard`` bitmask of hours with data.

    Only hot keys are pre-aggregated before the shuffle; a sparse day could emit 24 partial sums for one reading.
    """
    keys = ["station_id", "day"]
    df = readings.withColumns(
        {
            "day": F.expr("date(timestamp)"),
            "hour": F.hour(floor_time("timestamp", HOUR)),
        }
    )
    is_hot = hot_key_condition(df, keys)
    means = F.array(
        *(
            F.expr(f"avg(temperature) FILTER (WHERE hour = {hour})")
            for hour in range(24)
        )
    )
    regular_df, hot_df = (
        subset.groupBy(*keys).agg(
            F.expr("bit_or(shiftleft(1, hour)) AS heard"), means.alias("means")
        )
        for subset in (repartition_by_size(df.where(~is_hot), keys), df.where(is_hot))
    )
    return regular_df.unionByName(hot_df)


def _join_hourly_temperatures(pairs: DataFrame, station_days: DataFrame) -> DataFrame:
    """Return each pair's temperatures (``here`` and ``there``) for every hour in which both stations reported.

    Joining by month keeps a pair's days co-located, so they are partially aggregated before the next shuffle.
    """
    station_days = station_days.withColumn("month", F.trunc("day", "month"))
    receivers = station_days.withColumnsRenamed(
        {name: f"other_{name}" for name in ("day", "heard", "means")}
    )
    receivers = receivers.withColumnRenamed("station_id", "other_id")
    senders = station_days.join(pairs, "station_id")
    return (
        salted_join(
            senders,
            receivers,
            ["other_id", "month"],
            skewed_like=pairs,
            weight=str(_MAX_HOURS_PER_MONTH),
        )
        .where(F.datediff("day", "other_day") == 0)
        .selectExpr("*", "posexplode(means) AS (hour, here)")
        .where("getbit(heard & other_heard, hour) = 1")
        .selectExpr("station_id", "other_id", "here", "other_means[hour] AS there")
    )


def linked_station_correlation(
    spark: SparkSession, data_dir: str, *, min_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation of hourly temperatures between the endpoints of each relay link.

    The correlation is null if either temperature is constant. The readings are shuffled once, and the joins
    shuffle one row per day instead of one per hour.
    """
    pairs = (
        equipment_graph(spark, data_dir)
        .edges(_RELAYS_TO)
        .select(strip_prefix("s", STATION_PREFIX), strip_prefix("o", STATION_PREFIX))
        .toDF("station_id", "other_id")
        .where("station_id <> other_id")
    )
    station_days = materialize(
        _aggregate_station_days(read_table(spark, data_dir, "measurements")),
        "station-days",
    )
    paired_temperatures = _join_hourly_temperatures(pairs, station_days)
    has_variance = " AND ".join(
        f"max({side}) - min({side}) > {_ROUNDING_TOLERANCE} * (1 + max(abs({side})))"
        for side in ("here", "there")
    )
    pearson = "covar_pop(here, there) / (stddev_pop(here) * stddev_pop(there))"
    return (
        paired_temperatures.groupBy("station_id", "other_id")
        .agg(
            F.expr("count(*) AS hours"),
            F.expr(f"if({has_variance}, {pearson}, NULL) AS correlation"),
        )
        .where(F.col("hours") >= min_hours)
    )
