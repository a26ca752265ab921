"""Shared readers and triple patterns for the equipment graph and logger series."""

from pyspark.sql import DataFrame, SparkSession

from sensorweave.functions.names import strip_prefix
from sensorweave.graph import DeliveredGraph, Graph, Triple, Var
from sensorweave.series import Federation, Links, LongTable, SeriesView
from sensorweave.series.links import SENSOR
from sensorweave.sources.database import DatabaseLog, Store
from sensorweave.sources.tables import read_parquet, read_table

# The equipment graph uses short predicates and prefixed station IDs (wx:ST001 for ST001).
LINKS = Links()
STATION_PREFIX = "wx:"

STATION = Var("station")
HAS_SENSOR = Triple(STATION, "hasSensor", SENSOR)
INSTALLED_AT = Triple(SENSOR, "installedAt", STATION)
IS_SENSOR = Triple(SENSOR, "type", "wx:Sensor")
IS_GATEWAY = Triple(STATION, "type", "wx:Gateway")


def equipment_graph(spark: SparkSession, data_dir: str) -> DeliveredGraph:
    """Read the triples from all mapping runs as a single graph."""
    return DeliveredGraph(read_table(spark, data_dir, "context_triples"))


def logger_series(spark: SparkSession, data_dir: str) -> LongTable:
    """Read the exported logger history as time series."""
    return LongTable(read_table(spark, data_dir, "series_points"))


def stored_points(spark: SparkSession, store: Store) -> SeriesView:
    """Read the logger series from Parquet files or a database."""
    if isinstance(store, str):
        return LongTable(read_parquet(spark, store, "series_points"))
    return DatabaseLog(spark, *store)


def equipment_federation(spark: SparkSession, data_dir: str) -> Federation:
    """Build a federated view of the equipment graph and the logger series."""
    return Federation(
        equipment_graph(spark, data_dir), logger_series(spark, data_dir), LINKS
    )


def series_stations(graph: Graph) -> DataFrame:
    """Map each series (``resource``, ``id``) to every ``station_id`` where one of its sensors is installed."""
    return (
        graph.match(INSTALLED_AT, *LINKS.patterns())
        .select(
            "resource",
            "id",
            strip_prefix("station", STATION_PREFIX).alias("station_id"),
        )
        .where("station_id IS NOT NULL")
        .distinct()
    )
