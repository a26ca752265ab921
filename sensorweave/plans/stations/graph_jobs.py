"""Jobs that persist, refresh, validate and export the station graph."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.functions.names import local_name
from sensorweave.graph import RDF_TYPE, Graph, StoredGraph
from sensorweave.graph.editing import difference
from sensorweave.graph.terms import TRIPLE_SCHEMA
from sensorweave.graph.turtle import export_turtle
from sensorweave.operators.changes import apply_difference
from sensorweave.plans.stations.deliveries import upsert_register
from sensorweave.plans.stations.mapping import (
    NS,
    STATION_TEMPLATE,
    read_station_graph,
    station_graph,
    station_iris,
)
from sensorweave.plans.stations.register import read_register
from sensorweave.sources.sinks import AppendTable, BufferedTable, replace_table
from sensorweave.sources.tables import read_parquet, read_table, table_path
from sensorweave.workspace import materialize, new_scratch_path, run_concurrently


class GraphStore:
    """A graph stored in ``{output}/graph``, partitioned by predicate so that triple patterns can prune partitions."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self._table = BufferedTable(
            spark,
            f"{output}/graph",
            TRIPLE_SCHEMA,
            "p",
            apply_difference,
            change_columns=["outcome string"],
        )
        self._changes = AppendTable(
            spark,
            f"{output}/graph_changes",
            f"{TRIPLE_SCHEMA}, outcome string",
            "refresh_no",
        )

    def read(self) -> StoredGraph:
        """Return the current state of the graph."""
        if not self._table.exists():
            raise FileNotFoundError(f"no graph has been stored in {self._output}")
        return StoredGraph(self._table.read())

    def replace(self, graph: Graph) -> StoredGraph:
        """Overwrite the stored graph with ``graph``."""
        self._table.replace(graph.triples())
        return self.read()

    def refresh(self, graph: Graph) -> DataFrame:
        """Update the stored graph to match ``graph``, and return the added and removed triples.

        The change log is written to ``{output}/graph_changes`` before the graph is modified, so an interrupted
        run cannot leave a change unpublished. Only the changed triples are written.
        """
        batch_id = self._table.next_number()
        self._changes.write(difference(self.read(), graph), batch_id)
        changes = self._changes.batch(batch_id)
        self._table.add(changes, batch_id)
        return changes

    def compact(self) -> None:
        """Compact buffered changes into the graph's base files."""
        self._table.compact()


@dataclass(frozen=True)
class GraphBuildResult:
    """Outputs of a graph build: the stored graph, the dropped stations with reasons, and size metrics."""

    graph: StoredGraph
    dropped: DataFrame
    size: DataFrame


def build_station_graph(
    spark: SparkSession,
    register_path: str,
    output: str,
    *,
    register_format: str = "parquet",
    measurands_path: str | None = None,
) -> GraphBuildResult:
    """Map the register to a graph, overwriting ``{output}/graph``, and write reports to ``{output}/reports``."""
    register = read_register(spark, register_path, register_format)
    measurands = (
        read_parquet(spark, measurands_path, "measurands") if measurands_path else None
    )
    unmapped = find_register_violations(register).where("problem = 'missing'")
    graph, dropped = run_concurrently(
        spark,
        lambda: GraphStore(spark, output).replace(station_graph(register, measurands)),
        lambda: replace_table(unmapped, f"{output}/reports/dropped_stations"),
    )
    size = graph.triples().selectExpr(
        "count(*) AS triples",
        f"count_if(p = '{RDF_TYPE}' AND o = '{NS}WeatherStation') AS stations",
        f"count_if(p = '{RDF_TYPE}' AND o = '{NS}Sensor') AS sensors",
    )
    return GraphBuildResult(
        graph, dropped, replace_table(size, f"{output}/reports/graph_size")
    )


def find_register_violations(register: DataFrame) -> DataFrame:
    """Validate the register against the station template and return the violations by station and column."""
    return STATION_TEMPLATE.check(
        register, station_iris(), identify_by=["station_id"]
    ).distinct()


def station_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the register to a stored graph of stations, sensors and series links, and return its triples."""
    result = build_station_graph(
        spark,
        table_path(data_dir, "stations"),
        new_scratch_path(spark, "station-graph"),
        measurands_path=table_path(data_dir, "measurands"),
    )
    return result.graph.triples()


def station_graph_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the register's deliveries to a stored station graph and return the added and removed triples."""
    register, measurands, lines = (
        read_table(spark, data_dir, name)
        for name in ("stations", "measurands", "station_lines")
    )
    store = GraphStore(spark, new_scratch_path(spark, "graph-refresh"))
    _, updated_graph = run_concurrently(
        spark,
        lambda: store.replace(station_graph(register, measurands)),
        lambda: station_graph(
            materialize(upsert_register(register, lines), "register"), measurands
        ),
    )
    return store.refresh(updated_graph)


def turtle_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the station graph as Turtle for external graph tools, and return the lines written."""
    return export_turtle(
        read_station_graph(spark, data_dir), new_scratch_path(spark, "export")
    )


def template_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find register values that are missing, invalid in an IRI or not a four-digit year."""
    return find_register_violations(read_table(spark, data_dir, "stations"))


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triples in the station graph, by predicate and in total."""
    by_predicate = read_station_graph(spark, data_dir).triples().groupBy("p").count()
    with_total = by_predicate.rollup("p").agg(F.sum("count").alias("triples"))
    return with_total.select(
        F.coalesce(local_name("p"), F.lit("total")).alias("predicate"), "triples"
    )
