"""Equipment graph maintenance: incremental merges, validation and inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.functions.sketches import distinct_sketch
from sensorweave.graph.editing import merge_aliases, with_expanded_names
from sensorweave.graph.ontology import Ontology
from sensorweave.plans.equipment.context import equipment_graph
from sensorweave.sources.sinks import DEFAULT_BUCKETS, AppendTable, BufferedTable
from sensorweave.sources.tables import SCHEMAS, read_table
from sensorweave.workspace import new_scratch_path, run_concurrently

_TRIPLE = ["s", "p", "o", "o_type"]


class AccumulatedGraph:
    """Deduplicated triples from all mapping runs, stored in ``{output}/graph``.

    Runs are identified by ``mapped_at``. ``{output}/sent`` logs the triples received from each run, so late,
    partial or repeated deliveries are not double-counted. Each merge writes only new records.
    """

    def __init__(
        self, spark: SparkSession, output: str, *, buckets: int = DEFAULT_BUCKETS
    ):
        self._spark = spark
        schema = "s string, p string, o string, o_type string, first_mapped_at timestamp_ntz, runs bigint, bucket int"
        self._graph = BufferedTable(
            spark, f"{output}/graph", schema, "bucket", _merge_runs, buckets=buckets
        )
        self._sent = AppendTable(spark, f"{output}/sent", SCHEMAS["context_triples"])
        self.quarantine = AppendTable(
            spark, f"{output}/quarantine", SCHEMAS["context_triples"]
        )

    def merge(self, incoming: DataFrame) -> None:
        """Merge triples from one or more mapping runs. Rows with a null subject or object are quarantined."""
        batch_no = self._graph.next_number()
        is_complete = F.expr("s IS NOT NULL AND o IS NOT NULL")
        # Filter on the mapped_at range so Parquet statistics can skip files from other runs.
        time_range = incoming.selectExpr(
            "string(min(mapped_at))", "string(max(mapped_at))"
        ).first()
        in_time_range = F.col("mapped_at").between(
            *(F.lit(bound).cast("timestamp_ntz") for bound in time_range)
        )

        def append_new_rows(table: AppendTable, df: DataFrame) -> None:
            existing = table.before(batch_no).where(in_time_range)
            table.write(df.distinct().subtract(existing.select(*df.columns)), batch_no)

        run_concurrently(
            self._spark,
            lambda: append_new_rows(self._sent, incoming.where(is_complete)),
            lambda: append_new_rows(self.quarantine, incoming.where(~is_complete)),
        )
        updates = self._sent.batch(batch_no).selectExpr(
            *_TRIPLE, "mapped_at AS first_mapped_at", "1L AS runs"
        )
        self._graph.add(
            updates.withColumn("bucket", self._graph.bucket_of(*_TRIPLE)), batch_no
        )

    def compact(self) -> None:
        """Compact the buffered merges into the base table."""
        self._graph.compact()

    def read(self) -> DataFrame:
        """Return each triple with its earliest mapping time and the number of runs that produced it."""
        return self._graph.read().drop("bucket")


def _merge_runs(stored: DataFrame, news: DataFrame) -> DataFrame:
    return (
        stored.unionByName(news)
        .groupBy(*_TRIPLE, "bucket")
        .agg(
            F.expr("min(first_mapped_at) AS first_mapped_at"),
            F.expr("sum(runs) AS runs"),
        )
    )


def graph_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a graph from the first mapping run, merge all later runs into it, and return the result."""
    triples = read_table(spark, data_dir, "context_triples")
    is_first_run = F.col("mapped_at") == triples.selectExpr("min(mapped_at)").scalar()
    graph = AccumulatedGraph(spark, new_scratch_path(spark, "graph-merge"))
    graph.merge(triples.where(is_first_run))
    graph.merge(triples.where(~is_first_run))
    return graph.read()


def expand_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every triple with full IRIs alongside its prefixed names. Literals are unchanged."""
    return with_expanded_names(
        equipment_graph(spark, data_dir).statements(),
        read_table(spark, data_dir, "prefixes"),
    )


def same_as_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve ``sameAs`` aliases from different inventories to one canonical name per entity."""
    return merge_aliases(equipment_graph(spark, data_dir), "sameAs")


def ontology_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return triples whose object does not match the type or format declared in the ontology."""
    return Ontology(read_table(spark, data_dir, "axioms")).violations(
        equipment_graph(spark, data_dir)
    )


def ontology_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class memberships and inverse edges implied by the ontology but missing from the graph."""
    return Ontology(read_table(spark, data_dir, "axioms")).inferred(
        equipment_graph(spark, data_dir)
    )


def inverse_edge_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station-sensor pairs linked in only one direction, with the missing inverse predicate."""
    return (
        equipment_graph(spark, data_dir)
        .rows.where("o_type = 'iri' AND p IN ('hasSensor', 'installedAt')")
        .selectExpr("s", "o", "p = 'hasSensor' AS downward")
        .groupBy(
            F.expr("if(downward, s, o) AS station"),
            F.expr("if(downward, o, s) AS sensor"),
        )
        .agg(
            F.expr("bool_or(downward) AS has_sensor"),
            F.expr("bool_or(NOT downward) AS installed_at"),
        )
        .where("has_sensor <> installed_at")
        .selectExpr(
            "station", "sensor", "if(has_sensor, 'installedAt', 'hasSensor') AS missing"
        )
    )


def approx_graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and approximate distinct subject and object counts per predicate in a single pass."""
    subject_count, object_count = (
        F.hll_sketch_estimate(distinct_sketch(column)) for column in ("s", "o")
    )
    return (
        equipment_graph(spark, data_dir)
        .rows.groupBy("p", "o_type")
        .agg(
            F.expr("count(*) AS row_count"),
            subject_count.alias("subjects"),
            object_count.alias("objects"),
        )
    )
