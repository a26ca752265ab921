"""Incremental maintenance of sensor-to-series links from triples that may arrive out of order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.graph import Triple
from sensorweave.operators.skew import salted_join
from sensorweave.plans.equipment.context import LINKS
from sensorweave.sources.sinks import DEFAULT_BUCKETS, CombineFn
from sensorweave.sources.tables import stream_table
from sensorweave.streaming.job import StreamJob
from sensorweave.workspace import cached, new_scratch_path

# A link consists of three triples, each connecting its series node to a sensor, an id or a resource.
_LINK_PART_KEY = ["node", "role", "other"]
_LINK_KEY = ["sensor", "node", "resource", "id"]


class SeriesLinks(StreamJob):
    """Maintains complete links in ``{output}/links``, each with the time by which all its triples had been sent.

    ``{output}/parts`` stores each triple with its earliest send time, hashed by node into ``buckets``. A batch reads
    only its nodes' buckets, and writes only triples and links that are new or have an earlier timestamp than stored.
    """

    source_table = "context_triples"

    def __init__(
        self, spark: SparkSession, output: str, *, buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(spark, output)
        parts_ddl = (
            "node string, role string, other string, bucket int, sent_at timestamp_ntz"
        )
        links_ddl = "sensor string, node string, resource string, id string, bucket int, complete_at timestamp_ntz"
        self._parts = self._buffered_table(
            "parts", parts_ddl, "bucket", _keep_earliest_by("sent_at"), buckets=buckets
        )
        self._links = self._buffered_table(
            "links", links_ddl, "bucket", _keep_earliest_by("complete_at")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = _extract_link_parts(batch_df).withColumn(
            "bucket", self._parts.bucket_of("node")
        )
        stored = salted_join(
            self._parts.read_around(updates),
            updates.select("node").distinct(),
            ["node"],
            "left_semi",
        )
        merged = (
            updates.unionByName(
                stored.withColumn("known_at", F.col("sent_at")),
                allowMissingColumns=True,
            )
            .groupBy(*_LINK_PART_KEY, "bucket")
            .agg(
                F.expr("min(sent_at) AS sent_at"),
                F.expr("NOT min(sent_at) <=> min(known_at) AS is_news"),
            )
        )
        # Write the links first: once the parts are stored, a retry no longer detects them as changed.
        with cached(merged) as parts:
            self._links.add(_get_changed_links(parts), batch_id)
            self._parts.add(parts.where("is_news").drop("is_news"), batch_id)

    def result(self) -> DataFrame:
        return self._links.read().drop("bucket")


def _extract_link_parts(triples: DataFrame) -> DataFrame:
    def matches_pattern(pattern: Triple) -> Column:
        return (F.col("p") == pattern.predicate) & (
            F.col("o_type") == pattern.object.kind.value
        )

    role = F.when(matches_pattern(LINKS.of_sensor()), "sensor")
    for pattern in LINKS.of_node():
        role = role.when(matches_pattern(pattern), pattern.object.name)
    return (
        triples.withColumn("role", role)
        .where("role IS NOT NULL AND s IS NOT NULL AND o IS NOT NULL")
        .selectExpr(
            "if(role = 'sensor', o, s)",
            "role",
            "if(role = 'sensor', s, o)",
            "mapped_at",
        )
        .toDF(*_LINK_PART_KEY, "sent_at")
    )


def _keep_earliest_by(time_column: str) -> CombineFn:
    def combine(stored: DataFrame, rows: DataFrame) -> DataFrame:
        return (
            stored.unionByName(rows)
            .groupBy(*stored.drop(time_column).columns)
            .agg(F.min(time_column).alias(time_column))
        )

    return combine


def _get_changed_links(parts: DataFrame) -> DataFrame:
    sensors, resources, ids = (
        parts.where(f"role = '{role}'").selectExpr(
            "node",
            "bucket",
            f"other AS {role}",
            f"sent_at AS {role}_at",
            f"is_news AS new_{role}",
        )
        for role in ("sensor", "resource", "id")
    )
    return (
        salted_join(
            sensors, resources.join(ids, ["node", "bucket"]), ["node", "bucket"]
        )
        .where("new_sensor OR new_resource OR new_id")
        .selectExpr(
            *_LINK_KEY,
            "bucket",
            "greatest(sensor_at, resource_at, id_at) AS complete_at",
        )
    )


def stream_series_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sensor-to-series links, with the time each became complete, from a stream of triples."""
    job = SeriesLinks(spark, new_scratch_path(spark, "stream-links"))
    return job.catch_up(stream_table(spark, data_dir, job.source_table))
