"""Map customers to a graph, with their events as time series. Use as an example for mapping your own tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.functions.names import build_iri
from sensorweave.graph import (
    RDFS_LABEL,
    Kind,
    MappedGraph,
    Template,
    Triple,
    Var,
    map_triples,
)
from sensorweave.series import (
    Federation,
    Links,
    LongTable,
    Question,
    Readings,
    SeriesView,
    aggregates,
)
from sensorweave.series.links import NODE
from sensorweave.sources.tables import read_table

NS = "http://example.org/"
LINKS = Links(NS)

_CUSTOMER = Var("customer")
_NATION = Var("nation")
_SEGMENT = Var("segment")
_NAME = Var("name", Kind.STRING)
_BALANCE = Var("balance", Kind.DOUBLE)

CUSTOMER_TEMPLATE = Template(
    [_CUSTOMER, _NAME, _BALANCE, _SEGMENT, _NATION],
    [
        Triple(_CUSTOMER, NS + "name", _NAME),
        Triple(_CUSTOMER, NS + "balance", _BALANCE),
        Triple(_CUSTOMER, NS + "segment", _SEGMENT),
        Triple(_CUSTOMER, NS + "locatedIn", _NATION),
    ],
).with_inverse(NS + "locatedIn", NS + "hasCustomer")


def build_customer_arguments(customers: DataFrame) -> DataFrame:
    """Convert the customer table's keys to IRIs and rename its columns to match the template parameters."""
    return customers.select(
        build_iri(NS + "customer/", "c_custkey").alias("customer"),
        F.col("c_name").alias("name"),
        F.col("c_acctbal").alias("balance"),
        build_iri(NS + "segment/", "c_mktsegment").alias("segment"),
        build_iri(NS + "nation/", "c_nationkey").alias("nation"),
    )


def build_customer_graph(
    customers: DataFrame, nations: DataFrame, events: SeriesView
) -> MappedGraph:
    """Build a graph linking each customer to its segment, its nation and a series node for each of its event types."""
    template = Template(
        [_CUSTOMER, _SEGMENT, _NATION],
        [
            Triple(_CUSTOMER, NS + "segment", _SEGMENT),
            Triple(_CUSTOMER, NS + "locatedIn", _NATION),
        ],
    )
    nation_labels = nations.select(
        build_iri(NS + "nation/", "n_nationkey"), "n_name"
    ).toDF("subject", "object")
    link_nodes = {
        "sensor": build_iri(NS + "customer/", "id"),
        "node": build_iri(NS + "events/", "id", F.lit("/"), "resource"),
    }
    return template.expand(
        build_customer_arguments(customers), keys=["customer"]
    ).merge(
        map_triples(nation_labels, RDFS_LABEL, Kind.STRING),
        LINKS.template().expand(
            events.points().select("resource", "id").distinct(),
            link_nodes,
            keys=["node"],
        ),
    )


def template_expand(
    spark: SparkSession, data_dir: str, *, template: Template = CUSTOMER_TEMPLATE
) -> DataFrame:
    """Expand a template over the customer table into triples. Rows with a null argument are skipped."""
    return template.expand(
        build_customer_arguments(read_table(spark, data_dir, "customer")),
        keys=["customer"],
    ).triples()


def custom_domain_stats(
    spark: SparkSession, data_dir: str, *, segment: str = "BUILDING"
) -> DataFrame:
    """Compute the count, mean and range of event values for one market segment, by nation and event type."""
    events = LongTable(
        read_table(spark, data_dir, "events"),
        resource="event_type",
        key="user_id",
        time="ts",
    )
    graph = build_customer_graph(
        read_table(spark, data_dir, "customer"),
        read_table(spark, data_dir, "nation"),
        events,
    )
    query = Question(
        [
            Triple(_CUSTOMER, NS + "segment", f"{NS}segment/{segment}"),
            Triple(_CUSTOMER, NS + "locatedIn", _NATION),
            Triple(_NATION, RDFS_LABEL, Var("nation_name", Kind.STRING)),
            LINKS.of_sensor(_CUSTOMER),
        ],
        series=[Readings(NODE, aggregates.VALUE_STATS)],
        group_by=["nation_name", "resource"],
    )
    return Federation(graph, events, LINKS).answer(query)
