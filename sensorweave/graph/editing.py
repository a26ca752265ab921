"""Graph transformations: diff two versions, expand prefixed names, and canonicalize aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorweave.graph.matching import DeliveredGraph, Graph
from sensorweave.operators.changes import row_difference
from sensorweave.operators.components import component_roots
from sensorweave.operators.skew import salted_join


def difference(old: Graph, new: Graph) -> DataFrame:
    """Return the triples present in only one graph, with ``outcome`` set to ``added`` or ``removed``."""
    return row_difference(old.triples(), new.triples())


def with_expanded_names(statements: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``s_full`` and ``o_full``, replacing each name's ``prefix`` and colon with the matching ``base_iri``."""
    df = statements
    for column, is_node in (("s", "true"), ("o", "o_type = 'iri'")):
        prefix = F.expr(
            f"if({is_node} AND contains({column}, ':'), substring_index({column}, ':', 1), NULL) AS prefix"
        )
        full_iri_sql = f"coalesce(base_iri || substr({column}, length(prefix) + 2), {column}) AS {column}_full"
        prefix_keys = statements.select(prefix)
        joined = salted_join(
            df.select("*", prefix),
            prefixes,
            ["prefix"],
            "left",
            skewed_like=prefix_keys,
        )
        df = joined.selectExpr(*df.columns, full_iri_sql)
    return df


def merge_aliases(graph: DeliveredGraph, same_as: str) -> DataFrame:
    """Rename each node to the smallest name in its ``same_as`` connected component and drop the alias edges."""
    roots = component_roots(graph.edges(same_as))
    is_alias = (F.col("p") == same_as) & F.expr("o_type = 'iri'")
    renamed = _canonicalize_column(graph.rows.where(~is_alias), "s", roots)
    edges = _canonicalize_column(renamed.where("o_type = 'iri'"), "o", roots)
    return edges.unionByName(renamed.where("o_type <> 'iri'")).distinct()


def _canonicalize_column(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = salted_join(df, roots.withColumnRenamed("node", column), [column], "left")
    return joined.withColumn(column, F.coalesce("root", column)).select(*df.columns)
