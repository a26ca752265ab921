"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorweave.operators.skew import salted_join
from sensorweave.workspace import IterationState


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component, ignoring edge direction.

    ``edges`` must have non-null columns ``s`` and ``o``. Root nodes are omitted. The edge count
    never grows, the iteration count is logarithmic in the path length, and a node's neighbours
    are only aggregated to their minimum, never collected into a list.
    """
    state = IterationState(edges.sparkSession, "components")
    oriented_edges = edges.where("s <> o").selectExpr(
        "greatest(s, o) AS high", "least(s, o) AS low"
    )
    current_edges = state.store(oriented_edges.distinct(), pending=F.lit(True))
    while state.pending:
        next_edges = _small_star(_large_star(current_edges, state.rows), state.rows)
        current_edges = state.store(next_edges, pending=F.col("moved"))
    return current_edges.selectExpr("high AS node", "low AS root")


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.expr("min(low) AS lowest"))


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _lowest_neighbours(edges).toDF("low", "lowest")
    return salted_join(
        edges, min_neighbours, ["low"], "left", fact_rows=edge_count
    ).selectExpr("high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved")


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    return (
        salted_join(edges, _lowest_neighbours(edges), ["high"], fact_rows=edge_count)
        .selectExpr("if(low = lowest, high, low)", "lowest", "moved OR low <> lowest")
        .toDF("high", "low", "moved")
        .groupBy("high", "low")
        .agg(F.expr("bool_or(moved) AS moved"))
    )
