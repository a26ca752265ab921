"""Unbounded traversal of directed graphs, given as edge lists with non-null ``s`` and ``o`` columns.

Duplicate edges, self-loops and cycles are allowed. Each algorithm iterates until convergence and
checkpoints its state to the shared directory after every iteration.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorweave.operators.skew import salted_join
from sensorweave.workspace import IterationState, materialize


def ancestors(edges: DataFrame, *, with_cycles: bool = False) -> DataFrame:
    """Compute the transitive closure as ``node``, reachable ``ancestor`` and shortest path length ``depth``.

    Each iteration doubles the search depth by extending shortest paths of exactly n edges with paths of
    up to n edges, so a hierarchy 1,000 levels deep takes ten iterations. A node is listed as its own
    ancestor only if it lies on a cycle and ``with_cycles`` is set.
    """
    state = IterationState(edges.sparkSession, "ancestors")
    max_depth = 1
    path_filter = "true" if with_cycles else "node <> ancestor"
    direct_paths = (
        edges.selectExpr("s AS node", "o AS ancestor", "1 AS depth")
        .where(path_filter)
        .distinct()
    )
    paths = state.store(direct_paths, pending=F.lit(True))
    while state.pending:
        prefixes = paths.where(f"depth = {max_depth}").selectExpr(
            "node", "ancestor AS via"
        )
        suffixes = paths.selectExpr(
            "node AS via", "ancestor", f"depth + {max_depth} AS depth"
        )
        extended_paths = salted_join(
            prefixes, suffixes, ["via"], fact_rows=state.rows
        ).where(path_filter)
        shortest_paths = (
            paths.unionByName(extended_paths.drop("via"))
            .groupBy("node", "ancestor")
            .agg(F.expr("min(depth) AS depth"))
        )
        max_depth *= 2
        paths = state.store(shortest_paths, pending=F.expr(f"depth = {max_depth}"))
    return paths


def nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the nearest ``target`` and its distance in ``hops`` for each ``node`` that can reach one.

    ``targets`` must have a ``node`` column. Ties are broken by the smallest target, and each target is
    zero hops from itself. State size is bounded by the edge count plus one path per node.
    """
    targets = targets.select("node").distinct()
    first_hops = (
        edges.where("s <> o")
        .selectExpr("s AS node", "o AS via")
        .distinct()
        .join(targets, "node", "left_anti")
    )
    target_flags = targets.selectExpr("node AS via", "true AS arrived")
    initial_paths = salted_join(first_hops, target_flags, ["via"], "left").selectExpr(
        "node", "arrived IS NOT NULL AS arrived", "1L AS hops", "via"
    )
    state = IterationState(edges.sparkSession, "routes")
    paths = state.store(initial_paths, pending=F.col("arrived"))
    max_hops = state.rows
    while state.pending:
        paths = state.store(
            _extend_routes(paths, max_hops, state.rows), pending=F.col("improved")
        )
    complete_paths = paths.where("arrived").selectExpr(
        "node", "int(hops) AS hops", "via AS target"
    )
    return complete_paths.unionByName(
        targets.selectExpr("node", "0 AS hops", "node AS target")
    )


def _extend_routes(paths: DataFrame, max_hops: int, path_count: int) -> DataFrame:
    """Run one Bellman-Ford iteration, with pointer jumping over non-branching nodes.

    A path runs from ``node`` to ``via`` and is complete (``arrived``) if ``via`` is a target. A partial
    path is extended with the best complete path from its endpoint. If the endpoint has exactly one
    partial path, the two are concatenated, halving chains on each iteration. If it has none, the
    partial path cannot improve further and is dropped.
    """
    endpoints = paths.groupBy(F.col("node").alias("via")).agg(
        F.expr("min(if(arrived, struct(hops, via), NULL)) AS best"),
        F.expr("min(if(arrived, NULL, struct(hops, via))) AS onward"),
        F.expr("count_if(NOT arrived) AS choices"),
    )
    suffix_sql = "if(choices > 1, struct(0L AS hops, via), onward)"
    extended_paths = (
        salted_join(
            paths.where("NOT arrived"), endpoints, ["via"], fact_rows=path_count
        )
        .selectExpr(
            "node",
            "hops",
            f"stack(2, true, best, false, {suffix_sql}) AS (arrived, rest)",
        )
        .selectExpr(
            "node",
            "arrived",
            "hops + rest.hops AS hops",
            "rest.via",
            "arrived AS improved",
        )
        .where(f"via <> node AND hops <= {max_hops}")
    )
    return (
        paths.where("arrived")
        .withColumn("improved", F.lit(False))
        .unionByName(extended_paths)
        .groupBy("node", "arrived", F.expr("if(arrived, NULL, via)"))
        .agg(F.expr("min(struct(hops, via, improved)) AS route"))
        .select("node", "arrived", "route.*")
    )


def dominators(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Pair each ``node`` with every other node (``dominator``) that lies on all of its paths to any target.

    Candidates are limited to the nodes on one shortest path and are eliminated when a non-tree edge
    bypasses them. This takes one iteration per bypass that depends on another, rather than one per hop.
    """
    distances = nearest_targets(edges, targets)
    usable_edges = (
        salted_join(
            edges.where("s <> o").distinct(),
            distances.selectExpr("node AS o", "hops"),
            ["o"],
        )
        .join(targets.selectExpr("node AS s"), "s", "left_anti")
        .transform(materialize, "usable-edges")
    )
    tree_edges = usable_edges.groupBy("s").agg(F.expr("min(struct(hops, o)).o AS o"))
    non_tree_edges = usable_edges.select("s", "o").join(
        tree_edges, ["s", "o"], "left_anti"
    )
    non_tree_edges = materialize(non_tree_edges.toDF("node", "exit"), "detours")

    self_paths = distances.selectExpr("node", "node AS ancestor", "0 AS depth")
    candidates = (
        ancestors(tree_edges).unionByName(self_paths).withColumn("needed", F.lit(True))
    )
    state = IterationState(edges.sparkSession, "dominators")
    paths = state.store(candidates, pending=F.expr("depth > 0"))
    while state.pending:
        paths = state.store(
            _clear_bypassed_nodes(paths, non_tree_edges, state.rows),
            pending=F.col("struck"),
        )
    return paths.where("needed AND depth > 0").selectExpr(
        "node", "ancestor AS dominator"
    )


def _clear_bypassed_nodes(
    paths: DataFrame, non_tree_edges: DataFrame, path_count: int
) -> DataFrame:
    """Clear ``needed`` for candidate dominators that a non-tree edge bypasses.

    An edge from ``node`` to ``exit`` eliminates every ancestor of ``node`` that is not a candidate for
    ``exit``. These form one contiguous segment directly above the node, so the segment is fully
    described by its length and applies to every path through that node.
    """
    candidates = paths.where("needed").select("node", "ancestor", "depth")
    source_candidates = salted_join(
        non_tree_edges, candidates.where("depth > 0"), ["node"], fact_rows=path_count
    )
    exit_candidates = candidates.selectExpr("node AS exit", "ancestor")
    bypassed_segments = (
        salted_join(
            source_candidates,
            exit_candidates,
            ["exit", "ancestor"],
            "left_anti",
            fact_rows=path_count,
        )
        .groupBy("node")
        .agg(F.expr("max(depth) AS length"))
        .toDF("ancestor", "length")
    )
    preceding_window = (
        Window.partitionBy("node")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        salted_join(
            paths, bypassed_segments, ["ancestor"], "left", fact_rows=path_count
        )
        .withColumn(
            "freed",
            F.coalesce(
                F.max(F.expr("depth + length")).over(preceding_window), F.lit(-1)
            ),
        )
        .selectExpr(
            "node",
            "ancestor",
            "depth",
            "needed AND depth <= freed AS struck",
            "needed AND depth > freed AS needed",
        )
    )
