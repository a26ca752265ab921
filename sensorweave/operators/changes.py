"""Compute and apply row-level diffs using null-safe equality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorweave.operators.skew import repartition_by_size


def row_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the symmetric difference of two row sets, with ``outcome`` set to ``added`` or ``removed``."""
    return _net_changes(
        old.withColumn("outcome", F.lit("removed")).unionByName(
            new.withColumn("outcome", F.lit("added"))
        )
    )


def apply_difference(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply one or more consecutive diffs to ``rows``. The operation is idempotent."""
    changes = _net_changes(changes)
    join_condition = F.expr(
        " AND ".join(f"old.`{name}` <=> change.`{name}`" for name in rows.columns)
    )
    unchanged = rows.alias("old").join(
        changes.alias("change"), join_condition, "left_anti"
    )
    return unchanged.unionByName(changes.where("outcome = 'added'").drop("outcome"))


def _net_changes(changes: DataFrame) -> DataFrame:
    """Compute the net change per row, dropping rows whose additions and removals cancel out.

    Rows are unique within each set, so map-side aggregation would buffer a task's entire input without reducing it.
    """
    columns = [name for name in changes.columns if name != "outcome"]
    return (
        repartition_by_size(changes, columns)
        .groupBy(*columns)
        .agg(F.expr("sum(if(outcome = 'added', 1, -1)) AS _balance"))
        .where("_balance <> 0")
        .select(*columns, F.expr("if(_balance > 0, 'added', 'removed') AS outcome"))
    )
