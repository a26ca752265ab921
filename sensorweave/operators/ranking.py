"""Select rows by rank within a group, reducing each partition before the shuffle."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorweave.functions.columns import ColumnOrName
from sensorweave.functions.numbers import as_decimal
from sensorweave.operators.skew import repartition_by_size


def latest_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to ``order_by``, preserving any nulls in that row.

    Ties are broken by the greatest values in the remaining columns, so the result is independent of input order.
    """
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_winner")
    )
    return latest.select(*keys, "_winner.*").select(*df.columns)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit within each input partition, which avoids shuffling entire groups.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(f"place <= {limit:d}")


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    ends: tuple[str, str] | None = None,
    repeats: bool = True,
    dealt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Compute a column's exact ``median``, ``lowest``, ``highest`` and non-null count (``values``) per key.

    Each group is aggregated to counts per distinct value and then sorted, which can spill to disk;
    Spark's built-in ``median`` holds each group in memory. For an even count, the two middle values
    are averaged as decimals, so 0.1 and 0.2 give exactly the double 0.15.

    The aggregation and sort share one shuffle, partitioned by ``keys`` or the subset given in ``dealt_by``.
    The result can be joined on those columns without another shuffle. Duplicates are pre-aggregated before
    the shuffle, which requires non-nested key types. Set ``repeats=False`` to skip this when every group is
    small enough to shuffle directly.

    If each row represents a range, ``ends`` names the bound columns used for ``lowest`` and ``highest``.
    """
    min_col, max_col = ends or (value_col, value_col)
    non_null = df.where(F.isnotnull(value_col)).select(
        *dict.fromkeys([*keys, value_col, min_col, max_col])
    )
    bound_aggs = (
        [F.min(min_col).alias(min_col), F.max(max_col).alias(max_col)] if ends else []
    )
    window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_rows = (
        repartition_by_size(
            _count_duplicates_per_batch(non_null) if repeats else non_null,
            dealt_by or keys,
        )
        .groupBy(*keys, value_col)
        .agg(
            (F.sum("_copies") if repeats else F.count("*")).alias("_rows"), *bound_aggs
        )
        .withColumns(
            {
                "_upto": F.sum("_rows").over(cumulative_window),
                "values": F.sum("_rows").over(full_window),
                "lowest": F.min(min_col).over(full_window),
                "highest": F.max(max_col).over(full_window),
                "_next": F.lead(value_col).over(window),
            }
        )
        .where("2 * (_upto - _rows) < `values` AND `values` <= 2 * _upto")
    )
    low, high = F.col(value_col), F.col("_next")
    midpoint = F.coalesce(
        F.try_add(as_decimal(low), as_decimal(high)).cast("double") / 2,
        low / 2 + high / 2,
    )
    median = F.when(F.expr("2 * _upto = `values`"), midpoint).otherwise(low)
    return median_rows.select(
        *keys, median.alias("median"), "values", "lowest", "highest"
    )


def _count_duplicates_per_batch(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, recording the occurrence count in ``_copies``.

    Map-side aggregation with ``groupBy`` would buffer all of a task's distinct rows and spill if duplicates are rare.
    """
    columns = df.columns

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.Table.from_batches([batch])
                .group_by(columns, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.rename_columns([*columns, "_copies"]).to_batches()

    return df.mapInArrow(
        aggregate_batches, df.selectExpr("*", "bigint(NULL) AS _copies").schema
    )
