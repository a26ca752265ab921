"""Create small lookup tables, such as vocabularies, and collect them with a size check."""

from collections.abc import Iterable, Sequence

import pyarrow
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_LOOKUP_ROWS = 10_000


def lookup_rows(df: DataFrame, limit: int = MAX_LOOKUP_ROWS) -> list[Row]:
    """Collect a small table to inline in a query plan. Raise rather than truncate if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"the lookup table {df.columns} has more than {limit} rows")
    return rows


def lookup_table(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from ``records``, using Arrow so that the optimizer has size statistics."""
    struct_type = StructType.fromDDL(schema)
    rows = [dict(zip(struct_type.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")
