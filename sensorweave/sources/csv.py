"""Read CSV data with an explicit schema, as whole files or line by line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sensorweave.functions.columns import is_full_match

# RFC 4180: embedded quotes are doubled, and a backslash is a literal character.
DIALECT = {"quote": '"', "escape": '"', "encoding": "UTF-8"}

# Possessive quantifiers prevent backtracking and stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_NUMBER_PATTERNS = {"bigint": r"-?[0-9]{1,18}", "double": r"-?[0-9]{1,18}(?:\.[0-9]+)?"}


def read_csv_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read UTF-8 CSV files whose header lists the schema's columns in order. A malformed record fails the job.

    Empty fields become null, except that a quoted empty field in a string column becomes an empty string.
    Quoted fields may contain line breaks, so each file is read by a single task.
    """
    fields = StructType.fromDDL(schema).fields
    # With the default nullValue (an empty string), Spark cannot distinguish quoted from unquoted empty fields.
    reader = spark.read.schema(
        ", ".join(f"{field.name} string" for field in fields)
    ).options(**DIALECT, nullValue="\0")
    raw_df = reader.csv(
        path, header=True, enforceSchema=False, multiLine=True, mode="FAILFAST"
    )
    return raw_df.select(*(_cast_or_raise(field).alias(field.name) for field in fields))


def _cast_or_raise(field: StructField) -> Column:
    raw_col = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return raw_col
    cast_error = F.raise_error(
        F.concat(F.lit(f"cannot read {field.name} from: "), raw_col)
    )
    return F.when(
        raw_col != "", F.coalesce(raw_col.try_cast(field.dataType), cast_error)
    )


def parse_lines(
    lines_df: DataFrame, schema: str, *, required: Sequence[str] = ()
) -> DataFrame:
    """Strictly parse the ``line`` column, adding the schema's columns and a rejection ``reason``.

    Empty lines and headers are skipped, empty fields become null, and whitespace is not trimmed. The reason is
    null for a valid record and otherwise ``broken_quoting``, ``field_count``, ``missing_{column}`` or
    ``bad_{column}``. Spark's CSV reader is not used because it silently repairs malformed quoting and
    accepts ``1e3`` and ``NaN`` as numbers.
    """
    fields = StructType.fromDDL(schema).fields
    header = ",".join(field.name for field in fields)
    tokens = F.regexp_extract_all(F.expr("line || ','"), F.lit(f"({_FIELD_PATTERN}),"))
    records_df = lines_df.where(~F.col("line").isin("", header)).withColumn(
        "_fields",
        F.when(
            is_full_match("line", f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"),
            F.transform(tokens, _unquote),
        ),
    )
    # The generator blocks predicate pushdown, so downstream filters do not split the line again.
    records_df = records_df.withColumn("_fields", F.explode(F.array("_fields")))

    raw_cols = {
        field.name: F.expr(f"get(_fields, {index})")
        for index, field in enumerate(fields)
    }
    reason = F.when(F.isnull("_fields"), "broken_quoting").when(
        F.size("_fields") != len(fields), "field_count"
    )
    for name in required:
        reason = reason.when(raw_cols[name].isNull(), f"missing_{name}")
    for field in fields:
        pattern = _NUMBER_PATTERNS.get(field.dataType.simpleString())
        if pattern:
            reason = reason.when(
                ~is_full_match(raw_cols[field.name], pattern), f"bad_{field.name}"
            )
    typed_cols = [
        raw_cols[field.name].try_cast(field.dataType).alias(field.name)
        for field in fields
    ]
    return records_df.select(*lines_df.columns, *typed_cols, reason.alias("reason"))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
