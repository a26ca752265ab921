"""Validate JSON forecast documents and flatten them to one reading per time step.

Each document is accepted or rejected as a whole, with one of these statuses:

- ``empty``: the payload is null, empty or only whitespace.
- ``not_json``: the payload is not exactly one complete JSON value.
- ``no_timeseries``: there is no array at ``properties.timeseries``.
- ``bad_step``: a step is missing ``data.instant.details``, or a reading is not numeric.
- ``bad_time``: a step's time is not a valid timestamp in the format ``2025-03-08T06:00:00Z``.
- ``ok``.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.functions.columns import ColumnOrName, as_column
from sensorweave.functions.numbers import round_binary
from sensorweave.operators.skew import ensure_parallelism
from sensorweave.sources.tables import SCHEMAS, columns_of, read_parquet

QUARANTINE_SCHEMA = f"{SCHEMAS['forecast_docs']}, status string"
READING_SCHEMA = (
    f"{SCHEMAS['measurements']}, fetch_id bigint, fetched_at timestamp_ntz, step_no int"
)
READING_COLUMNS = columns_of("measurements")
# For each station and timestamp, the latest forecast is the one that sorts highest by these columns.
VERSION_COLUMNS = ["fetched_at", "fetch_id", "step_no"]

# The subset of document fields to parse.
_PAYLOAD_SCHEMA = """
    properties STRUCT<timeseries ARRAY<STRUCT<
        time STRING,
        data STRUCT<
            instant STRUCT<details STRUCT<air_temperature DOUBLE, wind_speed DOUBLE>>,
            next_1_hours {block},
            next_6_hours {block}>>>>
"""
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error')"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
)
_DOCUMENT_COLUMNS = ["fetch_id", "station_id", "fetched_at"]


class _PrecipitationBlockSpec(NamedTuple):
    """A precipitation block's DDL type, and SQL templates to extract and validate its amount (``{0}`` is the block)."""

    declared: str
    amount: str
    is_sound: str
    payload: str = "payload"


def _parse_amount_sql(data_type: str) -> str:
    schema = f"details STRUCT<precipitation_amount {data_type}>"
    return f"from_json({{0}}, '{schema}', {_STRICT_JSON_OPTIONS}).details.precipitation_amount"


_TYPED_BLOCK = _PrecipitationBlockSpec(
    declared="STRUCT<details STRUCT<precipitation_amount DOUBLE>>",
    amount="{0}.details.precipitation_amount",
    is_sound="true",
)
# A block with an unexpected structure is treated as having no amount. Parsing each block separately distinguishes
# that from an invalid amount, but is slower. String blocks are prefixed with a letter so they cannot parse as objects.
_RAW_BLOCK = _PrecipitationBlockSpec(
    declared="STRING",
    amount=_parse_amount_sql("DOUBLE"),
    is_sound=f"({_parse_amount_sql('STRING')} IS NULL OR {_parse_amount_sql('DOUBLE')} IS NOT NULL)",
    payload=r"""regexp_replace(payload, r'_hours"\s*:\s*"', '$0x')""",
)


def read_documents(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read raw documents from a Parquet table or from JSON files at ``{path}/station_id={id}/{any name}.json``.

    For JSON files, ``fetched_at`` is the modification time and ``fetch_id`` is a hash of that time, the
    path and the content, so an overwritten file is treated as a new document.
    """
    if file_format == "parquet":
        # JSON compresses so well that a few input splits can take minutes to parse.
        return ensure_parallelism(
            read_parquet(spark, path, "forecast_docs"), "fetch_id"
        )
    if file_format != "json":
        raise ValueError(f"documents can be parquet or json, not {file_format!r}")
    reader = spark.read.schema("value string, station_id string")
    return reader.text(path, wholetext=True, pathGlobFilter="*.json").selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_modification_time, value) AS fetch_id",
        "station_id",
        """TIMESTAMP_NTZ '1970-01-01 00:00:00'
            + unix_micros(_metadata.file_modification_time) * INTERVAL '0.000001' SECOND AS fetched_at""",
        "value AS payload",
    )


def parse_documents(documents_df: DataFrame) -> DataFrame:
    """Parse documents and add a ``status``. Valid documents get ``steps``; only rejected ones keep ``payload``.

    Documents that match the schema are parsed once. Only the rest are reparsed to diagnose the problem.
    """
    # The generator blocks predicate pushdown, so downstream filters do not parse the payload again.
    return (
        documents_df.selectExpr(
            "*",
            f"coalesce({_parse_steps_sql(_TYPED_BLOCK)}, {_parse_steps_sql(_RAW_BLOCK)}) AS steps",
        )
        .selectExpr(
            *_DOCUMENT_COLUMNS,
            "payload",
            f"inline(array(struct({_status_sql()} AS status, steps)))",
        )
        .selectExpr(
            *_DOCUMENT_COLUMNS,
            "if(status = 'ok', NULL, payload) AS payload",
            "status",
            "if(status = 'ok', steps, NULL) AS steps",
        )
    )


def get_rejected_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the documents to quarantine, with their original payload and their status."""
    return parsed_df.where("status <> 'ok'").select(
        *_DOCUMENT_COLUMNS, "payload", "status"
    )


def explode_steps(parsed_df: DataFrame) -> DataFrame:
    """Explode valid documents into one row per step, with a 1-based ``step_no``.

    ``precipitation`` is an hourly rate. The one-hour block takes precedence whenever it is present, even
    without an amount; otherwise the six-hour amount is averaged over its hours. ``precipitation_hours``
    records which block the amount came from.
    """
    steps_df = parsed_df.selectExpr(
        *_DOCUMENT_COLUMNS, "posexplode(steps) AS (position, step)"
    )
    precipitation = F.when(F.col("has_1_hour"), F.col("amount_1_hour")).otherwise(
        to_hourly_rate("amount_6_hours", hours=6)
    )
    return steps_df.selectExpr(
        *_DOCUMENT_COLUMNS, "position + 1 AS step_no", "step.*"
    ).select(
        *_DOCUMENT_COLUMNS,
        "step_no",
        "timestamp",
        "temperature",
        "wind_speed",
        precipitation.alias("precipitation"),
        F.when(precipitation.isNotNull(), F.expr("if(has_1_hour, 1, 6)")).alias(
            "precipitation_hours"
        ),
    )


def readings(parsed_df: DataFrame) -> DataFrame:
    """Return the steps with a non-null temperature. Other steps are dropped even if they have wind or rain values."""
    return (
        explode_steps(parsed_df)
        .where("temperature IS NOT NULL")
        .drop("precipitation_hours")
    )


def to_hourly_rate(amount: ColumnOrName, hours: int) -> Column:
    """Convert a multi-hour total to an hourly rate, rounded to one decimal place."""
    return round_binary(as_column(amount) / hours, 1)


def _parse_with_sentinel_sql(item_type: str, payload: str = "payload") -> str:
    """Return SQL that parses the payload as the first array element, followed by a sentinel holding its hash.

    Spark stops parsing after the first JSON value and ignores trailing content. The sentinel is the
    second element only if the payload is exactly one JSON value.
    """
    wrapped_sql = f"""concat('{{"items":[', {payload}, ',{{"seal":', xxhash64(payload), '}}]}}')"""
    return f"from_json({wrapped_sql}, 'items ARRAY<{item_type}>, error STRING', {_STRICT_JSON_OPTIONS})"


def _parse_steps_sql(spec: _PrecipitationBlockSpec) -> str:
    """Return SQL for a document's array of flattened steps, which is null if the payload does not match the schema."""
    one_hour = "step.data.next_1_hours"
    six_hours = "step.data.next_6_hours"
    step_sql = f"""struct(
        if(step.time RLIKE r'{_TIMESTAMP_PATTERN}', try_cast(left(step.time, 19) AS timestamp_ntz), NULL) AS timestamp,
        step.data.instant.details.air_temperature AS temperature,
        step.data.instant.details.wind_speed AS wind_speed,
        {one_hour} IS NOT NULL AS has_1_hour,
        {spec.amount.format(one_hour)} AS amount_1_hour,
        {spec.amount.format(six_hours)} AS amount_6_hours,
        step.data.instant.details IS NOT NULL
            AND {spec.is_sound.format(one_hour)} AND {spec.is_sound.format(six_hours)} AS is_sound)"""
    parse_sql = _parse_with_sentinel_sql(
        f"STRUCT<{_PAYLOAD_SCHEMA.format(block=spec.declared)}, seal STRING>",
        spec.payload,
    )
    return f"""transform(array({parse_sql}), parsed -> if(
        parsed.error IS NULL AND get(parsed.items, 1).seal = string(xxhash64(payload)),
        transform(get(parsed.items, 0).properties.timeseries, step -> {step_sql}),
        NULL))[0]"""


def _status_sql() -> str:
    # A STRING field accepts any JSON value, so these two parses validate only the outer structure.
    is_json = f"""get({_parse_with_sentinel_sql("STRING")}.items, 1) <=> concat('{{"seal":', xxhash64(payload), '}}')"""
    timeseries = f"from_json(payload, 'properties STRUCT<timeseries ARRAY<STRING>>', {_STRICT_JSON_OPTIONS}).properties.timeseries"
    return rf"""CASE
        WHEN array_contains(steps.is_sound, false) THEN 'bad_step'
        WHEN exists(steps.timestamp, time -> time IS NULL) THEN 'bad_time'
        WHEN steps IS NOT NULL THEN 'ok'
        WHEN payload IS NULL OR payload NOT RLIKE r'[^ \t\r\n]' THEN 'empty'
        WHEN NOT {is_json} THEN 'not_json'
        WHEN {timeseries} IS NULL THEN 'no_timeseries'
        ELSE 'bad_step'
    END"""
