"""Schemas, paths and readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "stations": (
        "station_id string, name string, municipality string, latitude double, longitude double, "
        "station_type string, elevation_m bigint, installed_year bigint"
    ),
    "station_lines": "line_id bigint, file_name string, issued_at timestamp_ntz, line string",
    "forecast_docs": "fetch_id bigint, station_id string, fetched_at timestamp_ntz, payload string",
    "measurements": (
        "station_id string, timestamp timestamp_ntz, "
        "temperature double, wind_speed double, precipitation double"
    ),
    "series_points": (
        "resource string, id string, timestamp timestamp_ntz, value double, received_at timestamp_ntz"
    ),
    "context_triples": "s string, p string, o string, o_type string, mapped_at timestamp_ntz",
    "limit_triples": "s string, p string, o string, o_type string, mapped_at timestamp_ntz",
    "measurands": "measurand string, local_name string, label string, unit string",
    "prefixes": "prefix string, base_iri string",
    "axioms": "term string, relation string, target string",
    "customer": (
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    ),
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderpriority string",
    "lineitem": (
        "l_orderkey bigint, l_quantity double, l_extendedprice double, l_discount double, "
        "l_returnflag string, l_shipdate timestamp_ntz"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
}


def columns_of(table_name: str) -> list[str]:
    """Return a table's column names in schema order."""
    return [column.split()[0] for column in SCHEMAS[table_name].split(",")]


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet from ``path`` using the declared schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name)


def stream_parquet(
    spark: SparkSession, path: str, table_name: str, *, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet from a landing directory or a single file using the declared schema of ``table_name``."""
    parent_dir, _, basename = path.rstrip("/").rpartition("/")
    # The streaming file source rejects a plain path to a single file but accepts a glob that matches it.
    pattern = f"{parent_dir or '.'}/{{{basename}}}"
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` as a stream."""
    return stream_parquet(spark, table_path(data_dir, table_name), table_name)
