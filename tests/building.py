"""Builders for small test tables and forecast payloads."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

from sensorweave.operators.lookups import lookup_table
from sensorweave.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pyarrow.string(),
    "double": pyarrow.float64(),
    "bigint": pyarrow.int64(),
    "int": pyarrow.int32(),
    "timestamp_ntz": pyarrow.timestamp("us"),
}


def march(day: int, hours: float = 0, microseconds: int = 0) -> datetime:
    """Return midnight on the given day of March 2025, plus an optional offset."""
    return datetime(2025, 3, day) + timedelta(hours=hours, microseconds=microseconds)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    return lookup_table(spark, rows, SCHEMAS.get(schema, schema))


def write_file(path: Path | str, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the schema of the input table ``table_name``."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pyarrow.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(pyarrow.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given tables to ``data_dir`` and return its path."""
    for name, rows in tables.items():
        write_file(table_path(str(data_dir), name), name, rows)
    return str(data_dir)


def station(station_id: str, **overrides) -> tuple:
    """Build a fully populated coastal station row, with optional attribute overrides."""
    defaults = {
        "name": f"Station {station_id}",
        "municipality": "Åby",
        "latitude": 65.0,
        "longitude": 12.0,
        "station_type": "coastal",
        "elevation_m": 7,
        "installed_year": 1950,
    }
    return (station_id, *(defaults | overrides).values())


def block(amount: object) -> dict:
    """Build a precipitation block."""
    return {"details": {"precipitation_amount": amount}}


def step(
    time: object, temperature: object = 4.0, wind: object = 2.0, **blocks: object
) -> dict:
    """Build a forecast time step, omitting readings that are None."""
    readings = {"air_temperature": temperature, "wind_speed": wind}
    details = {name: value for name, value in readings.items() if value is not None}
    timestamp = (
        time.strftime("%Y-%m-%dT%H:%M:%SZ") if isinstance(time, datetime) else time
    )
    return {"time": timestamp, "data": {"instant": {"details": details}, **blocks}}


def payload(*steps: object, indent: int | None = None) -> str:
    """Serialize the given time steps as a JSON forecast payload."""
    return json.dumps(
        {"type": "Feature", "properties": {"timeseries": steps}}, indent=indent
    )
