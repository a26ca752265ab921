"""Read, clean and query the station register table.

The register may contain duplicate rows, and every column except ``station_id`` is nullable. Rows that share a
``station_id`` must be identical; deliveries that update a station go through :mod:`.deliveries` first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.functions.names import lower_case
from sensorweave.functions.numbers import round_binary
from sensorweave.operators.neighbours import nearest_neighbours
from sensorweave.sources.csv import read_csv_files
from sensorweave.sources.tables import SCHEMAS, columns_of, read_parquet, read_table

FORECAST_SERVICE = "https://forecast.example/compact"


def read_register(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the register from a Parquet table, or from UTF-8 CSV files with a header."""
    if file_format == "parquet":
        return read_parquet(spark, path, "stations")
    if file_format == "csv":
        return read_csv_files(spark, path, SCHEMAS["stations"])
    raise ValueError(f"the register can be parquet or csv, not {file_format!r}")


def deduplicate_stations(register: DataFrame) -> DataFrame:
    """Deduplicate the register by station. Evaluating the result fails if a station has conflicting rows."""
    # Adding zero normalizes -0.0 to 0.0; the two compare equal but are serialized differently.
    _, *columns = columns_of("stations")
    field_exprs = (
        f"{name} + 0D AS {name}" if name in ("latitude", "longitude") else name
        for name in columns
    )
    attributes = f"struct({', '.join(field_exprs)})"
    dedup_expr = f"""if(station_id IS NULL OR min({attributes}) = max({attributes}), min({attributes}),
        raise_error(concat('the register has differing rows for station ', station_id))) AS agreed"""
    return (
        register.groupBy("station_id")
        .agg(F.expr(dedup_expr))
        .selectExpr("station_id", "agreed.*")
    )


def complete_stations(register: DataFrame) -> DataFrame:
    """Return one row per station with no null attributes, matching the graph's definition of a station.

    ``station_type`` is lower-cased because its casing varies, and ``municipality`` is renamed to ``muni_name``.
    """
    stations = (
        register.dropna().distinct().withColumnRenamed("municipality", "muni_name")
    )
    return stations.withColumn("station_type", lower_case("station_type"))


def request_urls(
    spark: SparkSession, data_dir: str, *, service: str = FORECAST_SERVICE
) -> DataFrame:
    """Build a forecast request URL for each station with a known position, for an external client to fetch."""
    position_columns = ["latitude", "longitude", "elevation_m"]
    stations = (
        read_table(spark, data_dir, "stations")
        .select("station_id", *position_columns)
        .dropna()
    )
    url = F.format_string(
        "%s?lat=%.4f&lon=%.4f&altitude=%d",
        F.lit(service),
        round_binary("latitude", 4),
        round_binary("longitude", 4),
        "elevation_m",
    )
    return stations.select("station_id", url.alias("url")).distinct()


def nearest_stations(
    spark: SparkSession, data_dir: str, *, count: int = 3, max_distance_m: int = 25_000
) -> DataFrame:
    """Find each station's nearest neighbours, for validating or imputing its readings."""
    points = read_table(spark, data_dir, "stations").selectExpr(
        "station_id AS id", "latitude", "longitude"
    )
    nearest = nearest_neighbours(points.dropna().distinct(), count, max_distance_m)
    return nearest.withColumnRenamed("id", "station_id")
