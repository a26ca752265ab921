"""Daily report across the weather and logger stores. The graphs alone determine which series are read."""

from pyspark.sql import DataFrame, SparkSession

from sensorweave.functions.names import strip_prefix
from sensorweave.functions.times import DAY
from sensorweave.graph import Const, Graph, Kind, Triple
from sensorweave.plans.equipment import context as equipment
from sensorweave.plans.stations import mapping as weather
from sensorweave.plans.stations.questions import HAS_SENSOR, IS_COASTAL
from sensorweave.series import Readings, SeriesView, aggregates
from sensorweave.series.federation import join_series
from sensorweave.series.links import NODE
from sensorweave.series.views import PERIOD, SERIES_KEY
from sensorweave.sources.database import Store
from sensorweave.sources.tables import table_path
from sensorweave.workspace import materialize, run_concurrently

_DAILY_AGGREGATES = {
    "points": aggregates.COUNT,
    "first_time": aggregates.FIRST_TIME,
    "last_time": aggregates.LAST_TIME,
    **aggregates.VALUE_STATS,
}


def coastal_celsius_daily_stats(
    spark: SparkSession,
    station_graph: Graph,
    equipment_graph: Graph,
    weather_store: Store,
    logger_store: Store,
) -> DataFrame:
    """Compute the daily count, time span, mean and range of the Celsius series at coastal stations.

    Each store is a Parquet path or a database table; only daily aggregates are fetched from a database.
    A series is counted once per station, even if several of the station's sensors link to it.
    """
    weather_matches = station_graph.match(
        IS_COASTAL,
        HAS_SENSOR,
        Triple(weather.SENSOR, weather.NS + "measurand", weather.MEASURAND),
        Triple(
            weather.MEASURAND, weather.NS + "hasUnit", Const("unit:DEG_C", Kind.STRING)
        ),
        *weather.LINKS.patterns(),
    )
    logger_matches = equipment_graph.match(
        Triple(NODE, "hasUnit", "unit:celsius"),
        *equipment.LINKS.patterns(),
        equipment.INSTALLED_AT,
    )
    coastal_stations = station_graph.match(IS_COASTAL).select(
        strip_prefix("station", weather.NS).alias("station_id")
    )
    coastal_logger_series = _series_by_station(
        logger_matches, equipment.STATION_PREFIX
    ).join(coastal_stations, "station_id", "left_semi")
    weather_stats, logger_stats = run_concurrently(
        spark,
        lambda: _aggregate_daily(
            "weather",
            _series_by_station(weather_matches, weather.NS),
            weather.read_measurement_series(spark, weather_store),
        ),
        lambda: _aggregate_daily(
            "logger",
            coastal_logger_series,
            equipment.stored_points(spark, logger_store),
        ),
    )
    return weather_stats.union(logger_stats)


def _series_by_station(matches: DataFrame, station_prefix: str) -> DataFrame:
    return matches.select(
        strip_prefix("station", station_prefix).alias("station_id"), *SERIES_KEY
    ).distinct()


def _aggregate_daily(
    store_name: str, series_keys: DataFrame, series: SeriesView
) -> DataFrame:
    series_keys = materialize(series_keys, "celsius-series")
    readings = Readings(NODE, _DAILY_AGGREGATES).narrowed_to(series_keys, series)
    return join_series(
        series_keys, series, readings, ["station_id", "resource"], DAY
    ).selectExpr(
        "station_id",
        f"'{store_name}' AS store",
        "resource",
        f"date({PERIOD}) AS reading_date",
        *_DAILY_AGGREGATES,
    )


def cross_store_daily_report(
    spark: SparkSession,
    data_dir: str,
    *,
    weather_store: Store | None = None,
    logger_store: Store | None = None,
) -> DataFrame:
    """Report daily statistics for the Celsius series at coastal stations, across the weather and logger stores.

    Both stores default to the tables in ``data_dir``.
    """
    return coastal_celsius_daily_stats(
        spark,
        weather.read_station_graph(spark, data_dir),
        equipment.equipment_graph(spark, data_dir),
        weather_store or table_path(data_dir, "measurements"),
        logger_store or table_path(data_dir, "series_points"),
    )
