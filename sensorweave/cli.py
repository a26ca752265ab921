"""Run the jobs and queries from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorweave import queries
from sensorweave.graph.turtle import export_turtle
from sensorweave.plans.equipment import context as equipment
from sensorweave.plans.equipment.upkeep import AccumulatedGraph
from sensorweave.plans.forecasts.incremental import (
    IncrementalForecastLoader,
    MergedMeasurements,
)
from sensorweave.plans.forecasts.ingest import ingest_forecasts
from sensorweave.plans.forecasts.report import run_coastal_report
from sensorweave.plans.readings.storage import CompactedMeasurements
from sensorweave.plans.stations.deliveries import StoredRegister
from sensorweave.plans.stations.graph_jobs import GraphStore, build_station_graph
from sensorweave.plans.stations.mapping import (
    LINKS,
    station_graph,
    read_measurement_series,
)
from sensorweave.plans.stations.questions import coldest_coastal_first
from sensorweave.plans.stations.register import read_register
from sensorweave.series import Federation, Question
from sensorweave.series.domains import run_query_from_files, read_json
from sensorweave.session import start_session
from sensorweave.sources.database import Database, Store
from sensorweave.sources.forecasts import read_documents
from sensorweave.sources.sinks import DEFAULT_BUCKETS
from sensorweave.sources.tables import read_parquet, stream_parquet, table_path
from sensorweave.streaming.forecasts import ForecastIngest, LatestForecast
from sensorweave.streaming.links import SeriesLinks
from sensorweave.streaming.loggers import CleanPoints, PowerJoin, VoltageAlarms
from sensorweave.streaming.weather import (
    CoastalHourly,
    SlidingWind,
    WindEpisodes,
    WindowedStats,
)

STREAM_JOBS = {
    "forecast-ingest": ForecastIngest,
    "latest-forecast": LatestForecast,
    "coastal-hourly": CoastalHourly,
    "sliding-wind": SlidingWind,
    "wind-episodes": WindEpisodes,
    "clean-points": CleanPoints,
    "power": PowerJoin,
    "voltage-alarms": VoltageAlarms,
    "series-links": SeriesLinks,
}


def _store(location: str) -> Store:
    if not location.startswith("jdbc:"):
        return location
    url, _, table = location.rpartition("#")
    if not url or not table:
        raise argparse.ArgumentTypeError(
            "a database table is written as jdbc:URL#TABLE"
        )
    return Database(url), table


# argparse settings for each command parameter. Parameters with a default become optional flags.
_ARGUMENTS = {
    "documents": {"help": "landed forecast documents"},
    "documents_format": {
        "choices": ["parquet", "json"],
        "help": "a table, or files station_id=ID/*.json",
    },
    "register": {"help": "the station register"},
    "register_format": {"choices": ["parquet", "csv"]},
    "measurements": {"help": "a Parquet table of readings"},
    "lines": {"help": "a Parquet table of delivered CSV lines"},
    "triples": {"help": "a Parquet table of triples from mapping runs"},
    "graph": {"help": "the output folder of build-graph"},
    "output": {"help": "the folder under which the job keeps its own tables"},
    "data_dir": {"help": "a folder with the tables as NAME.parquet"},
    "name": {
        "choices": queries.__all__,
        "metavar": "name",
        "help": "one of the names that list-queries prints",
    },
    "question": {"help": "a JSON file that declares the question"},
    "domain": {"help": "a JSON file that declares templates, mappings and resources"},
    "weather": {
        "type": _store,
        "help": "the measurements: a Parquet table, or jdbc:URL#TABLE",
    },
    "loggers": {
        "type": _store,
        "help": "the loggers' history: a Parquet table, or jdbc:URL#TABLE",
    },
    "buckets": {"type": int, "help": "the number of partitions, if the table is new"},
    "fold": {
        "action": "store_true",
        "help": "then fold all waiting changes into the table's own files",
    },
    "save_to": {
        "help": "write the whole result to this new Parquet folder instead of showing its first rows"
    },
    "job": {"choices": list(STREAM_JOBS)},
    "source": {"help": "the folder into which Parquet files land"},
    "every": {
        "help": "keep running with this interval, such as '1 minute', instead of stopping when caught up"
    },
}


def ingest(
    spark: SparkSession, documents: str, output: str, documents_format: str = "parquet"
) -> None:
    """Overwrite the measurement table with readings from landed forecast documents."""
    result = ingest_forecasts(
        spark, documents, output, documents_format=documents_format
    )
    for report in (
        result.counts.where("station_id IS NULL").drop("station_id"),
        result.summary,
        result.warmest,
    ):
        _write_or_show(report)


def load(
    spark: SparkSession, documents: str, output: str, documents_format: str = "parquet"
) -> None:
    """Incrementally append documents that have not been loaded yet."""
    load_number = IncrementalForecastLoader(spark, output).load(
        read_documents(spark, documents, documents_format)
    )
    print(f"load {load_number} is complete")


def upsert(
    spark: SparkSession,
    documents: str,
    measurements: str,
    output: str,
    documents_format: str = "parquet",
) -> None:
    """Upsert the latest forecasts into a copy of the measurement table."""
    table = MergedMeasurements(
        read_parquet(spark, measurements, "measurements"), output
    )
    table.merge(read_documents(spark, documents, documents_format))


def compact(spark: SparkSession, measurements: str, output: str) -> None:
    """Deduplicate the measurement table and rewrite it partitioned by day."""
    daily_summary = CompactedMeasurements(spark, output).rewrite(
        read_parquet(spark, measurements, "measurements")
    )
    _write_or_show(daily_summary.orderBy("reading_date", ascending=False))


def update_register(
    spark: SparkSession,
    register: str,
    lines: str,
    output: str,
    register_format: str = "parquet",
    buckets: int = DEFAULT_BUCKETS,
    fold: bool = False,
) -> None:
    """Merge CSV deliveries into a copy of the register."""
    register_store = StoredRegister(
        read_register(spark, register, register_format), output, buckets=buckets
    )
    register_store.apply(read_parquet(spark, lines, "station_lines"))
    if fold:
        register_store.compact()


def build_graph(
    spark: SparkSession, register: str, output: str, register_format: str = "parquet"
) -> None:
    """Build and store the station graph from the register."""
    _write_or_show(
        build_station_graph(
            spark, register, output, register_format=register_format
        ).size
    )


def refresh_graph(
    spark: SparkSession,
    register: str,
    graph: str,
    register_format: str = "parquet",
    fold: bool = False,
) -> None:
    """Sync a stored graph with an updated register and publish the changes."""
    graph_store = GraphStore(spark, graph)
    changes = graph_store.refresh(
        station_graph(read_register(spark, register, register_format))
    )
    _write_or_show(changes.groupBy("outcome").count())
    if fold:
        graph_store.compact()


def export_graph(spark: SparkSession, graph: str, output: str) -> None:
    """Write a stored graph as Turtle files."""
    export_turtle(GraphStore(spark, graph).read(), output)


def merge_triples(
    spark: SparkSession,
    triples: str,
    output: str,
    buckets: int = DEFAULT_BUCKETS,
    fold: bool = False,
) -> None:
    """Merge the output of mapping runs into the stored equipment graph."""
    graph_store = AccumulatedGraph(spark, output, buckets=buckets)
    graph_store.merge(read_parquet(spark, triples, "context_triples"))
    if fold:
        graph_store.compact()


def coastal_stats(
    spark: SparkSession,
    register: str,
    measurements: str,
    register_format: str = "parquet",
    save_to: str | None = None,
) -> None:
    """Compute temperature statistics for coastal stations, coldest first."""
    stations = read_register(spark, register, register_format)
    _write_or_show(
        coldest_coastal_first(
            stations, read_parquet(spark, measurements, "measurements")
        ),
        save_to,
    )


def coastal_report(
    spark: SparkSession,
    documents: str,
    register: str,
    output: str,
    documents_format: str = "parquet",
    register_format: str = "parquet",
) -> None:
    """Run the coastal report pipeline end to end, resuming where a previous run stopped."""
    formats = {"documents_format": documents_format, "register_format": register_format}
    _write_or_show(
        run_coastal_report(spark, documents, register, output, **formats).orderBy(
            "avg_temp"
        )
    )


def ask(
    spark: SparkSession,
    question: str,
    domain: str,
    data_dir: str,
    save_to: str | None = None,
) -> None:
    """Run a declarative query against a custom domain."""
    _write_or_show(run_query_from_files(spark, domain, question, data_dir), save_to)


def ask_stations(
    spark: SparkSession,
    question: str,
    graph: str,
    weather: Store,
    save_to: str | None = None,
) -> None:
    """Run a declarative query against a stored station graph and a measurement table."""
    federation = Federation(
        GraphStore(spark, graph).read(), read_measurement_series(spark, weather), LINKS
    )
    _write_or_show(federation.answer(Question.from_json(read_json(question))), save_to)


def ask_equipment(
    spark: SparkSession,
    question: str,
    data_dir: str,
    loggers: Store | None = None,
    save_to: str | None = None,
) -> None:
    """Run a declarative query against the equipment graph and the logger time series."""
    series = equipment.stored_points(
        spark, loggers or table_path(data_dir, "series_points")
    )
    federation = Federation(
        equipment.equipment_graph(spark, data_dir), series, equipment.LINKS
    )
    _write_or_show(federation.answer(Question.from_json(read_json(question))), save_to)


def daily_report(
    spark: SparkSession,
    data_dir: str,
    weather: Store | None = None,
    loggers: Store | None = None,
    save_to: str | None = None,
) -> None:
    """Compute daily aggregates of all Celsius series at coastal stations, from files or databases."""
    _write_or_show(
        queries.cross_store_daily_report(
            spark, data_dir, weather_store=weather, logger_store=loggers
        ),
        save_to,
    )


def stream(
    spark: SparkSession,
    job: str,
    source: str,
    output: str,
    register: str | None = None,
    register_format: str = "parquet",
    every: str | None = None,
    fold: bool = False,
) -> None:
    """Run a streaming job that updates a table from files in a landing directory."""
    job_class = STREAM_JOBS[job]
    if not issubclass(job_class, WindowedStats):
        stream_job = job_class(spark, output)
    elif register:
        stream_job = job_class(read_register(spark, register, register_format), output)
    else:
        raise SystemExit(f"{job} needs --register")
    source_df = stream_parquet(spark, source, stream_job.source_table)
    if every:
        stream_job.start(source_df, processingTime=every).awaitTermination()
    else:
        stream_job.catch_up(source_df)
    if fold:
        stream_job.compact()


def query(
    spark: SparkSession, name: str, data_dir: str, save_to: str | None = None
) -> None:
    """Run a named query against a data directory."""
    _write_or_show(getattr(queries, name)(spark, data_dir), save_to)


def list_queries() -> None:
    """Print the name and description of each query."""
    for name in queries.__all__:
        print(f"{name}: {_docstring_summary(getattr(queries, name))}")


_COMMANDS = [
    ingest,
    load,
    upsert,
    compact,
    update_register,
    build_graph,
    refresh_graph,
    export_graph,
    merge_triples,
    coastal_stats,
    coastal_report,
    ask,
    ask_stations,
    ask_equipment,
    daily_report,
    stream,
    query,
    list_queries,
]


def _write_or_show(result: DataFrame, save_to: str | None = None) -> None:
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(truncate=60)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sensorweave", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        summary = _docstring_summary(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if parameter.default is not parameter.empty:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=parameter.default,
                    **_ARGUMENTS[name],
                )
            elif name != "spark":
                subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sensorweave").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        arguments["spark"] = start_session()
    try:
        command(**arguments)
    except (FileExistsError, FileNotFoundError) as exc:
        raise SystemExit(str(exc)) from exc
