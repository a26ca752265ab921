"""Ingest CSV deliveries of new and changed stations and upsert them into the register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.operators.ranking import latest_by
from sensorweave.sources.csv import parse_lines
from sensorweave.sources.sinks import (
    DEFAULT_BUCKETS,
    BufferedTable,
    replace_table,
    set_union,
)
from sensorweave.sources.tables import SCHEMAS, columns_of, read_table
from sensorweave.workspace import cached, new_scratch_path, run_concurrently

_STATION_COLUMNS = columns_of("stations")
# These columns are null for rows of the original register, so every delivered record sorts as newer.
_VERSION_COLUMNS = ["issued_at", "line_id"]


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """Parse delivery lines into typed columns, setting ``reason`` on rejected lines."""
    return parse_lines(lines, SCHEMAS["stations"], required=["station_id"])


def load_deliveries(lines: DataFrame, output: str) -> DataFrame:
    """Write valid records to ``{output}/records`` and rejected lines to ``{output}/quarantine``."""
    with cached(parse_deliveries(lines)) as parsed:
        records, _ = run_concurrently(
            lines.sparkSession,
            lambda: replace_table(
                _select_valid_records(parsed).select("line_id", *_STATION_COLUMNS),
                f"{output}/records",
            ),
            lambda: replace_table(
                _select_rejected_lines(parsed), f"{output}/quarantine"
            ),
        )
    return records


def upsert_register(register: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the register with the deliveries upserted. A station's latest record replaces its entire row."""
    return _merge_latest_records(
        register, _select_valid_records(parse_deliveries(lines))
    ).select(*_STATION_COLUMNS)


class StoredRegister:
    """A persisted copy of the register in ``{output}/register`` that deliveries are upserted into.

    Each row is versioned by its source delivery, so upserts are idempotent and files may arrive out of order.
    Applying a delivery writes only that delivery's records.
    """

    def __init__(
        self, register: DataFrame, output: str, *, buckets: int = DEFAULT_BUCKETS
    ):
        """Open the table, initializing it from ``register`` if it does not exist."""
        self._spark = register.sparkSession
        schema = f"{SCHEMAS['stations']}, issued_at timestamp_ntz, line_id bigint, bucket int"
        self._table = BufferedTable(
            self._spark,
            f"{output}/register",
            schema,
            "bucket",
            _merge_latest_records,
            buckets=buckets,
        )
        self.quarantine = BufferedTable(
            self._spark,
            f"{output}/quarantine",
            f"{SCHEMAS['station_lines']}, reason string",
            "reason",
            set_union,
        )
        if not self._table.exists():
            self._merge(register)

    def apply(self, lines: DataFrame) -> None:
        """Upsert valid delivery records and quarantine rejected lines."""
        with cached(parse_deliveries(lines)) as parsed:
            run_concurrently(
                self._spark,
                lambda: self._merge(_select_valid_records(parsed)),
                lambda: self.quarantine.add(_select_rejected_lines(parsed)),
            )

    def read(self) -> DataFrame:
        """Return the latest record for each station."""
        return self._table.read().select(*_STATION_COLUMNS)

    def compact(self) -> None:
        """Compact buffered deliveries into the base files of the register and quarantine tables."""
        run_concurrently(self._spark, self._table.compact, self.quarantine.compact)

    def _merge(self, records: DataFrame) -> None:
        self._table.add(
            records.withColumn("bucket", self._table.bucket_of("station_id"))
        )


def _select_valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.where("reason IS NULL").select(*_STATION_COLUMNS, *_VERSION_COLUMNS)


def _select_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where("reason IS NOT NULL").select(
        *columns_of("station_lines"), "reason"
    )


def _merge_latest_records(stored: DataFrame, records: DataFrame) -> DataFrame:
    return latest_by(
        stored.unionByName(records, allowMissingColumns=True),
        ["station_id"],
        _VERSION_COLUMNS,
    )


def station_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the register's CSV deliveries as typed records, quarantining rejected lines."""
    return load_deliveries(
        read_table(spark, data_dir, "station_lines"),
        new_scratch_path(spark, "deliveries"),
    )


def station_register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries and return the register with each station marked inserted, updated or unchanged."""
    original = read_table(spark, data_dir, "stations")
    register = StoredRegister(original, new_scratch_path(spark, "register"))
    register.apply(read_table(spark, data_dir, "station_lines"))

    row = F.struct(*_STATION_COLUMNS)
    before = original.distinct().select("station_id", row.alias("before"))
    outcome = (
        F.when(F.isnull("before"), "inserted")
        .when(row == F.col("before"), "unchanged")
        .otherwise("updated")
    )
    return (
        register.read()
        .join(before, "station_id", "left")
        .select(*_STATION_COLUMNS, outcome.alias("outcome"))
    )
