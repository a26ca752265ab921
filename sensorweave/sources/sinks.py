"""Parquet sinks with overwrite, append and merge writes that neither lose nor duplicate rows on restart.

All are plain Parquet directories that any tool can read; a buffered table shows its state as of the last compaction.
Each table supports a single writer at a time and never overwrites a directory populated by something else.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.operators.lookups import empty_table, lookup_rows
from sensorweave.operators.ranking import latest_by
from sensorweave.sources.folders import Folder

MAX_PARTITIONS = 100_000
DEFAULT_BUCKETS = 8

MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 8

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the job-owned table at ``path`` with ``rows`` and return the written table."""
    Folder(rows.sparkSession, path).claim("table")
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers so partitioned writes skip sorting each task's rows by partition.

    Best for tasks that write few partitions. A task that reaches ``MAX_OPEN_FILES`` falls back to sorting its
    remaining rows. A limit already set on the session is left unchanged.
    """
    if spark.conf.get(MAX_OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(MAX_OPEN_FILES_SETTING)


def with_reading_date(readings: DataFrame) -> DataFrame:
    """Add ``reading_date``, the UTC date used to partition tables of readings."""
    return readings.selectExpr("*", "date(timestamp) AS reading_date")


def set_union(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Union stored and incoming rows and remove duplicates. Usable as a ``CombineFn``."""
    return stored.unionByName(rows).distinct()


def keep_latest_by(keys: Sequence[str], version_columns: Sequence[str]) -> CombineFn:
    """Return a ``CombineFn`` that upserts by key, keeping the latest row as ordered by ``version_columns``."""
    return lambda stored, rows: latest_by(
        stored.unionByName(rows), keys, version_columns
    )


class AppendTable:
    """A table appended to in numbered batches. Rewriting a batch overwrites it, so retries are idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        batch_column: str = "batch_no",
    ):
        self._spark = spark
        self._batch_column = batch_column
        self._schema = f"{schema}, {batch_column} int"
        self._folder = Folder(spark, path)

    def write(self, rows: DataFrame, number: int) -> None:
        """Write ``rows`` as batch ``number``."""
        self._folder.claim("batches")
        rows.write.mode("overwrite").parquet(
            f"{self._folder.path}/{self._batch_column}={number:d}"
        )
        self._folder.mark("created")

    def read(self) -> DataFrame:
        """Return all rows, including the batch number column."""
        if not self._folder.is_marked("created"):
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(self._folder.path)

    def before(self, number: int) -> DataFrame:
        """Return the rows of batches before ``number``, excluding any output from a failed attempt at that batch."""
        return (
            self.read()
            .where(f"{self._batch_column} < {number:d}")
            .drop(self._batch_column)
        )

    def batch(self, number: int) -> DataFrame:
        """Return the rows of batch ``number``."""
        return (
            self.read()
            .where(f"{self._batch_column} = {number:d}")
            .drop(self._batch_column)
        )


class MergeTable:
    """A partitioned table updated by numbered merges, each applied exactly once.

    A merge reads and rewrites only the affected partitions. Its result is first written to a staging
    directory so that a failure while overwriting partitions cannot lose their rows.
    Opening a table completes any merge that was interrupted after staging.

    Values of ``partition_column`` must be non-null and non-empty, and are treated as strings. Disable
    ``rebalance`` if the output is already clustered by partition into suitably sized tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_column: str,
        *,
        rebalance: bool = True,
    ):
        self._spark = spark
        self._schema = schema
        self._partition = partition_column
        self._rebalance = rebalance
        self._empty = empty_table(spark, schema)
        self._table = Folder(spark, path)
        self._history = Folder(spark, f"{path}/_merges")
        self._staging = Folder(spark, f"{path}/_merges/staging")
        self._finish_staged()

    def exists(self) -> bool:
        """Return whether the first merge has been committed."""
        return self._history.is_marked("created")

    def has_merged(self, number: int) -> bool:
        """Return whether merge ``number`` has been committed."""
        return self.exists() and self._history.is_marked(f"merged-{number}")

    def next_number(self) -> int:
        """Complete any staged merge and return the next merge number."""
        self._finish_staged()
        return max(map(int, self._history.marks("merged-"))) + 1 if self.exists() else 0

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the current rows, optionally limited to ``partitions``. Call again after each merge."""
        if not self.exists():
            return self._empty
        if partitions is None:
            return self._read(self._table)
        paths = [
            path
            for value, path in self._table.partitions(self._partition)
            if value in partitions
        ]
        return _read_folders(self._spark, self._schema, self._table.path, paths).select(
            *self._empty.columns
        )

    def partitions(self) -> set[str]:
        """Return the table's partition values."""
        return {unquote(name) for name in self._folders_in(self._table)}

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values in ``rows``."""
        values = (
            rows.select(self._partition)
            .distinct()
            .selectExpr(f"string({self._partition})")
        )
        return {value for (value,) in lookup_rows(values, MAX_PARTITIONS)}

    def partitions_from(self, rows: DataFrame) -> set[str]:
        """Return the partitions on or after the earliest date in ``rows``. Requires a date-partitioned table."""
        (min_date,) = rows.selectExpr(f"string(min({self._partition}))").first()
        return {
            day for day in self.partitions() if min_date is not None and day >= min_date
        }

    def merge(
        self,
        changes: DataFrame,
        combine: CombineFn,
        *,
        number: int | None = None,
        scope: Callable[[], Collection[str]] | None = None,
    ) -> None:
        """Overwrite the affected partitions with ``combine(stored rows, changes)``.

        The affected partitions are those in ``changes``, or those returned by ``scope``; they must cover
        every row of the result. An already committed ``number`` is skipped, so ``combine`` need
        not be idempotent as long as a retry passes the same number.
        """
        self._table.claim("merges")
        self._finish_staged()
        number = self.next_number() if number is None else number
        if not self.exists():
            self._write(combine(self._empty, changes), self._table)
            self._history.mark(f"merged-{number}")
            self._history.mark("created")
        elif not self.has_merged(number):
            affected_partitions = scope() if scope else self.partitions_of(changes)
            self._write(combine(self.read(affected_partitions), changes), self._staging)
            for name in self._folders_in(self._table) - self._folders_in(self._staging):
                if unquote(name) in affected_partitions:
                    self._staging.mark(f"emptied-{name}")
            self._check_scope(affected_partitions)
            self._staging.mark(f"staged-{number}")
            self._finish_staged()

    def replace(self, rows: DataFrame, number: int | None = None) -> None:
        """Overwrite the whole table. Existing rows remain readable until the new ones are staged."""
        self.merge(
            rows, lambda stored, changes: changes, number=number, scope=self.partitions
        )

    def _check_scope(self, affected_partitions: Collection[str]) -> None:
        staged_partitions = {unquote(name) for name in self._folders_in(self._staging)}
        out_of_scope = (staged_partitions & self.partitions()).difference(
            affected_partitions
        )
        if out_of_scope:
            raise ValueError(
                f"the merge would overwrite partitions it has not read: {sorted(out_of_scope)}"
            )

    def _finish_staged(self) -> None:
        for number in map(int, self._staging.marks("staged-")):
            if not self.has_merged(number):
                self._publish()
                self._history.mark(f"merged-{number}")

    def _publish(self) -> None:
        writer = (
            self._read(self._staging)
            .write.partitionBy(self._partition)
            .mode("overwrite")
        )
        writer.option("partitionOverwriteMode", "DYNAMIC").parquet(self._table.path)
        # Dynamic partition overwrite skips partitions with no output rows, so clear those explicitly.
        empty_df = self._empty.drop(self._partition)
        for name in self._staging.marks("emptied-"):
            empty_df.write.mode("overwrite").parquet(
                f"{self._table.path}/{self._partition}={name}"
            )

    def _folders_in(self, folder: Folder) -> set[str]:
        return set(folder.entries(f"{self._partition}="))

    def _read(self, folder: Folder) -> DataFrame:
        return (
            self._spark.read.schema(self._schema)
            .parquet(folder.path)
            .select(*self._empty.columns)
        )

    def _write(self, rows: DataFrame, folder: Folder) -> None:
        _write_partitioned(
            rows.select(*self._empty.columns),
            self._partition,
            folder.path,
            rebalance=self._rebalance,
        )


class BufferedTable:
    """A partitioned merge-on-read table, where adding a batch of changes costs only the write of that batch.

    Batches are buffered in ``{path}_pending``. Reads return ``combine(stored rows, pending rows)`` for partitions
    with pending changes. Tools that read the directory directly see these only after :meth:`compact` persists them.
    ``combine`` must give the same result whether batches are applied together or sequentially. Changes have the
    table's columns plus ``change_columns``.

    ``buckets`` is the number of hash buckets used by :meth:`bucket_of`. It is fixed when the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_column: str,
        combine: CombineFn,
        *,
        change_columns: Sequence[str] = (),
        buckets: int = DEFAULT_BUCKETS,
    ):
        self._spark = spark
        self._partition = partition_column
        self._combine = combine
        self._change_schema = ", ".join([schema, *change_columns, "batch_no int"])
        self._stored = MergeTable(spark, path, schema, partition_column)
        self._pending = Folder(spark, f"{path}_pending")
        self._buckets = int(min(self._pending.marks("buckets-"), default=buckets))

    def exists(self) -> bool:
        """Return whether the first batch has been committed."""
        return self._stored.exists()

    def next_number(self) -> int:
        """Return the next batch number."""
        return max(
            [
                self._stored.next_number(),
                *(number + 1 for number in self._waiting_batches()),
            ]
        )

    def bucket_of(self, *keys: str) -> Column:
        """Return a hash bucket expression that assigns all rows with the same key to the same partition."""
        return F.pmod(F.xxhash64(*keys), self._buckets).cast("int")

    def partitions(self) -> set[str]:
        """Return the partitions with stored or pending rows."""
        return self._stored.partitions() | {
            value for value, _ in self._waiting_folders()
        }

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values in ``rows``."""
        return self._stored.partitions_of(rows)

    def add(self, changes: DataFrame, number: int | None = None) -> None:
        """Add a batch of changes. Batch numbers must increase; any at or below the latest is skipped."""
        next_number = self.next_number()
        number = next_number if number is None else number
        if number < next_number:
            return
        self._pending.claim("pending")
        self._pending.mark(f"buckets-{self._buckets}")
        if self.exists():
            _write_partitioned(
                changes, self._partition, f"{self._pending.path}/batch_no={number}"
            )
            self._pending.mark(f"{self._waiting_mark()}{number}")
        else:
            self._stored.merge(changes, self._combine, number=number)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the current rows. If ``partitions`` is given, only their files are listed and read."""
        pending = [
            folder
            for folder in self._waiting_folders()
            if partitions is None or folder[0] in partitions
        ]
        if not pending:
            return self._stored.read(partitions)
        affected = {value for value, _ in pending}
        unchanged = self._stored.read(
            set(self._stored.partitions() if partitions is None else partitions)
            - affected
        )
        return unchanged.unionByName(
            self._combine(self._stored.read(affected), self._changes(pending))
        )

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the partitions whose values appear in ``rows``."""
        return self.read(self.partitions_of(rows) if self.exists() else ())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table, superseding any pending batches."""
        self._stored.replace(rows, self.next_number())

    def compact(self) -> None:
        """Merge pending batches into their partitions. Compacted batches are not read again and may be deleted."""
        if batch_ids := self._waiting_batches():
            pending = self._waiting_folders()
            affected = {value for value, _ in pending}
            self._stored.merge(
                self._changes(pending),
                self._combine,
                number=max(batch_ids),
                scope=lambda: affected,
            )

    def _waiting_mark(self) -> str:
        return f"from-{self._stored.next_number()}-added-"

    def _waiting_batches(self) -> list[int]:
        return [int(number) for number in self._pending.marks(self._waiting_mark())]

    def _waiting_folders(self) -> list[tuple[str, str]]:
        batches = (
            Folder(self._spark, f"{self._pending.path}/batch_no={number}")
            for number in self._waiting_batches()
        )
        return [
            folder for batch in batches for folder in batch.partitions(self._partition)
        ]

    def _changes(self, folders: Sequence[tuple[str, str]]) -> DataFrame:
        paths = [path for _, path in folders]
        return _read_folders(
            self._spark, self._change_schema, self._pending.path, paths
        ).drop("batch_no")


def _read_folders(
    spark: SparkSession, schema: str, base_path: str, paths: Sequence[str]
) -> DataFrame:
    if not paths:
        return empty_table(spark, schema)
    return spark.read.schema(schema).option("basePath", base_path).parquet(*paths)


def _write_partitioned(
    rows: DataFrame, column: str, path: str, *, rebalance: bool = True
) -> None:
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    writer = (
        (rows.hint("rebalance", column) if rebalance else rows)
        .write.partitionBy(column)
        .mode("overwrite")
    )
    writer.option("partitionOverwriteMode", "STATIC").parquet(path)
