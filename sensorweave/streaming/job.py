"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorweave.sources.sinks import BufferedTable, CombineFn


class StreamJob(ABC):
    """A job that incrementally updates tables under ``output`` from a stream.

    Spark records each micro-batch's input in ``{output}/checkpoint`` and, on restart, replays an
    unfinished batch with the same batch ID. The tables apply each batch ID only once, so the
    checkpoint and the tables must be retained or deleted together.
    """

    source_table: str
    compact_every = 32

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output
        self._buffered: list[BufferedTable] = []

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. The latest batch may be retried with the same ID and rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def compact(self) -> None:
        """Merge pending batches into the job's tables. A running job calls this every ``compact_every`` batches."""
        for table in self._buffered:
            table.compact()

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query with optional trigger settings, such as ``processingTime="1 minute"``."""
        writer = stream.writeStream.foreachBatch(self._process_and_compact)
        writer = writer.option("checkpointLocation", f"{self.output}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available new input, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _process_and_compact(self, batch_df: DataFrame, batch_id: int) -> None:
        self.process(batch_df, batch_id)
        if batch_id % self.compact_every == 0:
            self.compact()

    def _buffered_table(
        self, name: str, schema: str, partition: str, combine: CombineFn, **options
    ) -> BufferedTable:
        self._buffered.append(
            BufferedTable(
                self.spark,
                f"{self.output}/{name}",
                schema,
                partition,
                combine,
                **options,
            )
        )
        return self._buffered[-1]
