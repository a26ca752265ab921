"""Apply vectorized functions to a column on the executors, in size-limited Arrow slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use tens of bytes per byte of text, so this determines per-task memory usage.
SLICE_BYTES = 2 << 20
ROWS_PER_OUTPUT = 256
# Just under two slices, because a batch includes the row that exceeds its limit.
BATCH_BYTES = 4_000_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_batch(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices with at most ``SLICE_BYTES`` in ``column``. An oversized value gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    start = 0
    while start < len(batch):
        limit = SLICE_BYTES + (end_offsets[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_in_arrow(
    df: DataFrame, func: Callable[[Iterable], Iterator], schema: StructType
) -> DataFrame:
    """Run ``mapInArrow`` with low off-heap memory usage.

    Spark's default Arrow batches hold up to 64 MB, and the JVM and Python keep several copies. The session's batch
    size is set to ``BATCH_BYTES`` unless already configured. Workers release unused buffers after each task.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence],
    fields: str,
    *,
    keep: bool = False,
) -> DataFrame:
    """Append ``fields`` by applying ``func`` to slices of a string or binary column.

    ``func`` returns one array per field. The input column is dropped unless ``keep`` is set; all others pass through.
    """
    new_fields = StructType.fromDDL(fields)
    schema = StructType(
        [*(field for field in df.schema if keep or field.name != column), *new_fields]
    )
    names = schema.names
    types = to_arrow_schema(new_fields).types

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch, column):
                computed = [
                    pa.array(values, dtype)
                    for values, dtype in zip(func(chunk[column]), types, strict=True)
                ]
                yield pa.record_batch(
                    [*(chunk[name] for name in names[: -len(types)]), *computed],
                    names=names,
                )

    return map_in_arrow(df, process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], fields: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of row dicts, buffering only a few rows at a time."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterable[dict]:
        chunks = (
            batch.slice(i, ROWS_PER_OUTPUT)
            for batch in batches
            for i in range(0, len(batch), ROWS_PER_OUTPUT)
        )
        return func(row for chunk in chunks for row in chunk.to_pylist())

    return map_batches(df, process_batches, fields)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[dict]],
    fields: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and build a DataFrame from the row dicts it yields."""
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in func(batches):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row.values() if isinstance(value, (bytes, str))
            )
            if len(buffer) == ROWS_PER_OUTPUT or buffer_size >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return map_in_arrow(df, process_partition, schema)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their n + 1 offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a binary array. This is the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between each pair of consecutive ``offsets``. Empty segments sum to zero."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


class WorkerSingleton:
    """An object built once per Python worker from broadcast arguments and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments):
        self._build = factory
        self._state = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        """Return this worker's instance, creating it on first use."""
        state = self._state.value
        if "instance" not in state:
            state["instance"] = self._build(*state["arguments"])
        return state["instance"]
