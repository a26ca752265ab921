"""Intermediate tables stored in a directory shared by all cluster nodes.

Writing Parquet there truncates lineage. A materialized table survives executor loss and, unlike
a checkpoint, gives the optimizer accurate size statistics for planning downstream joins.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sensorweave-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so plans can reuse them without recomputation."""
    return _materialize(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across writes and unpersist on exit. Spark recomputes partitions on executor loss."""
    rows.persist()
    try:
        # Populate the cache eagerly; otherwise concurrent writes would each compute the uncached rows.
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small ones don't leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class IterationState:
    """Materializes the state of an iterative Spark computation and counts its rows during each write.

    Writes alternate between two directories, so at most two states are on disk. A state therefore
    remains readable only until it is overwritten two iterations later.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._folder = new_scratch_path(spark, purpose)
        self.steps = 0
        self.rows = 0
        self.pending = 0

    def store(self, state: DataFrame, pending: Column) -> DataFrame:
        """Write and return the next state; ``pending`` is true for rows that need another iteration."""
        observation = Observation()
        observed = state.observe(
            observation, F.count("*").alias("rows"), F.count_if(pending).alias("open")
        )
        materialized = _materialize(observed, f"{self._folder}/{self.steps % 2}")
        self.steps += 1
        self.rows, self.pending = observation.get["rows"], observation.get["open"]
        return materialized
