"""Utilities for detecting hot keys and distributing skewed data across tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.operators.lookups import lookup_rows

ROWS_PER_GROUP_SETTING = "spark.sensorweave.rowsPerGroup"
DEFAULT_ROWS_PER_GROUP = 50_000

BYTES_PER_TASK_SETTING = "spark.sensorweave.bytesPerTask"
# Readings expand to roughly 100x their Parquet size during grouping and sorting.
DEFAULT_BYTES_PER_TASK = 2 * 2**20
MAX_TASKS = 100_000
# The size Spark reports for a source without size statistics.
_UNKNOWN_SIZE = 2**63 - 1

# Both limits only affect partitioning and never drop rows. A key outside the top 10,000 holds less
# than 1/10,000 of the table, as does each salt bucket of a key that reaches the bucket limit.
MAX_HOT_KEYS = 10_000
MAX_PIECES = 10_000

# Filter size for apply_bloom_filter, in 64-bit words. Undersizing only increases false positives.
_FILTER_WORDS = 2**19
# Number of hash buckets in hot_key_condition. Undersizing only flags more non-hot keys as hot.
_COUNTED_SLOTS = 2**14

SALT_BUCKETS = "_pieces"
_SALT = "_salt"


def rows_per_group(spark: SparkSession) -> int:
    """Return the row count threshold above which a key is split."""
    return int(spark.conf.get(ROWS_PER_GROUP_SETTING, str(DEFAULT_ROWS_PER_GROUP)))


def repartition_by_size(
    df: DataFrame,
    keys: Sequence[str],
    *,
    sized_like: DataFrame | None = None,
    by_range: bool = False,
    min_tasks: int = 1,
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the source size of ``df`` (or ``sized_like``).

    By default, Spark starts from a fixed partition count and coalesces by compressed size, which can leave
    millions of rows in one task. Inputs too small to fill one partition per core still use that default.
    Larger inputs get at least ``min_tasks`` partitions. ``by_range`` uses range partitioning to colocate
    adjacent keys, at the cost of a sampling pass.
    """
    spark = df.sparkSession
    bytes_per_task = int(
        spark.conf.get(BYTES_PER_TASK_SETTING, str(DEFAULT_BYTES_PER_TASK))
    )
    tasks = min(
        math.ceil(
            _source_bytes(df if sized_like is None else sized_like) / bytes_per_task
        ),
        MAX_TASKS,
    )
    shuffle = df.repartitionByRange if by_range else df.repartition
    return (
        shuffle(max(tasks, min_tasks), *keys)
        if tasks > spark.sparkContext.defaultParallelism
        else shuffle(*keys)
    )


def _source_bytes(df: DataFrame) -> int:
    """Sum the known sizes of the source tables of ``df``. Spark's join estimate would multiply them instead."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def find_hot_keys(df: DataFrame, keys: Sequence[str], weight: str = "1") -> DataFrame:
    """Return the hot keys and their ``SALT_BUCKETS`` counts, with a broadcast hint.

    The result has at most ``MAX_HOT_KEYS`` rows. Exact counts and a total ordering make it deterministic
    across tasks and retries. ``weight`` is a SQL expression for each row's contribution to the count.
    """
    threshold = rows_per_group(df.sparkSession)
    hot_keys_df = (
        df.groupBy(*keys)
        .agg(F.expr(f"sum({weight}) AS _rows"))
        .where(f"_rows > {threshold}")
        .orderBy(F.desc("_rows"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    num_buckets = F.expr(
        f"int(least(ceil(_rows / {threshold}), {MAX_PIECES})) AS {SALT_BUCKETS}"
    )
    return F.broadcast(hot_keys_df.select(*keys, num_buckets))


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that matches the hot keys of ``df``, with a few false positives.

    :func:`find_hot_keys` keeps one count per key, which can overload a task if most keys are unique. This function
    eagerly counts rows in a fixed number of hash buckets and flags those far above the average as hot.
    The predicate applies to any table with the same key types and is never null. If no bucket is hot, it is
    a false literal, so Spark prunes the filtered branch from the plan.
    """
    bucket = F.pmod(F.xxhash64(*keys), _COUNTED_SLOTS)
    counts = lookup_rows(df.groupBy(bucket).count(), _COUNTED_SLOTS)
    threshold = sum(count for _, count in counts) / _COUNTED_SLOTS + rows_per_group(
        df.sparkSession
    )
    hot_buckets = [bucket_id for bucket_id, count in counts if count > threshold]
    return bucket.isin(hot_buckets) if hot_buckets else F.lit(False)


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str], *, by_range: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into non-hot rows, repartitioned by key, and hot rows, left unshuffled.

    The first DataFrame can be grouped or joined on ``keys`` without another shuffle.
    """
    hot_keys_df = find_hot_keys(df, keys)
    non_hot_df, hot_df = (
        df.join(hot_keys_df, list(keys), how).to(df.schema)
        for how in ("left_anti", "left_semi")
    )
    return (
        repartition_by_size(non_hot_df, keys, sized_like=df, by_range=by_range),
        hot_df,
    )


def salted_join(
    facts_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    fact_rows: int | None = None,
    skewed_like: DataFrame | None = None,
    weight: str = "1",
    repeats: bool = True,
    by_size: bool = False,
) -> DataFrame:
    """Compute ``facts_df.join(dim_df, keys, how)``, salting hot keys to handle skew in the fact table.

    If ``dim_df`` is small enough to broadcast, a regular join is used, since the facts need no shuffle.
    Otherwise, fact rows with hot keys are salted, and only the dimension rows for those keys are replicated per
    salt value. The salt is derived from the row's values and input partition ID, so exact duplicates are also
    distributed and task retries produce the same salts regardless of row order. This blocks predicate pushdown,
    so filter the facts first, or set ``repeats=False`` if they contain no duplicates.

    Hot key detection scans the fact table's key columns. The scan is skipped if ``fact_rows``, an upper bound
    on the fact row count, rules out hot keys. If the facts are expensive to compute, pass a cheaper proxy table
    as ``skewed_like``; it is counted by whichever join keys it contains. If that table is pre-aggregated,
    set ``weight`` to its count column.

    With ``by_size``, :func:`repartition_by_size` sets the number of tasks that sort the shuffled facts.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated context rows")
    keys = list(keys)
    if (
        fact_rows is not None
        and fact_rows <= rows_per_group(facts_df.sparkSession)
        or _is_broadcastable(dim_df)
    ):
        return facts_df.join(dim_df, keys, how)
    skew_source_df = facts_df if skewed_like is None else skewed_like
    skew_keys = [key for key in keys if key in skew_source_df.columns]
    hot_keys_df = find_hot_keys(skew_source_df, skew_keys, weight)
    partition_id = F.spark_partition_id() if repeats else F.lit(0)
    salt = F.coalesce(
        F.pmod(F.hash(partition_id, *facts_df.columns), SALT_BUCKETS), F.lit(0)
    )
    all_salts = F.expr(f"explode(sequence(0, coalesce({SALT_BUCKETS}, 1) - 1))")
    salted_df = (
        facts_df.join(hot_keys_df, skew_keys, "left")
        .withColumn(_SALT, salt)
        .drop(SALT_BUCKETS)
    )
    if by_size:
        # The join would reshuffle an input with fewer partitions than spark.sql.shuffle.partitions.
        shuffle_partitions = int(
            facts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salted_df = repartition_by_size(
            salted_df, [*keys, _SALT], sized_like=facts_df, min_tasks=shuffle_partitions
        )
    replicated_df = (
        dim_df.join(hot_keys_df, skew_keys, "left")
        .withColumn(_SALT, all_salts)
        .drop(SALT_BUCKETS)
    )
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        threshold >= 0
        and df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def join_summary(
    facts_df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    count: str,
    *,
    by_size: bool = False,
) -> DataFrame:
    """Join facts to their stored summary (one row per key), using its ``count`` column to detect hot keys."""
    hot_keys_df = summary_df.where(F.col(count) > rows_per_group(facts_df.sparkSession))
    return salted_join(
        facts_df,
        summary_df,
        keys,
        skewed_like=hot_keys_df,
        weight=count,
        by_size=by_size,
    )


def apply_bloom_filter(
    facts_df: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most fact rows whose ``keys`` are not in ``wanted``, to reduce the shuffle in a subsequent join.

    Each key in ``wanted`` sets one bit in a fixed-size broadcast Bloom filter, so there are no false negatives.
    Key types must match on both sides. Filtering is skipped if ``wanted`` is small enough to broadcast.
    """
    if _is_broadcastable(wanted):
        return facts_df
    bit_idx = F.pmod(F.xxhash64(*keys), 64 * _FILTER_WORDS).cast("int")
    word_idx = F.shiftright(bit_idx, 6)
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_idx % 64)
    bloom_df = F.broadcast(
        wanted.groupBy(word_idx.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    return facts_df.join(
        bloom_df,
        (word_idx == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0),
        "left_semi",
    )


def approx_semi_join(
    facts_df: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join facts to ``wanted`` on ``keys`` without shuffling the facts, allowing false positives.

    Key types must match on both sides.
    """
    if _is_broadcastable(wanted):
        return facts_df.join(wanted, list(keys), "left_semi")
    return apply_bloom_filter(facts_df, wanted, keys)


def number_duplicates(
    df: DataFrame, number: str, *, large_sets: bool = True
) -> DataFrame:
    """Add a column, named by ``number``, with a 1-based row number within each group of identical rows.

    A window function would send all duplicates of a row to one task. Instead, duplicates are counted before the
    shuffle and exploded afterwards, with large groups first repartitioned in chunks. Set ``large_sets=False``
    if there are no large groups, so that duplicates that are already colocated are not shuffled.
    """
    chunk_size = rows_per_group(df.sparkSession)
    counts_df = df.groupBy(*df.columns).agg(F.expr("count(*) AS _copies"))
    if not large_sets:
        return counts_df.select(
            *df.columns, F.expr("explode(sequence(1L, _copies))").alias(number)
        )
    small_groups_df = counts_df.where(f"_copies <= {chunk_size}").selectExpr(
        "*", "1L AS _first"
    )
    large_groups_df = (
        counts_df.where(f"_copies > {chunk_size}")
        .selectExpr("*", f"explode(sequence(1L, _copies, {chunk_size}L)) AS _first")
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_first"
        )
    )
    row_numbers = F.expr(
        f"explode(sequence(_first, least(_first + {chunk_size - 1}, _copies)))"
    )
    return small_groups_df.unionByName(large_groups_df).select(
        *df.columns, row_numbers.alias(number)
    )


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan before expensive per-row work if its input splits would leave most cores idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if df.rdd.getNumPartitions() < num_cores / 2
        else df
    )
