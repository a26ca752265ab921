"""Remove boilerplate lines shared by many sites, such as banners and footers, using only built-in Spark functions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorweave.llm.joins import (
    left_join_with_bloom_filter,
    digest,
    document_key,
    unpack_row_struct,
)
from sensorweave.operators.skew import join_summary
from sensorweave.workspace import materialize

# Estimates within this many standard errors of the threshold fall back to an exact count.
MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    *,
    site_col: str = "source",
    min_sites: int = 10,
    sketch_bits: int = 12,
    spare_copies: bool = False
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites, as identified by ``site_col``.

    Lines are split on ``\\n`` and trimmed before comparison. Every occurrence of a boilerplate line is removed;
    repetition within a single site does not count toward the threshold. Replaces ``text`` and adds ``n_lines``
    (non-blank lines before removal) and ``n_removed_lines``.

    ``spare_copies`` protects widely duplicated documents: a line must also occur in ``min_sites`` distinct texts,
    and a document that would still lose every line (e.g. because it has many near-duplicates) is left unchanged.

    Blank lines are preserved, and null and empty texts are unchanged. Null sites are not counted, but their
    documents are still cleaned. Returns one row per input row, including duplicates and rows with null ids; empty
    input yields empty output. Other columns pass through unless an added column has the same name.
    """
    lines = materialize(line_occurrences(docs, site_col), "lines")
    site_counts = count_sites_per_line(
        lines, min_sites, sketch_bits, copies_once=spare_copies
    )
    boilerplate_lines = materialize(site_counts.drop("n_sites", "exact"), "boilerplate")
    removals = (
        join_summary(lines.drop("site"), boilerplate_lines, ["line"], "occurrences")
        .groupBy("key")
        .agg(F.collect_set("position").alias("removed"))
    )
    df = left_join_with_bloom_filter(
        docs.select(document_key(), F.struct("*").alias("row")),
        materialize(removals, "line-removals"),
    )
    df = df.withColumn("lines", F.split("row.text", "\n"))
    n_lines = _array_size_or_zero(
        F.filter("lines", lambda line: _trim_whitespace(line) != "")
    )
    if spare_copies:
        df = df.withColumn(
            "removed", F.when(F.array_size("removed") < n_lines, F.col("removed"))
        )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda position: F.get("lines", position)), "\n"
    )
    return unpack_row_struct(
        df,
        text=F.when(F.isnull("removed"), F.col("row.text")).otherwise(cleaned_text),
        n_lines=n_lines,
        n_removed_lines=_array_size_or_zero(F.col("removed")),
    )


def line_occurrences(docs: DataFrame, site_col: str) -> DataFrame:
    """Return one row per non-blank line, with its document ``key``, ``site``, ``position`` and hash (``line``)."""
    texts = docs.select(document_key(), F.col(site_col).alias("site"), "text")
    lines = texts.select(
        "key", "site", F.posexplode(F.split("text", "\n")).alias("position", "content")
    )
    content = _trim_whitespace(F.col("content"))
    return lines.where(content != "").select(
        "key", "site", "position", digest(content).alias("line")
    )


def count_sites_per_line(
    lines: DataFrame,
    min_sites: int,
    sketch_bits: int = 12,
    *,
    copies_once: bool = False
) -> DataFrame:
    """Return lines found on at least ``min_sites`` sites, with ``occurrences``, ``n_sites`` and an ``exact`` flag.

    Each task builds a HyperLogLog sketch of the sites for each line, and the aggregation merges them, so a line
    on a million sites shuffles only one sketch per task. Lines whose estimate is within the error margin
    of the threshold are then counted exactly.

    With ``copies_once``, a line's site count is capped at the number of distinct texts that contain it.
    """
    margin = 1 + min_sites * MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    count_cols = ["site"]
    if copies_once:
        lines, count_cols = lines.withColumn("text_hash", F.col("key.content")), [
            "site",
            "text_hash",
        ]
    # Hash the values first because sketches ignore empty strings.
    sketches = [
        F.hll_sketch_agg(F.when(F.isnotnull(name), F.xxhash64(name)), sketch_bits)
        for name in count_cols
    ]
    approx_counts = lines.groupBy("line").agg(
        F.count("*").alias("occurrences"),
        _least(*map(F.hll_sketch_estimate, sketches)).alias("n_sites"),
    )
    candidates = materialize(
        approx_counts.where(F.col("n_sites") >= min_sites - margin), "line-spread"
    )
    above_margin = F.col("n_sites") > min_sites + margin
    exact_counts = (
        join_summary(
            lines.select("line", *count_cols),
            candidates.where(~above_margin),
            ["line"],
            "occurrences",
        )
        .groupBy("line", "occurrences")
        .agg(_least(*map(F.count_distinct, count_cols)).alias("n_sites"))
        .where(F.col("n_sites") >= min_sites)
    )
    return (
        candidates.where(above_margin)
        .withColumn("exact", F.lit(False))
        .union(exact_counts.withColumn("exact", F.lit(True)))
    )


def _least(first: Column, *others: Column) -> Column:
    return F.least(first, *others) if others else first


def _trim_whitespace(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\v\f\r"))


def _array_size_or_zero(items: Column) -> Column:
    return F.coalesce(F.array_size(items), F.lit(0)).cast("long")
