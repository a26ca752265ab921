"""Aggregates that can be partially computed per series and merged after the graph join."""

import re
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT = "count(*)"
SUM = "sum(value)"
MEAN = "avg(value)"
MIN = "min(value)"
MAX = "max(value)"
FIRST_TIME = "min(timestamp)"
LAST_TIME = "max(timestamp)"
LAST_VALUE = "max(struct(timestamp, value)).value"
SERIES_COUNT = "count(DISTINCT resource, id)"

VALUE_STATS = {"points": COUNT, "avg_value": MEAN, "min_value": MIN, "max_value": MAX}

# Per-series partial aggregates. {value} must be null in rows that are not points of the series.
PARTIAL_AGGREGATES = {
    "_points": "count({value})",
    "_total": "sum({value})",
    "_lowest": "min({value})",
    "_highest": "max({value})",
    "_first_time": "min(CASE WHEN {value} IS NOT NULL THEN {time} END)",
    "_last_time": "max(CASE WHEN {value} IS NOT NULL THEN {time} END)",
    "_last": "max(CASE WHEN {value} IS NOT NULL THEN struct({time} AS time, {value} AS value) END)",
}


class MergeRule(NamedTuple):
    """The partial aggregates that a final aggregate requires, and the SQL that merges them."""

    partials: tuple[str, ...]
    sql: str


MERGE_RULES = {
    COUNT: MergeRule(("_points",), "coalesce(sum(_points), 0)"),
    SUM: MergeRule(("_total",), "sum(_total)"),
    MEAN: MergeRule(("_points", "_total"), "sum(_total) / sum(_points)"),
    MIN: MergeRule(("_lowest",), "min(_lowest)"),
    MAX: MergeRule(("_highest",), "max(_highest)"),
    FIRST_TIME: MergeRule(("_first_time",), "min(_first_time)"),
    LAST_TIME: MergeRule(("_last_time",), "max(_last_time)"),
    LAST_VALUE: MergeRule(("_last",), "max(_last).value"),
    SERIES_COUNT: MergeRule((), SERIES_COUNT),
}


# Equivalent SQL expressions. Point columns are never null, so counting any of them equals count(*).
_AGGREGATE_ALIASES = {
    **{f"count({arg})": COUNT for arg in ("1", "value", "timestamp", "id", "resource")},
    "mean(value)": MEAN,
    "max_by(value, timestamp)": LAST_VALUE,
    "count(DISTINCT id, resource)": SERIES_COUNT,
}


def normalize_mergeable(aggregates: Mapping[str, str]) -> dict[str, str] | None:
    """Normalize each aggregate to its ``MERGE_RULES`` key, or return None if any has no merge rule."""

    def tokenize(sql: str) -> list[str]:
        return re.findall(r"\w+|[^\s`]", sql.lower())

    variants = [
        (tokenize(sql), key)
        for sql, key in (*zip(MERGE_RULES, MERGE_RULES), *_AGGREGATE_ALIASES.items())
    ]
    matched = {
        name: key
        for name, sql in aggregates.items()
        for tokens, key in variants
        if tokens == tokenize(sql)
    }
    return matched if len(matched) == len(aggregates) else None


def get_required_partials(aggregates: Iterable[str]) -> list[str]:
    """Return the partial aggregates that ``aggregates`` require, always including the point count."""
    required = {"_points"}.union(
        *(MERGE_RULES[aggregate].partials for aggregate in aggregates)
    )
    return [name for name in PARTIAL_AGGREGATES if name in required]


def merge_partials(aggregates: Mapping[str, str]) -> list[Column]:
    """Return columns that compute the named aggregates from partial aggregates instead of raw points."""
    return [
        F.expr(MERGE_RULES[aggregate].sql).alias(name)
        for name, aggregate in aggregates.items()
    ]
