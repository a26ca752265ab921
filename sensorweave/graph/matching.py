"""Graph pattern matching with one DataFrame per pattern, joined on shared variables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorweave.graph.terms import TRIPLE_COLUMNS, Const, Kind, Term, Triple, Var
from sensorweave.operators.skew import salted_join


class Bindings(NamedTuple):
    """Pattern matches (``rows``) and the names of the variables that may be skewed (``crowded``)."""

    rows: DataFrame
    crowded: frozenset[str]

    @classmethod
    def of_edges(cls, edges: DataFrame, pattern: Triple) -> Bindings:
        """Build the bindings for one pattern. The object may be skewed, since many subjects can share it."""
        skewed_vars = [pattern.object.name] if isinstance(pattern.object, Var) else []
        return cls(bind(edges, zip(pattern.ends, ("s", "o"))), frozenset(skewed_vars))


class Graph(ABC):
    """A set of triples, backed by lazy DataFrames."""

    @abstractmethod
    def triples(self) -> DataFrame:
        """Return the distinct triples in long format (``TRIPLE_SCHEMA``)."""

    @abstractmethod
    def edges(self, predicate: str, kind: Kind = Kind.IRI) -> DataFrame:
        """Return the subject ``s`` and natively typed object ``o`` of triples with the given predicate and kind."""

    def match(self, *patterns: Triple) -> DataFrame:
        """Return one row per solution that satisfies all patterns, with one column per variable.

        A missing property yields no rows for that node, and a multi-valued property yields several.
        Patterns are joined in the given order, deferring any that do not yet share a variable. Joins on
        nodes with high in-degree, such as classes or units, are salted to spread them across tasks.
        """
        _check_variables(patterns)
        first, *pending = self._bindings(patterns)
        matches, joined = first.rows, [first]
        while pending:
            bound_vars = set(matches.columns)
            joinable = [
                i
                for i, bindings in enumerate(pending)
                if bound_vars.intersection(bindings.rows.columns)
            ]
            if not joinable:
                raise ValueError(
                    f"no pattern joins {pending[0].rows.columns} to {matches.columns}"
                )
            bindings = pending.pop(joinable[0])
            matches = _join(matches, joined, bindings)
            joined.append(bindings)
        return matches

    def _bindings(self, patterns: Sequence[Triple]) -> list[Bindings]:
        return [
            Bindings.of_edges(
                self.edges(pattern.predicate, pattern.object.kind), pattern
            )
            for pattern in patterns
        ]


class StoredGraph(Graph):
    """A graph backed by an already deduplicated table in long format (``TRIPLE_SCHEMA``)."""

    def __init__(self, table: DataFrame):
        self._table = table.select(*TRIPLE_COLUMNS)

    def triples(self) -> DataFrame:
        return self._table

    def edges(self, predicate: str, kind: Kind = Kind.IRI) -> DataFrame:
        value = (
            "o_double" if kind is Kind.DOUBLE else f"try_cast(o AS {kind.spark_type})"
        )
        return _filter_by_predicate(self._table, predicate, kind).selectExpr(
            "s", f"{value} AS o"
        )


class DeliveredGraph(Graph):
    """Raw triples from upstream systems, with string columns ``s``, ``p``, ``o`` and ``o_type``.

    The input may contain duplicates, and rows containing a null are dropped. A literal that cannot
    be cast to its declared type matches no pattern.
    """

    def __init__(self, table: DataFrame):
        self.rows = table.select("s", "p", "o", "o_type").where(
            "s IS NOT NULL AND p IS NOT NULL AND o IS NOT NULL AND o_type IS NOT NULL"
        )

    def statements(self) -> DataFrame:
        """Return the distinct triples with their four raw columns unchanged."""
        return self.rows.distinct()

    def triples(self) -> DataFrame:
        double_sql = "if(o_type = 'double', try_cast(o AS double), NULL)"
        return self.rows.selectExpr(
            "s",
            "p",
            f"if({double_sql} IS NULL, o, NULL) AS o",
            f"{double_sql} AS o_double",
            "o_type",
        ).distinct()

    def edges(self, predicate: str, kind: Kind = Kind.IRI) -> DataFrame:
        raw_edges = (
            _filter_by_predicate(self.rows, predicate, kind)
            .selectExpr("s", "o")
            .distinct()
        )
        if kind.spark_type == "string":
            return raw_edges
        return raw_edges.selectExpr(
            "s", f"try_cast(o AS {kind.spark_type}) AS o"
        ).where("o IS NOT NULL")


def bind(
    table: DataFrame, terms: Iterable[tuple[Term, str]], *extra_conditions: Column
) -> DataFrame:
    """Filter on constant terms and ``extra_conditions``, then select columns under their variable names.

    If a variable is bound to two columns, their values must be equal.
    """
    columns, conditions = {}, list(extra_conditions)
    for term, column in dict.fromkeys(terms):
        if isinstance(term, Const):
            conditions.append(F.col(column) == term.column())
        elif columns.setdefault(term.name, column) != column:
            conditions.append(F.col(column) == F.col(columns[term.name]))
    filtered = table.where(reduce(and_, conditions)) if conditions else table
    return filtered.selectExpr(
        *(f"`{column}` AS `{name}`" for name, column in columns.items())
    )


def _join(
    matches: DataFrame, joined: Sequence[Bindings], bindings: Bindings
) -> DataFrame:
    """Join ``bindings`` to the matches built from ``joined``, salting the side that may be skewed."""
    join_keys = [name for name in bindings.rows.columns if name in matches.columns]
    how = "left_semi" if join_keys == bindings.rows.columns else "inner"
    for previous in joined:
        if previous.crowded.issuperset(join_keys):
            return salted_join(
                matches,
                bindings.rows,
                join_keys,
                how,
                skewed_like=previous.rows,
                repeats=False,
            )
    if how == "inner" and bindings.crowded.issuperset(join_keys):
        columns = dict.fromkeys([*join_keys, *matches.columns, *bindings.rows.columns])
        return salted_join(bindings.rows, matches, join_keys, repeats=False).select(
            *columns
        )
    return matches.join(bindings.rows, join_keys, how)


def _filter_by_predicate(table: DataFrame, predicate: str, kind: Kind) -> DataFrame:
    return table.where(F.col("p") == predicate).where(f"o_type = '{kind.value}'")


def _check_variables(patterns: Sequence[Triple]) -> None:
    if not patterns or not all(pattern.variables for pattern in patterns):
        raise ValueError("a match needs patterns, and each of them a variable")
    seen = {}
    for variable in set().union(*(pattern.variables for pattern in patterns)):
        # Spark resolves column names case-insensitively.
        existing = seen.setdefault(variable.name.lower(), variable)
        if existing != variable:
            raise ValueError(f"{variable} and {existing} would share a column")
