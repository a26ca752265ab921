"""Map tables to RDF triples using templates with typed parameters."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorweave.functions.columns import is_full_match
from sensorweave.functions.names import IRI_FORBIDDEN
from sensorweave.graph.matching import Bindings, Graph, bind
from sensorweave.graph.terms import LEXICAL_FORMS, RDFS_LABEL, Const, Kind, Triple, Var
from sensorweave.operators.lookups import empty_table

Arguments = Mapping[str, Column]


@dataclass(frozen=True)
class Template:
    """Typed parameters and the triples to generate for each row of arguments.

    Every parameter is required. ``non_blank`` lists the parameters that must not be blank nodes.
    """

    parameters: Sequence[Var]
    body: Sequence[Triple]
    non_blank: Sequence[str] = ()

    def __post_init__(self):
        if len({parameter.name.lower() for parameter in self.parameters}) < len(
            self.parameters
        ):
            raise ValueError("two parameters share a name")
        if not self.parameters or not self.body:
            raise ValueError("a template needs parameters and a body")
        unknown = set().union(*(triple.variables for triple in self.body)) - set(
            self.parameters
        )
        if unknown:
            raise ValueError(
                f"the body uses {unknown}, which is not among the parameters"
            )

    def together_with(self, other: Template) -> Template:
        """Combine two templates so that patterns over their triples can be matched without a join."""
        parameters = list(dict.fromkeys([*self.parameters, *other.parameters]))
        return Template(
            parameters, [*self.body, *other.body], [*self.non_blank, *other.non_blank]
        )

    def with_inverse(self, predicate: str, inverse: str) -> Template:
        """Return a copy with a reversed ``inverse`` edge added for each ``predicate`` edge."""
        forward = [triple for triple in self.body if triple.predicate == predicate]
        if not forward:
            raise ValueError(f"the body has no triple of {predicate}")
        backward = [
            Triple(triple.object, inverse, triple.subject) for triple in forward
        ]
        return replace(self, body=[*self.body, *backward])

    def expand(
        self,
        table: DataFrame,
        arguments: Arguments | None = None,
        *,
        keys: Sequence[str] = (),
        carrying: Sequence[Template] = (),
    ) -> MappedGraph:
        """Apply the template to each row of ``table`` and return the resulting graph.

        Each parameter reads the column of the same name, unless ``arguments`` provides an expression.
        A row produces no triples if any argument is null, cannot be cast to its parameter's type or
        is a disallowed blank node; :meth:`check` reports these rows.

        ``keys`` lists parameters that are each a unique key on their own. This avoids deduplication
        shuffles and self-joins between patterns that match the same row.
        ``carrying`` also avoids joins. It lists templates that are expanded elsewhere, at most once per
        subject, and whose arguments are denormalized into each row for the nodes that the row references.
        """
        unknown = set(keys) - {parameter.name for parameter in self.parameters}
        if unknown:
            raise ValueError(f"the keys {sorted(unknown)} are not among the parameters")
        parameters = reduce(Template.together_with, carrying, self).parameters
        columns = _argument_columns(parameters, table, arguments or {})

        def select_valid_rows(*constants: Column) -> DataFrame:
            arguments_df = table.select(*columns, *constants)
            types = dict(arguments_df.dtypes)
            to_cast = [
                param
                for param in parameters
                if types[param.name] != param.kind.spark_type
            ]
            casts = {
                param.name: F.expr(_cast_argument_sql(param, types[param.name]))
                for param in to_cast
            }
            return (arguments_df.withColumns(casts) if casts else arguments_df).where(
                self._usable()
            )

        carried = {
            triple: template._usable()
            for template in carrying
            for triple in template.body
        }
        return MappedGraph(
            [_TemplateInstances(self.body, select_valid_rows, frozenset(keys), carried)]
        )

    def check(
        self,
        table: DataFrame,
        arguments: Arguments | None = None,
        *,
        identify_by: Sequence[str],
    ) -> DataFrame:
        """Return the ``identify_by`` columns, ``parameter`` and ``problem`` for each invalid argument.

        Rows flagged ``missing``, ``bad_type`` or ``blank_node`` produce no triples. Rows flagged ``bad_iri``
        or ``bad_year`` are mapped unchanged, but stricter graph tools may reject them.
        """
        columns = _argument_columns(self.parameters, table, arguments or {})
        arguments_df = table.select(*columns, F.struct(*identify_by).alias("_row"))
        types = dict(arguments_df.dtypes)
        problems = [
            self._problem(param, types[param.name]).alias(param.name)
            for param in self.parameters
        ]
        return (
            arguments_df.select("_row", *problems)
            .unpivot("_row", None, "parameter", "problem")
            .where("problem IS NOT NULL")
            .select("_row.*", "parameter", "problem")
        )

    def _usable(self) -> str:
        """Build the SQL condition that a row of typed arguments must satisfy to produce triples."""
        not_null = [f"`{param.name}` IS NOT NULL" for param in self.parameters]
        return " AND ".join(
            [*not_null, *(f"NOT startswith(`{name}`, '_:')" for name in self.non_blank)]
        )

    def _problem(self, parameter: Var, source_type: str) -> Column:
        value = F.col(parameter.name)
        typed = F.expr(_cast_argument_sql(parameter, source_type))
        problem = F.when(value.isNull(), "missing").when(typed.isNull(), "bad_type")
        if parameter.name in self.non_blank:
            problem = problem.when(typed.startswith("_:"), "blank_node")
        if parameter.kind is Kind.IRI:
            problem = problem.when(typed.rlike(f"[{IRI_FORBIDDEN}]"), "bad_iri")
        if parameter.kind is Kind.YEAR:
            problem = problem.when(
                ~is_full_match(typed, LEXICAL_FORMS[Kind.YEAR]), "bad_year"
            )
        return problem


def _argument_columns(
    parameters: Sequence[Var], table: DataFrame, arguments: Arguments
) -> list[Column | str]:
    names = [parameter.name for parameter in parameters]
    missing = [
        name for name in names if name not in arguments and name not in table.columns
    ]
    if missing:
        raise ValueError(f"the table has no column for the parameters {missing}")
    return [
        arguments[name].alias(name) if name in arguments else name for name in names
    ]


def _cast_argument_sql(parameter: Var, source_type: str) -> str:
    """Build SQL to cast an argument to its parameter's type. Casting via string avoids truncating 1.5 to 1."""
    if source_type == parameter.kind.spark_type:
        return f"`{parameter.name}`"
    return (
        f"try_cast(CAST(`{parameter.name}` AS string) AS {parameter.kind.spark_type})"
    )


def map_triples(table: DataFrame, predicate: str, kind: Kind) -> MappedGraph:
    """Map each row's ``subject`` and ``object`` columns to a triple with the given ``predicate``."""
    subject, obj = Var("subject"), Var("object", kind)
    return Template([subject, obj], [Triple(subject, predicate, obj)]).expand(table)


def label_template(category: str) -> Template:
    """Build a template that labels the ``category`` node with the string ``{category}_label``."""
    node = Var(category)
    label = Var(f"{category}_label", Kind.STRING)
    return Template([node, label], [Triple(node, RDFS_LABEL, label)])


def category_labels(table: DataFrame, column: str, node: Column) -> MappedGraph:
    """Label the ``node`` derived from each distinct value of ``column`` with that value."""
    return label_template(column).expand(
        table, {column: node, f"{column}_label": F.col(column)}
    )


class _TemplateInstances:
    """A template body and its argument rows. ``carried`` maps each denormalized triple to its SQL filter."""

    def __init__(
        self,
        body: Sequence[Triple],
        arguments: Callable[..., DataFrame],
        keys: frozenset[str],
        carried: Mapping[Triple, str],
    ):
        self.body = list(dict.fromkeys(body))
        self.keys = keys
        self.carried = carried
        self._arguments = arguments
        terms = dict.fromkeys(
            term for triple in (*self.body, *carried) for term in triple.ends
        )
        self._columns = {
            term: term.name if isinstance(term, Var) else f"_constant_{i}"
            for i, term in enumerate(terms)
        }

    @cached_property
    def rows(self) -> DataFrame:
        """The argument rows, with one column per term. The plan is built lazily, when a query needs it."""
        constants = [
            (term, name)
            for term, name in self._columns.items()
            if isinstance(term, Const)
        ]
        return self._arguments(*(term.column().alias(name) for term, name in constants))

    def columns(self, triple: Triple) -> list[str]:
        """Return the subject and object column names for a body triple."""
        return [self._columns[term] for term in triple.ends]

    def never_repeats(self, triple: Triple) -> bool:
        return not self.keys.isdisjoint(self.columns(triple))

    def long_form(self, body: Sequence[Triple]) -> DataFrame:
        """Explode each row into the given body triples in a single scan."""
        predicates = {
            f"_predicate_{i}": F.lit(triple.predicate) for i, triple in enumerate(body)
        }
        structs = ", ".join(self._long_struct(*pair) for pair in zip(body, predicates))
        return self.rows.withColumns(predicates).selectExpr(f"inline(array({structs}))")

    def _long_struct(self, triple: Triple, predicate: str) -> str:
        subject, obj = (f"`{column}`" for column in self.columns(triple))
        kind = triple.object.kind
        if kind is Kind.DATE_TIME:
            obj = f"replace(string({obj}), ' ', 'T')"
        text, number = ("NULL", obj) if kind is Kind.DOUBLE else (obj, "NULL")
        return (
            f"struct({subject} AS s, {predicate} AS p, string({text}) AS o, "
            f"double({number}) AS o_double, '{kind.value}' AS o_type)"
        )


class _TripleSource(NamedTuple):
    """A body triple and the template instances that produce it."""

    part: _TemplateInstances
    triple: Triple


class _SameRowPatterns:
    """A group of patterns that can be matched against a single argument row, without a join."""

    def __init__(self, pattern: Triple, source: _TripleSource):
        self._part, self._conditions = source.part, {}
        self._terms = list(zip(pattern.ends, source.part.columns(source.triple)))

    def take(self, pattern: Triple, sources: Sequence[_TripleSource]) -> bool:
        """Add a pattern if it has a single source and the row holds that source's triples for a shared node."""
        if len(sources) != 1:
            return False
        (source,) = sources
        is_same_part = source.part is self._part
        if not is_same_part and source.triple not in self._part.carried:
            return False
        terms = list(zip(pattern.ends, self._part.columns(source.triple)))
        join_keys = (
            [(term, col) for term, col in terms if col in self._part.keys]
            if is_same_part
            else terms[:1]
        )
        if not any(join_key in self._terms for join_key in join_keys):
            return False
        self._terms += terms
        if not is_same_part:
            self._conditions[self._part.carried[source.triple]] = None
        return True

    def bindings(self) -> Bindings:
        condition = [F.expr(" AND ".join(self._conditions))] if self._conditions else []
        non_key_vars = (
            term.name
            for term, col in self._terms
            if isinstance(term, Var) and col not in self._part.keys
        )
        return Bindings(
            bind(self._part.rows, self._terms, *condition), frozenset(non_key_vars)
        )


class MappedGraph(Graph):
    """A graph view over its source tables. No data is copied."""

    def __init__(
        self, parts: Sequence[_TemplateInstances], disjoint_params: Collection[Var] = ()
    ):
        self._parts = list(dict.fromkeys(parts))
        self._apart = frozenset(disjoint_params)

    def with_nodes_apart(self, *parameters: str) -> MappedGraph:
        """Return a copy of this graph that assumes the named parameters have disjoint sets of nodes.

        A pattern then scans only the templates that can match its nodes, rather than, for example, every label.
        """
        return MappedGraph(self._parts, [Var(name) for name in parameters])

    def merge(self, *others: MappedGraph) -> MappedGraph:
        """Return the union of this graph and ``others``, with shared triples deduplicated."""
        return MappedGraph([part for graph in (self, *others) for part in graph._parts])

    def triples(self) -> DataFrame:
        # Limit the deduplication shuffle to triples that may have duplicates.
        unique_dfs, dfs_to_dedupe = [], []
        for part in self._parts:
            unique_triples = [
                triple for triple in part.body if self._is_only_source(part, triple)
            ]
            other_triples = [
                triple for triple in part.body if triple not in unique_triples
            ]
            if unique_triples:
                unique_dfs.append(part.long_form(unique_triples))
            if other_triples:
                dfs_to_dedupe.append(part.long_form(other_triples))
        if dfs_to_dedupe:
            unique_dfs.append(reduce(DataFrame.union, dfs_to_dedupe).distinct())
        return reduce(DataFrame.union, unique_dfs)

    def edges(self, predicate: str, kind: Kind = Kind.IRI) -> DataFrame:
        return self._edges(
            self._sources(Triple(Var("s"), predicate, Var("o", kind))), kind
        )

    def _edges(self, sources: Sequence[_TripleSource], kind: Kind) -> DataFrame:
        if not sources:
            return empty_table(
                self._parts[0].rows.sparkSession, f"s string, o {kind.spark_type}"
            )
        projections = [(part.rows, *part.columns(triple)) for part, triple in sources]
        edges = reduce(
            DataFrame.union,
            [df.selectExpr(f"`{s}` AS s", f"`{o}` AS o") for df, s, o in projections],
        )
        return edges if _is_duplicate_free(sources) else edges.distinct()

    def _bindings(self, patterns: Sequence[Triple]) -> list[Bindings]:
        """Build pattern bindings, reading a node's properties from a single row where possible to avoid joins."""
        sources = self._fitting_sources(patterns)
        bindings = {}
        pending = sorted(
            sources,
            key=lambda pattern: -sum(len(part.carried) for part, _ in sources[pattern]),
        )
        while pending:
            pattern = pending.pop(0)
            if not _is_duplicate_free(sources[pattern]):
                bindings[pattern] = Bindings.of_edges(
                    self._edges(sources[pattern], pattern.object.kind), pattern
                )
                continue
            group = _SameRowPatterns(pattern, *sources[pattern])
            while added := [
                other for other in pending if group.take(other, sources[other])
            ]:
                pending = [other for other in pending if other not in added]
            bindings[pattern] = group.bindings()
        return [bindings[pattern] for pattern in sources if pattern in bindings]

    def _fitting_sources(
        self, patterns: Sequence[Triple]
    ) -> dict[Triple, list[_TripleSource]]:
        """Return each pattern's sources, pruning those whose nodes are disjoint from another pattern's bindings."""
        sources, excluded = {
            pattern: self._sources(pattern) for pattern in patterns
        }, set()
        for pattern, candidates in sources.items():
            for position, term in enumerate(pattern.ends):
                source_terms = {triple.ends[position] for _, triple in candidates}
                if source_terms <= self._apart:
                    excluded |= {
                        (term, parameter) for parameter in self._apart - source_terms
                    }
        return {
            pattern: [
                source
                for source in candidates
                if excluded.isdisjoint(zip(pattern.ends, source.triple.ends))
            ]
            for pattern, candidates in sources.items()
        }

    def _sources(self, pattern: Triple) -> list[_TripleSource]:
        """Return the body triples that can produce a match for ``pattern``."""
        return [
            _TripleSource(part, t)
            for part in self._parts
            for t in part.body
            if _may_overlap(t, pattern)
        ]

    def _is_only_source(self, part: _TemplateInstances, triple: Triple) -> bool:
        return part.never_repeats(triple) and len(self._sources(triple)) == 1


def _is_duplicate_free(sources: Sequence[_TripleSource]) -> bool:
    return len(sources) == 1 and sources[0].part.never_repeats(sources[0].triple)


def _may_overlap(left: Triple, right: Triple) -> bool:
    if left.predicate != right.predicate or left.object.kind is not right.object.kind:
        return False
    constant_pairs = [
        pair
        for pair in zip(left.ends, right.ends)
        if all(isinstance(term, Const) for term in pair)
    ]
    # Literals with different lexical forms may have the same value, so only differing IRIs rule out an overlap.
    return all(a == b or a.kind is not Kind.IRI for a, b in constant_pairs)
