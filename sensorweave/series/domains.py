"""JSON domain definitions: table-to-graph mappings and the time series stored in those tables."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.functions.names import expand_name, build_iri
from sensorweave.graph import Kind, MappedGraph, Template
from sensorweave.graph.declarations import expanded, template_from_json
from sensorweave.series.federation import Federation
from sensorweave.series.links import Links
from sensorweave.series.questions import Question
from sensorweave.series.views import Catalog, WideTable
from sensorweave.sources.tables import table_path


@dataclass(frozen=True)
class TableMapping:
    """A template to expand over a table (see ``Template.expand``). ``arguments`` are Spark SQL expressions."""

    template: str
    table: str
    arguments: Mapping[str, str] = field(default_factory=dict)
    keys: Sequence[str] = ()


@dataclass(frozen=True)
class SeriesMapping:
    """Links each row's ``owner`` to the series with that row's ``id`` in each of the ``resources``.

    ``owner`` and ``id`` are Spark SQL expressions. ``unique`` declares that no two rows share an id,
    which allows joins to be eliminated.
    """

    table: str
    owner: str
    id: str
    resources: Sequence[str]
    unique: bool = False


@dataclass(frozen=True)
class Resource:
    """Series derived from a table. ``id``, ``timestamp`` and ``value`` are Spark SQL expressions."""

    table: str
    id: str
    timestamp: str
    value: str


@dataclass(frozen=True)
class Domain:
    """A domain definition: named ``templates`` and ``resources``, graph ``mappings`` and ``series`` links.

    ``links`` is the namespace of the link predicates. Any IRI, including one computed by an argument,
    may use one of the ``prefixes``.
    """

    templates: Mapping[str, Template]
    mappings: Sequence[TableMapping]
    resources: Mapping[str, Resource]
    series: Sequence[SeriesMapping]
    prefixes: Mapping[str, str] = field(default_factory=dict)
    links: str = ""

    def __post_init__(self):
        undeclared = {
            mapping.template for mapping in self.mappings
        } - self.templates.keys()
        undeclared |= {
            name for mapping in self.series for name in mapping.resources
        } - self.resources.keys()
        if undeclared:
            raise ValueError(f"{sorted(undeclared)} are used but not declared")
        if not self.series:
            raise ValueError("a domain needs at least one link to its series")

    @classmethod
    def from_json(cls, config: Mapping[str, Any]) -> Domain:
        """Build a domain from parsed JSON whose keys match the field names."""
        fields = dict(config)
        prefixes = config.get("prefixes", {})
        fields["templates"] = {
            name: template_from_json(spec, prefixes)
            for name, spec in fields["templates"].items()
        }
        fields["mappings"] = [TableMapping(**spec) for spec in fields["mappings"]]
        fields["resources"] = {
            name: Resource(**spec) for name, spec in fields["resources"].items()
        }
        fields["series"] = [SeriesMapping(**spec) for spec in fields["series"]]
        return cls(**fields)

    @property
    def table_names(self) -> set[str]:
        """The names of the domain's source tables."""
        return {
            spec.table
            for spec in (*self.mappings, *self.series, *self.resources.values())
        }

    def federation(self, tables: Mapping[str, DataFrame]) -> Federation:
        """Build a federation whose graph and series are both views over ``tables``."""
        links = Links(expanded(self.links, self.prefixes))
        graphs = [
            self._mapped(mapping, tables[mapping.table]) for mapping in self.mappings
        ]
        graphs += [
            self._linked(mapping, tables[mapping.table], links)
            for mapping in self.series
        ]
        return Federation(
            reduce(MappedGraph.merge, graphs), self._catalog(tables), links
        )

    def _iri(self, sql: str) -> Column:
        return expand_name(F.expr(sql).cast("string"), self.prefixes)

    def _mapped(self, mapping: TableMapping, table: DataFrame) -> MappedGraph:
        template = self.templates[mapping.template]
        arguments = {}
        for parameter in template.parameters:
            sql = mapping.arguments.get(parameter.name, f"`{parameter.name}`")
            arguments[parameter.name] = (
                self._iri(sql) if parameter.kind is Kind.IRI else F.expr(sql)
            )
        return template.expand(table, arguments, keys=mapping.keys)

    def _linked(
        self, mapping: SeriesMapping, table: DataFrame, links: Links
    ) -> MappedGraph:
        links_df = table.select(
            self._iri(mapping.owner).alias("sensor"),
            F.expr(mapping.id).cast("string").alias("id"),
            F.explode(F.lit(sorted(set(mapping.resources)))).alias("resource"),
        )
        node = build_iri(links.predicate("series/"), "resource", F.lit("/"), "id")
        return links.template().expand(
            links_df, {"node": node}, keys=["node"] if mapping.unique else []
        )

    def _catalog(self, tables: Mapping[str, DataFrame]) -> Catalog:
        """Build the series catalog. Resources that differ only in their value expression share a table scan."""
        values_by_source = defaultdict(dict)
        for name, resource in self.resources.items():
            values_by_source[resource.table, resource.id, resource.timestamp][name] = (
                F.expr(resource.value)
            )
        views = (
            WideTable(
                tables[table],
                key=F.expr(key),
                time=F.expr(time).cast("timestamp_ntz"),
                resources=value_cols,
            )
            for (table, key, time), value_cols in values_by_source.items()
        )
        return Catalog(*views)


def read_json(path: str | Path) -> dict[str, Any]:
    """Load a definition from a UTF-8 JSON file."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def run_query_from_files(
    spark: SparkSession, domain_file: str | Path, query_file: str | Path, data_dir: str
) -> DataFrame:
    """Run a JSON-defined query over a domain's tables in ``data_dir``. The query may use the domain's prefixes."""
    domain = Domain.from_json(read_json(domain_file))
    tables = {
        name: spark.read.parquet(table_path(data_dir, name))
        for name in domain.table_names
    }
    return domain.federation(tables).answer(
        Question.from_json(read_json(query_file), domain.prefixes)
    )
