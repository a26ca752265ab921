"""Knowledge graphs as DataFrames: map tables through templates, match patterns, export Turtle."""

from sensorweave.graph.matching import DeliveredGraph, Graph, StoredGraph
from sensorweave.graph.templates import (
    MappedGraph,
    Template,
    category_labels,
    label_template,
    map_triples,
)
from sensorweave.graph.terms import RDF_TYPE, RDFS_LABEL, Const, Kind, Triple, Var

__all__ = [
    "RDF_TYPE",
    "RDFS_LABEL",
    "Const",
    "DeliveredGraph",
    "Graph",
    "Kind",
    "MappedGraph",
    "StoredGraph",
    "Template",
    "Triple",
    "Var",
    "category_labels",
    "label_template",
    "map_triples",
]
