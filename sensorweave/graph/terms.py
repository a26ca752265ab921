"""Variables, constants and triples used to build templates and graph patterns."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorweave.functions.times import time_literal

RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
RDFS_LABEL = "http://www.w3.org/2000/01/rdf-schema#label"
XSD = "http://www.w3.org/2001/XMLSchema#"

# Long-format graph schema. Double objects are stored in o_double; all others are stored as strings in o.
TRIPLE_SCHEMA = "s string, p string, o string, o_double double, o_type string"
TRIPLE_COLUMNS = ["s", "p", "o", "o_double", "o_type"]


class Kind(Enum):
    """The type of an RDF object: an IRI or an XML Schema literal. The enum value is stored in ``o_type``."""

    IRI = "iri"
    STRING = "string"
    DOUBLE = "double"
    LONG = "long"
    YEAR = "gYear"
    DATE_TIME = "dateTime"

    @property
    def spark_type(self) -> str:
        """The Spark SQL type for values of this kind."""
        return _NATIVE_TYPES.get(self, "string")


_NATIVE_TYPES = {
    Kind.DOUBLE: "double",
    Kind.LONG: "bigint",
    Kind.DATE_TIME: "timestamp_ntz",
}

# Regexes for the valid XML Schema lexical forms of these kinds.
LEXICAL_FORMS = {
    Kind.LONG: r"[+-]?[0-9]+",
    Kind.YEAR: r"-?[0-9]{4,}",
    Kind.DOUBLE: r"INF|-INF|NaN|[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
}


@dataclass(frozen=True)
class Var:
    """A template parameter or pattern variable that binds only to values of its kind."""

    name: str
    kind: Kind = Kind.IRI

    def __post_init__(self):
        if not (
            self.name.isascii() and self.name.isidentifier()
        ) or self.name.startswith("_"):
            raise ValueError(
                f"{self.name!r} must be a letter followed by letters, digits or _"
            )


@dataclass(frozen=True)
class Const:
    """A constant IRI or literal."""

    value: str | int | float | datetime
    kind: Kind = Kind.IRI

    def column(self) -> Column:
        """Return the constant as a literal column of the corresponding Spark type."""
        if isinstance(self.value, datetime):
            return time_literal(self.value)
        is_string = isinstance(self.value, str) and self.kind.spark_type == "string"
        return (
            F.lit(self.value)
            if is_string
            else F.lit(self.value).cast(self.kind.spark_type)
        )


Term = Var | Const


@dataclass(frozen=True, init=False)
class Triple:
    """An RDF statement in a template body or pattern. Plain strings are treated as constant IRIs."""

    subject: Term
    predicate: str
    object: Term

    def __init__(self, subject: Term | str, predicate: str, value: Term | str):
        subject, value = (
            Const(term) if isinstance(term, str) else term for term in (subject, value)
        )
        if subject.kind is not Kind.IRI:
            raise ValueError(f"a literal cannot be a subject: {subject}")
        object.__setattr__(self, "subject", subject)
        object.__setattr__(self, "predicate", predicate)
        object.__setattr__(self, "object", value)

    @property
    def ends(self) -> tuple[Term, Term]:
        """The ``(subject, object)`` pair."""
        return self.subject, self.object

    @property
    def variables(self) -> set[Var]:
        """The variables in subject or object position."""
        return {term for term in self.ends if isinstance(term, Var)}
