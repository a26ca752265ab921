"""Build, expand and parse the IRIs of graph nodes."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorweave.functions.columns import ColumnOrName, as_column

# Characters that the Turtle grammar forbids in an IRI, as the body of a regex character class.
IRI_FORBIDDEN = r'\x00-\x20<>"{}|^`\\'


def build_iri(base: str, *parts: ColumnOrName) -> Column:
    """Concatenate ``base`` and ``parts`` without escaping. Return null if any part is null."""
    return F.concat(F.lit(base), *parts)


def local_name(iri: ColumnOrName) -> Column:
    """Extract the part of an IRI after its last slash or hash."""
    return F.substring_index(F.substring_index(iri, "/", -1), "#", -1)


def strip_prefix(name: ColumnOrName, prefix: str) -> Column:
    """Remove ``prefix`` from a name, or return null if the name does not start with it."""
    name = as_column(name)
    return F.when(name.startswith(prefix), F.substr(name, F.lit(len(prefix) + 1)))


def lookup(key: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a small constant mapping. Return null if it is missing."""
    map_col = F.create_map(
        *(F.lit(text) for entry in mapping.items() for text in entry)
    )
    return F.try_element_at(map_col.cast("map<string,string>"), as_column(key))


def expand_name(name: ColumnOrName, prefixes: Mapping[str, str]) -> Column:
    """Expand a prefixed name to a full IRI. Names without a declared prefix are unchanged."""
    name = as_column(name)
    colon_pos = F.instr(name, ":")
    base = F.when(colon_pos > 0, lookup(F.substring_index(name, ":", 1), prefixes))
    return F.coalesce(F.concat(base, F.substr(name, colon_pos + 1)), name)


def lower_case(column: str) -> Column:
    """Lowercase a column like ``lower``, with a fast path for ASCII.

    Spark takes several seconds per executor to build its Unicode case tables on first use.
    Category names are almost always ASCII, which does not need those tables.
    """
    column_sql = f"`{column}`"
    return F.expr(
        f"if({_is_ascii(column_sql)}, {_ascii_lower(column_sql)}, lower({column_sql}))"
    )


def title_case(column: str) -> Column:
    """Lowercase the text, then capitalise each space-separated word."""
    column_sql = f"`{column}`"
    capitalised = f"translate(left(word, 1), '{ascii_lowercase}', '{ascii_uppercase}') || substr(word, 2)"
    words = f"transform(split({_ascii_lower(column_sql)}, ' '), word -> {capitalised})"
    return F.expr(
        f"if({_is_ascii(column_sql)}, array_join({words}, ' '), initcap(lower({column_sql})))"
    )


def camel_case(column_name: str) -> str:
    """Convert a column name to CamelCase for use in an IRI, e.g. ``wind_speed`` to ``WindSpeed``."""
    return "".join(word.capitalize() for word in column_name.split("_"))


def _is_ascii(column_sql: str) -> str:
    return f"octet_length({column_sql}) = length({column_sql})"


def _ascii_lower(column_sql: str) -> str:
    return f"translate({column_sql}, '{ascii_uppercase}', '{ascii_lowercase}')"
