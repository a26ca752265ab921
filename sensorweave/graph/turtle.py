"""Serialize graphs as Turtle, one triple per line with full IRIs, so every part file is self-contained."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorweave.functions.names import IRI_FORBIDDEN
from sensorweave.functions.numbers import is_finite, plain_decimal
from sensorweave.graph.matching import Graph
from sensorweave.graph.terms import XSD
from sensorweave.sources.folders import Folder

# Characters to escape in a quoted Turtle literal. The backslash must come first to avoid double escaping.
_ESCAPES = {"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r"}


def turtle_lines(graph: Graph) -> DataFrame:
    """Serialize each triple in the graph to a Turtle ``line``, without duplicates."""
    datatype = F.expr(f"if(o_type = 'string', '', '^^<{XSD}' || o_type || '>')")
    literal = F.concat(
        F.lit('"'),
        F.coalesce(_escape_literal("o"), _format_double("o_double")),
        F.lit('"'),
        datatype,
    )
    df = graph.triples().withColumn("literal", literal)
    # Percent-encoding is slow and can make IRIs collide ("a b" and "a%20b"), so isolate the few affected triples.
    may_collide = F.expr("concat(s, p, if(o_type = 'iri', o, ''))").rlike(
        f"[%{IRI_FORBIDDEN}]"
    )
    return _lines(df.where(~may_collide), F.col).union(
        _lines(df.where(may_collide), _percent_encode).distinct()
    )


def export_turtle(graph: Graph, output: str) -> DataFrame:
    """Overwrite ``{output}/turtle`` with the graph as UTF-8 ``.ttl`` files and return the written lines."""
    lines = turtle_lines(graph)
    folder = Folder(lines.sparkSession, f"{output}/turtle")
    folder.claim("export")
    lines.write.mode("overwrite").text(folder.path, compression="none", lineSep="\n")
    folder.change_extension(".txt", ".ttl")
    return lines.sparkSession.read.text(folder.path, lineSep="\n").toDF("line")


def _lines(triples: DataFrame, format_iri: Callable[[str], Column]) -> DataFrame:
    subject, predicate, obj_iri = (
        F.concat(F.lit("<"), format_iri(column), F.lit(">"))
        for column in ("s", "p", "o")
    )
    obj = F.when(F.expr("o_type = 'iri'"), obj_iri).otherwise(F.col("literal"))
    return triples.select(
        F.concat_ws(" ", subject, predicate, obj, F.lit(".")).alias("line")
    )


def _percent_encode(column: str) -> Column:
    """Percent-encode only the characters that are not allowed in an IRI."""
    forbidden = f"[{IRI_FORBIDDEN}]"

    def encode_first_char(segment: Column) -> Column:
        encoded_char = F.format_string("%%%02X", F.ascii(segment))
        return F.when(
            segment.rlike(forbidden), F.overlay(segment, encoded_char, 1, 1)
        ).otherwise(segment)

    return F.array_join(
        F.transform(F.split(column, f"(?={forbidden})"), encode_first_char), ""
    )


def _escape_literal(column: str) -> Column:
    def escape(text: Column, character: str) -> Column:
        return F.replace(text, F.lit(character), F.lit(_ESCAPES[character]))

    return reduce(escape, _ESCAPES, F.col(column))


def _format_double(column: str) -> Column:
    non_finite = F.replace(
        F.col(column).cast("string"), F.lit("Infinity"), F.lit("INF")
    )
    return F.when(is_finite(column), plain_decimal(column)).otherwise(non_finite)
