"""Tests for graph templates, pattern matching, diffs, inference and Turtle serialization."""

import math
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorweave import queries
from sensorweave.equivalent_sql import get_query_sql
from sensorweave.graph import (
    Const,
    DeliveredGraph,
    Kind,
    StoredGraph,
    Template,
    Triple,
    Var,
    map_triples,
)
from sensorweave.graph.editing import difference, merge_aliases
from sensorweave.graph.turtle import export_turtle, turtle_lines
from sensorweave.operators.changes import apply_difference
from tests import odd_rows
from tests.building import march, table, write_tables
from tests.comparing import assert_same_rows, to_tuples, run_sql, sorted_rows

A, B, C = Var("a"), Var("b"), Var("c")
SIZE = Var("size", Kind.LONG)
PART = Template(
    [A, B, SIZE],
    [Triple(A, "type", "Part"), Triple(A, "in", B), Triple(A, "size", SIZE)],
    ["a"],
)
PART_ROWS = [("x", "y", 7), ("y", "y", 94), ("z", "y", 1413), ("w", "x", 7)]
EXTRA_EDGES = [("x", "z"), ("x", "y"), ("x", "y")]
XSD = "http://www.w3.org/2001/XMLSchema#"


def _parts(spark, rows=PART_ROWS, size_type="bigint"):
    return table(spark, f"a string, b string, size {size_type}", rows)


def _pairs(spark, rows, object_type="string"):
    return table(spark, f"subject string, object {object_type}", rows)


def test_template_emits_all_or_no_triples_per_row(spark):
    rows = [
        ("x", "y", "7"),
        ("x", "y", "7"),
        ("no", None, "1"),
        ("no", "y", "1.5"),
        ("_:no", "y", "1"),
    ]
    graph = PART.with_inverse("in", "holds").expand(_parts(spark, rows, "string"))
    assert sorted_rows(graph.triples()) == [
        ("x", "in", "y", None, "iri"),
        ("x", "size", "7", None, "long"),
        ("x", "type", "Part", None, "iri"),
        ("y", "holds", "x", None, "iri"),
    ]


def test_check_reports_each_invalid_argument(spark):
    rows = [("fine", "Åby", "1"), ("_:blank", None, "1.5"), ("a b", "", "2")]
    assert sorted_rows(
        PART.check(_parts(spark, rows, "string"), identify_by=["a"])
    ) == [
        ("_:blank", "a", "blank_node"),
        ("_:blank", "b", "missing"),
        ("_:blank", "size", "bad_type"),
        ("a b", "a", "bad_iri"),
    ]


def test_merging_repeated_mappings_is_idempotent(spark):
    graph, duplicate_graph = (PART.expand(_parts(spark), keys=["a"]) for _ in range(2))
    merged_graph = graph.merge(duplicate_graph, graph)
    assert_same_rows(merged_graph.triples(), graph.triples())
    assert_same_rows(merged_graph.match(*PART.body), graph.match(*PART.body))


def test_expand_rejects_missing_parameter_column(spark):
    with pytest.raises(ValueError, match=r"no column for the parameters \['size'\]"):
        PART.expand(_parts(spark).drop("size"))


@pytest.mark.parametrize(
    ("declare", "complaint"),
    [
        (lambda: Template([A], [Triple(A, "in", B)]), "not among the parameters"),
        (lambda: Template([A, Var("A")], [Triple(A, "in", A)]), "share a name"),
        (lambda: Triple(SIZE, "of", A), "cannot be a subject"),
        (lambda: Var("a b"), "must be a letter"),
        (lambda: PART.with_inverse("unknown", "back"), "no triple of"),
    ],
)
def test_rejects_invalid_declarations(declare, complaint):
    with pytest.raises(ValueError, match=complaint):
        declare()


@pytest.mark.parametrize(
    ("patterns", "complaint"),
    [
        ([Triple(A, "type", "Part"), Triple(B, "type", "Part")], "no pattern joins"),
        ([Triple(A, "in", Var("A"))], "share a column"),
        (
            [Triple(A, "in", B), Triple(A, "size", Var("b", Kind.LONG))],
            "share a column",
        ),
        ([Triple("x", "in", "y")], "each of them a variable"),
        ([], "needs patterns"),
    ],
)
def test_rejects_invalid_patterns(spark, patterns, complaint):
    with pytest.raises(ValueError, match=complaint):
        PART.expand(_parts(spark), keys=["a"]).match(*patterns)


@st.composite
def connected_patterns(draw) -> list[Triple]:
    patterns, bound_vars = [], [A]
    for _ in range(draw(st.integers(1, 4))):
        bound_var, other_term = draw(st.sampled_from(bound_vars)), draw(
            st.sampled_from([A, B, C, Const("y")])
        )
        size = draw(st.sampled_from([SIZE, Const(7, Kind.LONG)]))
        edges = [
            Triple(s, p, o)
            for p in ("in", "holds")
            for s, o in ((bound_var, other_term), (other_term, bound_var))
        ]
        patterns.append(
            draw(
                st.sampled_from(
                    [
                        *edges,
                        Triple(bound_var, "size", size),
                        Triple(bound_var, "type", "Part"),
                    ]
                )
            )
        )
        bound_vars += [term for term in patterns[-1].ends if term in (B, C)]
    return draw(st.permutations(patterns))


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(connected_patterns(), st.booleans())
def test_pattern_matching_agrees_with_brute_force(spark, patterns, use_stored_graph):
    graph = PART.with_inverse("in", "holds").expand(_parts(spark), keys=["a"])
    graph = graph.merge(map_triples(_pairs(spark, EXTRA_EDGES), "holds", Kind.IRI))
    triples = {(s, "holds", o) for s, o in EXTRA_EDGES}
    for a, b, size in PART_ROWS:
        triples |= {
            (a, "type", "Part"),
            (a, "in", b),
            (b, "holds", a),
            (a, "size", size),
        }

    var_names = sorted(
        {variable.name for pattern in patterns for variable in pattern.variables}
    )
    expected = []
    for values in product(
        *([7, 94, 1413] if name == "size" else "wxyz" for name in var_names)
    ):
        binding = dict(zip(var_names, values))
        endpoints = [
            [
                binding[term.name] if isinstance(term, Var) else term.value
                for term in p.ends
            ]
            for p in patterns
        ]
        if all(
            (s, pattern.predicate, o) in triples
            for (s, o), pattern in zip(endpoints, patterns)
        ):
            expected.append(values)
    matches_df = (StoredGraph(graph.triples()) if use_stored_graph else graph).match(
        *patterns
    )
    assert sorted_rows(matches_df.select(*var_names)) == expected


def test_unknown_predicate_returns_no_matches(spark):
    assert to_tuples(PART.expand(_parts(spark)).match(Triple(A, "unknown", SIZE))) == []


def test_literal_does_not_match_iri_with_same_text(spark):
    rows = [("x", "in", "y", "string"), ("y", "in", "z", "iri")]
    rows += [("y", "size", "12", "long"), ("y", "size", "?", "long")]
    graph = DeliveredGraph(
        table(spark, "s string, p string, o string, o_type string", rows * 2)
    )
    assert to_tuples(graph.match(Triple(A, "in", B), Triple(B, "in", C))) == []
    assert to_tuples(graph.match(Triple(A, "in", B), Triple(A, "size", SIZE))) == [
        ("y", "z", 12)
    ]


def test_delivered_graph_deduplicates_and_keeps_unparseable_numbers(spark):
    objects = ["10.0", "1.0E1", "tall", None]
    graph = DeliveredGraph(
        table(
            spark,
            "context_triples",
            [("x", "height", o, "double", None) for o in objects],
        )
    )
    assert sorted_rows(graph.triples().select("o", "o_double")) == [
        (None, 10.0),
        ("tall", None),
    ]


def test_apply_difference_produces_target_graph(spark):
    old = PART.expand(_parts(spark))
    new = PART.expand(_parts(spark, [("x", "y", 8), ("v", "y", 7), PART_ROWS[1]]))
    diff_df = difference(old, new)
    assert_same_rows(
        apply_difference(apply_difference(old.triples(), diff_df), diff_df),
        new.triples(),
    )


def test_merge_aliases_is_idempotent(spark, odd_dir):
    merged_df = queries.same_as_merge(spark, odd_dir)
    assert_same_rows(merge_aliases(DeliveredGraph(merged_df), "sameAs"), merged_df)


def test_inference_applies_axioms_on_type_predicate(spark, tmp_path):
    type_axioms = [
        ("type", "inverseOf", "hasMember"),
        ("hasMember", "domain", "Class"),
        ("Class", "subClassOf", "Idea"),
    ]
    data_dir = write_tables(
        tmp_path,
        context_triples=odd_rows.context_triples(),
        axioms=odd_rows.axioms() + type_axioms,
    )
    query = queries.ontology_inference
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, get_query_sql(query)))


@pytest.mark.parametrize(
    "query",
    [queries.ontology_inference, queries.ontology_type_check, queries.expand_prefix],
)
def test_queries_handle_large_vocabulary(spark, tmp_path, query):
    data_dir = write_tables(
        tmp_path,
        context_triples=[
            *odd_rows.context_triples(),
            ("p77:thing", "type", "class10000", "iri", march(1)),
        ],
        axioms=[
            *odd_rows.axioms(),
            *((f"class{n}", "subClassOf", f"class{n // 10}") for n in range(10_001)),
        ],
        prefixes=[(f"p{n}", f"urn:{n}:") for n in range(10_001)],
    )
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, get_query_sql(query)))


@pytest.mark.parametrize(
    ("kind", "value", "written"),
    [
        (Kind.IRI, "Å <b>\n\\%", "<Å%20%3Cb%3E%0A%5C%>"),
        (Kind.STRING, 'a "b" \\n\r\n\t', '"a \\"b\\" \\\\n\\r\\n\t"'),
        (Kind.DOUBLE, 1e7, f'"10000000.0"^^<{XSD}double>'),
        (Kind.DOUBLE, -math.inf, f'"-INF"^^<{XSD}double>'),
        (Kind.LONG, -3, f'"-3"^^<{XSD}long>'),
        (Kind.DATE_TIME, march(9, 2.5), f'"2025-03-09T02:30:00"^^<{XSD}dateTime>'),
    ],
)
def test_turtle_serializes_each_term_kind(spark, kind, value, written):
    graph = map_triples(_pairs(spark, [("s", value)], kind.spark_type), "p", kind)
    assert to_tuples(turtle_lines(graph)) == [(f"<s> <p> {written} .",)]


def test_export_turtle_overwrites_previous_output(spark, tmp_path):
    for name in ("first", "Åby"):
        export_turtle(
            map_triples(_pairs(spark, [("s", name)]), "p", Kind.STRING), str(tmp_path)
        )
    assert (
        b"".join(part.read_bytes() for part in tmp_path.glob("turtle/*.ttl"))
        == '<s> <p> "Åby" .\n'.encode()
    )
