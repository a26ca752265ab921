"""Graph validation and inference using an ontology table of ``term``, ``relation``, ``target``.

Inference rules for each class and predicate are computed first, as the transitive closure of the axioms.
They are then applied to the graph in a single join. Both the graph and the ontology can be arbitrarily large.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorweave.functions.columns import is_full_match
from sensorweave.graph.matching import DeliveredGraph
from sensorweave.graph.terms import LEXICAL_FORMS, Kind
from sensorweave.operators.paths import ancestors
from sensorweave.operators.skew import salted_join
from sensorweave.workspace import IterationState


def _fact_sql(role: str, name: str, swapped: str = "swapped") -> str:
    """Build SQL for a fact: an ``edge`` links two nodes, or the first node is a ``subject`` or ``member``."""
    return f"named_struct('role', '{role}', 'name', {name}, 'swapped', {swapped})"


# (premise, conclusion) pairs for each axiom type.
_INFERENCE_RULES = {
    "subClassOf": [(_fact_sql("member", "term"), _fact_sql("member", "target"))],
    "domain": [
        (_fact_sql(role, "term"), _fact_sql("member", "target"))
        for role in ("edge", "subject")
    ],
    "range": [
        (_fact_sql("edge", "term"), _fact_sql("member", "target", "NOT swapped"))
    ],
    "inverseOf": [
        (_fact_sql("edge", "term"), _fact_sql("edge", "target", "NOT swapped")),
        (_fact_sql("edge", "target"), _fact_sql("edge", "term", "NOT swapped")),
    ],
}


class Ontology:
    """A set of ``subClassOf``, ``inverseOf``, ``domain``, ``range`` and ``datatype`` axioms."""

    def __init__(self, axioms: DataFrame, type_predicate: str = "type"):
        self._axioms = axioms
        self._type = F.lit(type_predicate)

    def violations(self, graph: DeliveredGraph) -> DataFrame:
        """Return triples whose object violates the predicate's declared type, with ``expected`` and ``problem``.

        ``problem`` is ``wrong_type``, or ``bad_literal`` if the type matches but the literal is malformed.
        """
        expected_types = (
            self._axioms.where("relation IN ('range', 'datatype')")
            .groupBy(F.col("term").alias("p"))
            .agg(
                F.expr(
                    "coalesce(min(if(relation = 'datatype', target, NULL)), 'iri') AS expected"
                )
            )
        )
        problem = F.when(F.expr("o_type <> expected"), "wrong_type")
        for kind, pattern in LEXICAL_FORMS.items():
            is_malformed = (F.col("expected") == kind.value) & ~is_full_match(
                "o", pattern
            )
            problem = problem.when(is_malformed, "bad_literal")
        return (
            salted_join(graph.rows, expected_types, ["p"])
            .select(*graph.rows.columns, "expected", problem.alias("problem"))
            .where("problem IS NOT NULL")
            .distinct()
        )

    def inferred(self, graph: DeliveredGraph) -> DataFrame:
        """Return inferred edges and class memberships (``s``, ``p``, ``o``) not already asserted in the graph."""
        rules = self._rules()
        closure = self._apply(rules, graph.rows.withColumn("stated", F.lit(True)))
        # One pass is enough unless the ontology uses class memberships as premises for further rules.
        if not self._axioms.where(
            (F.col("term") == self._type) | (F.col("target") == self._type)
        ).isEmpty():
            state = IterationState(graph.rows.sparkSession, "inference")
            closure = state.store(closure, pending=F.col("new"))
            while state.pending:
                closure = state.store(self._apply(rules, closure), pending=F.col("new"))
        return closure.where("NOT stated").select("s", "p", "o")

    def _rules(self) -> DataFrame:
        """Return each ``premise`` with the ``role``, ``name`` and ``swapped`` fields of every fact it implies."""
        rule_exprs = [
            f"if(relation = '{relation}', struct({premise} AS s, {conclusion} AS o), NULL)"
            for relation, pairs in _INFERENCE_RULES.items()
            for premise, conclusion in pairs
        ]
        directed_axioms = self._axioms.selectExpr(
            "*", "explode(array(false, true)) AS swapped"
        )
        implications = ancestors(
            directed_axioms.selectExpr(
                f"inline(array_compact(array({', '.join(rule_exprs)})))"
            )
        )
        return implications.where("NOT node.swapped").selectExpr(
            "node AS premise", "ancestor.*"
        )

    def _apply(self, rules: DataFrame, triples: DataFrame) -> DataFrame:
        """Apply the rules once and return all edges, flagged ``stated`` if asserted or ``new`` if added this pass."""
        edge = _fact_sql("edge", "p", "false")
        subject = _fact_sql("subject", "p", "false")
        member = _fact_sql("member", "o", "false")
        premises = (
            F.when(F.expr("o_type <> 'iri'"), F.expr(f"array({subject})"))
            .when(F.col("p") == self._type, F.expr(f"array({edge}, {member})"))
            .otherwise(F.expr(f"array({edge})"))
        )
        facts = triples.select("s", "o", F.explode(premises).alias("premise"))
        derived = salted_join(facts, rules, ["premise"]).select(
            F.expr("if(swapped, o, s)"),
            F.when(F.expr("role = 'edge'"), F.col("name")).otherwise(self._type),
            F.expr("if(role = 'edge', if(swapped, s, o), name)"),
            F.lit(False),
            F.lit(True),
        )
        return (
            triples.where("o_type = 'iri'")
            .selectExpr("s", "p", "o", "stated", "false AS new")
            .union(derived)
            .groupBy("s", "p", "o")
            .agg(F.expr("bool_or(stated) AS stated"), F.expr("bool_and(new) AS new"))
            .withColumn("o_type", F.lit(Kind.IRI.value))
        )
