"""Graph-to-series links: a sensor references a series node that has an external id and a resource."""

from dataclasses import dataclass

from sensorweave.graph import Kind, Template, Triple, Var

SENSOR = Var("sensor")
NODE = Var("node")
ID = Var("id", Kind.STRING)
RESOURCE = Var("resource", Kind.STRING)


@dataclass(frozen=True)
class Links:
    """The predicates that link series to a graph, in that graph's ``namespace``."""

    namespace: str = ""

    def predicate(self, name: str) -> str:
        """Return the fully qualified name of a link predicate."""
        return self.namespace + name

    def of_sensor(self, sensor: Var = SENSOR, node: Var = NODE) -> Triple:
        """Return the triple pattern linking a sensor to its series node."""
        return Triple(sensor, self.predicate("hasTimeseries"), node)

    def of_node(self, node: Var = NODE) -> list[Triple]:
        """Return the triple patterns for a series node's ``id`` and ``resource``."""
        return [
            Triple(node, self.predicate("hasExternalId"), ID),
            Triple(node, self.predicate("hasResource"), RESOURCE),
        ]

    def patterns(self) -> list[Triple]:
        """Return all triple patterns of a link, over the variables ``sensor``, ``node``, ``id`` and ``resource``."""
        return [self.of_sensor(), *self.of_node()]

    def template(self) -> Template:
        """Return a template that builds links from ``sensor``, ``node``, ``id`` and ``resource`` columns."""
        return Template([SENSOR, NODE, ID, RESOURCE], self.patterns())
