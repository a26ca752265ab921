-- Applies one axiom at a time until nothing new follows.
WITH RECURSIVE rules AS (FROM axioms UNION SELECT target, relation, term FROM axioms WHERE relation = 'inverseOf'),
known (s, p, o, o_type) AS (
    FROM {{context_graph}}
    UNION
    SELECT if(relation IN ('inverseOf', 'range'), o, s),
           if(relation = 'inverseOf', target, 'type'),
           if(relation = 'inverseOf', s, target),
           'iri'
    FROM known JOIN rules ON if(relation = 'subClassOf', p = 'type' AND o = term, p = term)
    WHERE relation = 'domain' OR o_type = 'iri' AND relation IN ('inverseOf', 'range', 'subClassOf')
)
SELECT s, p, o FROM known WHERE o_type = 'iri'
EXCEPT
FROM {{context_edges}}
