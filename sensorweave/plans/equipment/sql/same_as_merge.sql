WITH RECURSIVE aliases AS (
    SELECT unnest([s, o]) AS a, unnest([o, s]) AS b FROM {{context_edges}} WHERE p = 'sameAs'
),
same (name, other) AS (
    SELECT a, a FROM aliases
    UNION
    SELECT b, other FROM same JOIN aliases ON a = name WHERE other < b
),
chosen AS (SELECT name, min(other) AS chosen FROM same GROUP BY name)
SELECT DISTINCT coalesce(x.chosen, s) AS s, p, if(o_type = 'iri', coalesce(y.chosen, o), o) AS o, o_type
FROM {{context_graph}}
LEFT JOIN chosen x ON x.name = s
LEFT JOIN chosen y ON y.name = o
WHERE NOT (p = 'sameAs' AND o_type = 'iri')
