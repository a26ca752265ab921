SELECT s, p, o, o_type, if(relation = 'range', 'iri', target) AS expected,
       CASE WHEN o_type <> expected THEN 'wrong_type'
            WHEN o_type = 'long' AND NOT regexp_full_match(o, '[-+]?\d+')
              OR o_type = 'gYear' AND NOT regexp_full_match(o, '-?\d\d\d\d+')
              OR o_type = 'double' AND o NOT IN ('INF', '-INF', 'NaN')
                 AND NOT regexp_full_match(o, '[-+]?(\d+|\d*\.\d+|\d+\.)([eE][-+]?\d+)?') THEN 'bad_literal'
       END AS problem
FROM {{context_graph}} JOIN axioms ON term = p AND relation IN ('range', 'datatype')
WHERE problem IS NOT NULL
