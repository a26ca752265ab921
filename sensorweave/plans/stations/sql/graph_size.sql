SELECT coalesce(regexp_extract(p, '[^/#]*$'), 'total') AS predicate, count(*) AS triples
FROM {{station_graph_build}}
GROUP BY ROLLUP (p)
