SELECT s, p, o, o_type, min(mapped_at) AS first_mapped_at, count(DISTINCT mapped_at) AS runs
FROM context_triples
WHERE s IS NOT NULL AND o IS NOT NULL
GROUP BY ALL
