WITH g AS {{context_graph}}
SELECT t.s AS sensor, t.o AS node, r.o AS resource, i.o AS id
FROM g t
JOIN g i ON i.s = t.o AND i.p = 'hasExternalId' AND i.o_type = 'string'
JOIN g r ON r.s = t.o AND r.p = 'hasResource' AND r.o_type = 'string'
WHERE t.p = 'hasTimeseries' AND t.o_type = 'iri'
