SELECT DISTINCT s, p, o, o_type FROM context_triples WHERE s IS NOT NULL AND o IS NOT NULL
