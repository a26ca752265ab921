WITH named AS (
    SELECT *, 'http://example.org/' AS ns, ns || 'customer/' || c_custkey AS c, ns || 'nation/' || c_nationkey AS n
    FROM (FROM customer WHERE COLUMNS(*) IS NOT NULL)
)
SELECT c AS s, ns || 'name' AS p, c_name AS o, NULL::DOUBLE AS o_double, 'string' AS o_type FROM named
UNION SELECT c, ns || 'balance', NULL, c_acctbal, 'double' FROM named
UNION SELECT c, ns || 'segment', ns || 'segment/' || c_mktsegment, NULL, 'iri' FROM named
UNION SELECT c, ns || 'locatedIn', n, NULL, 'iri' FROM named
UNION SELECT n, ns || 'hasCustomer', c, NULL, 'iri' FROM named
