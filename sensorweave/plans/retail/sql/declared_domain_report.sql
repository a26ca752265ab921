WITH points AS (
    SELECT l_orderkey, l_shipdate, 'net_revenue' AS resource, l_extendedprice * (1 - l_discount) AS value FROM lineitem
    UNION ALL
    SELECT l_orderkey, l_shipdate, 'returned_quantity', l_quantity FROM lineitem WHERE l_returnflag = 'R'
)
SELECT c_mktsegment AS segment, resource, year(l_shipdate)::INTEGER AS ship_year,
       count(*) AS points, sum(value) AS total_value, max(value) AS max_value
FROM customer JOIN orders ON o_custkey = c_custkey JOIN points ON l_orderkey = o_orderkey
WHERE c_mktsegment IS NOT NULL AND o_orderpriority = '1-URGENT' AND l_shipdate IS NOT NULL AND isfinite(value)
GROUP BY ALL
