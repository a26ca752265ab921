WITH e AS {{context_edges}},
gateways AS (SELECT s AS node FROM e WHERE p = 'type' AND o = 'wx:Gateway')
SELECT node, node IN (FROM gateways) AS is_gateway
FROM (FROM gateways UNION SELECT unnest([s, o]) FROM e WHERE p = 'relaysTo')
