WITH RECURSIVE members AS {{relay_nodes}},
relays AS (SELECT unnest([s, o]) AS a, unnest([o, s]) AS b FROM {{context_edges}} WHERE p = 'relaysTo'),
joined (node, other) AS (
    SELECT node, node FROM members
    UNION
    SELECT b, other FROM joined JOIN relays ON a = node WHERE other < b
)
SELECT node, network, count(*) OVER whole AS nodes, count(*) FILTER (is_gateway) OVER whole AS gateways
FROM members JOIN (SELECT node, min(other) AS network FROM joined GROUP BY node) USING (node)
WINDOW whole AS (PARTITION BY network)
