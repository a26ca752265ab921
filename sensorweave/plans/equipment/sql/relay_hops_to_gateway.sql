-- Breadth-first search outwards from the gateways.
WITH RECURSIVE nodes AS {{relay_nodes}},
relays AS (SELECT s, o FROM {{context_edges}} WHERE p = 'relaysTo'),
reached (node, hops, gateway) USING KEY (node) AS (
    SELECT node, 0, node FROM nodes WHERE is_gateway
    UNION ALL
    SELECT s, min(hops) + 1, min(gateway)
    FROM reached JOIN relays ON o = node
    WHERE s NOT IN (SELECT node FROM recurring.reached)
    GROUP BY s
)
SELECT node, hops, gateway FROM nodes LEFT JOIN reached USING (node)
