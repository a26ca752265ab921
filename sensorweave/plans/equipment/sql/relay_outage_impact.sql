-- Brute force: removes each node in turn and searches the rest.
WITH RECURSIVE nodes AS {{relay_nodes}},
relays AS (SELECT s, o FROM {{context_edges}} WHERE p = 'relaysTo'),
served (node) AS (
    SELECT node FROM nodes WHERE is_gateway
    UNION
    SELECT s FROM served JOIN relays ON o = node
),
still_served (removed, node) AS (
    SELECT served.node, nodes.node FROM served JOIN nodes ON is_gateway AND served.node <> nodes.node
    UNION
    SELECT removed, s FROM still_served JOIN relays ON o = node WHERE s <> removed
)
SELECT node, (SELECT count(*) FROM served) - 1 - coalesce(remaining, 0) AS cut_off
FROM served
LEFT JOIN (SELECT removed AS node, count(*) AS remaining FROM still_served GROUP BY removed) USING (node)
WHERE coalesce(remaining, 0) + 1 < (SELECT count(*) FROM served)
