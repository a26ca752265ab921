-- Follows every path that visits no node twice.
WITH RECURSIVE parts AS (SELECT s, o FROM {{context_edges}} WHERE p = 'componentOf'),
paths (nodes) AS (
    SELECT [s, o] FROM parts WHERE s <> o
    UNION ALL
    SELECT list_append(nodes, o) FROM paths JOIN parts ON s = nodes[-1] WHERE NOT list_contains(nodes, o)
)
SELECT nodes[1] AS node, nodes[-1] AS ancestor, min(len(nodes) - 1)::INT AS depth FROM paths GROUP BY ALL
