WITH old_graph AS {{station_graph_build}},
new_graph AS (
    WITH register AS (SELECT * EXCLUDE (outcome) FROM {{station_register_upsert}})
    SELECT * FROM {{register_triples}}
)
SELECT *, 'added' AS outcome FROM (FROM new_graph EXCEPT FROM old_graph)
UNION ALL
SELECT *, 'removed' FROM (FROM old_graph EXCEPT FROM new_graph)
