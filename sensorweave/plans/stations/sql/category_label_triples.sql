SELECT * FROM {{station_graph_build}}
WHERE p LIKE '%#label' AND regexp_matches(s, '^http://example.org/(municipality/|StationType)')
