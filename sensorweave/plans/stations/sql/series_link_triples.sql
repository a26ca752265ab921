SELECT * FROM {{station_graph_build}} WHERE regexp_matches(p, '/has(Timeseries|ExternalId|Resource)$')
