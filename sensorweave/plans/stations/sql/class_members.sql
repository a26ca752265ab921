SELECT s AS node, o AS class FROM {{station_graph_build}} WHERE p LIKE '%#type'
