SELECT * FROM {{station_graph_build}}
WHERE regexp_matches(p, '/(measurand|installedAt|hasSensor)$') OR p LIKE '%#type' AND o LIKE '%/Sensor'
