SELECT name, municipality AS muni_name, type_name, elevation_m AS elevation,
       'http://example.org/' || station_id || '_sensor_' || measurand AS sensor,
       label AS measurand_name, unit
FROM {{complete_stations}}
JOIN (SELECT DISTINCT station_type AS type_name FROM stations) ON lower(type_name) = lower(station_type),
measurands
