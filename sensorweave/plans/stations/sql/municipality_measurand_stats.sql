SELECT municipality AS muni_name, label AS measurand_name, unit, count(*) AS points,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM {{measurement_points}} JOIN {{complete_stations}} USING (station_id) JOIN measurands ON measurand = resource
GROUP BY ALL
