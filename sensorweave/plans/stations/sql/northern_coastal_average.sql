SELECT avg(temperature) AS avg_temp, count(*) AS data_points, count(DISTINCT station_id) AS stations
FROM {{coastal_register}} JOIN measurements USING (station_id)
WHERE latitude > 64
