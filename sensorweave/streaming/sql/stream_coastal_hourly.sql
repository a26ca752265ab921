SELECT name, municipality AS muni_name, date_trunc('hour', timestamp) AS hour_start, count(*) AS data_points,
       avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp
FROM measurements JOIN {{coastal_register}} USING (station_id)
GROUP BY ALL
