SELECT name, municipality AS muni_name,
       avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp
FROM {{coastal_register}} JOIN measurements USING (station_id)
GROUP BY ALL
