SELECT name, municipality AS muni_name, count(*) AS data_points,
       avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp
FROM {{coastal_register}} JOIN {{forecast_readings}} USING (station_id)
GROUP BY ALL
