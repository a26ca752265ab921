SELECT municipality AS muni_name, timestamp::DATE AS reading_date,
       count(DISTINCT station_id) AS stations, count(*) AS readings,
       avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp,
       max(wind_speed) AS max_wind, avg(precipitation) AS avg_precipitation
FROM measurements JOIN {{complete_stations}} USING (station_id)
GROUP BY ALL
