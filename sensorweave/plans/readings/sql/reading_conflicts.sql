SELECT station_id, timestamp, count(*) AS row_count,
       count(DISTINCT [temperature, wind_speed, precipitation]) AS versions,
       min(temperature) AS min_temp, max(temperature) AS max_temp
FROM measurements
GROUP BY station_id, timestamp
HAVING versions >= 2
