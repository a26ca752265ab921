SELECT timestamp::DATE AS reading_date, count(*) AS rows_before,
       count(DISTINCT (station_id, timestamp, temperature, wind_speed, precipitation)) AS rows_after,
       count(DISTINCT station_id) AS stations
FROM measurements
GROUP BY ALL
