WITH placed AS (
    SELECT municipality, wind_speed,
           time_bucket(INTERVAL 3 HOUR, timestamp) - to_hours(unnest([0, 3])) AS window_start
    FROM measurements JOIN {{complete_stations}} USING (station_id)
    WHERE wind_speed IS NOT NULL
)
SELECT municipality AS muni_name, window_start, count(*) AS readings,
       avg(wind_speed) AS avg_wind, max(wind_speed) AS max_wind
FROM placed
GROUP BY ALL
