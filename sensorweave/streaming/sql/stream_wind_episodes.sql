WITH flagged AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY station_id ORDER BY timestamp) + INTERVAL 3 HOUR AS starts
    FROM measurements
    WHERE wind_speed >= 13.9
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY station_id ORDER BY timestamp) AS episode FROM flagged
)
SELECT station_id, min(timestamp) AS start_time, max(timestamp) AS end_time,
       count(*) AS readings, max(wind_speed) AS max_wind
FROM numbered
GROUP BY station_id, episode
