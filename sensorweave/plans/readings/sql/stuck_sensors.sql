WITH instants AS (SELECT station_id, timestamp, max(temperature) AS temperature FROM measurements GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY timestamp)
              - row_number() OVER (PARTITION BY station_id, temperature ORDER BY timestamp) AS run
    FROM instants
)
SELECT station_id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS instants, temperature
FROM numbered
GROUP BY station_id, temperature, run
HAVING count(*) >= 6 AND end_time >= start_time + INTERVAL 12 HOUR
