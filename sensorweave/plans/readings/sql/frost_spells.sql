WITH instants AS (SELECT station_id, timestamp, min(temperature) AS value FROM measurements GROUP BY ALL),
flagged AS (
    SELECT *, coalesce(lag(value) OVER w < 0 AND timestamp <= lag(timestamp) OVER w + INTERVAL 6 HOUR, false) AS goes_on
    FROM instants
    WINDOW w AS (PARTITION BY station_id ORDER BY timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY station_id ORDER BY timestamp) AS spell
    FROM flagged
    WHERE value < 0
)
SELECT station_id, min(timestamp) AS start_time, max(timestamp) AS end_time,
       count(*) AS instants, min(value) AS min_temp
FROM numbered
GROUP BY station_id, spell
HAVING end_time >= start_time + INTERVAL 6 HOUR
