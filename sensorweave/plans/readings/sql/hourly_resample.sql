WITH instants AS (SELECT station_id, timestamp, avg(temperature) AS value FROM measurements GROUP BY ALL),
grid AS (
    SELECT station_id,
           unnest(generate_series(date_trunc('hour', min(timestamp)), max(timestamp), INTERVAL 1 HOUR)) AS grid_time
    FROM instants
    GROUP BY station_id
),
framed AS (
    SELECT grid.*, a.value AS before, b.value AS after,
           date_diff('microsecond', a.timestamp, grid_time) AS elapsed,
           date_diff('microsecond', a.timestamp, b.timestamp) AS span
    FROM grid
    ASOF JOIN instants a ON a.station_id = grid.station_id AND a.timestamp <= grid_time
    ASOF JOIN instants b ON b.station_id = grid.station_id AND b.timestamp >= grid_time
)
SELECT station_id, grid_time,
       CASE WHEN span = 0 THEN before
            WHEN span <= 6 * 3600e6 THEN before + (after - before) * elapsed / span END AS temperature,
       CASE WHEN span = 0 THEN 'observed' WHEN span <= 6 * 3600e6 THEN 'interpolated' ELSE 'gap' END AS origin
FROM framed
