SELECT *, date_diff('microsecond', gap_start, gap_end) / 3600e6 AS gap_hours
FROM (
    SELECT station_id, timestamp AS gap_start,
           lead(timestamp) OVER (PARTITION BY station_id ORDER BY timestamp) AS gap_end
    FROM measurements
)
WHERE gap_end > gap_start + INTERVAL 6 HOUR
