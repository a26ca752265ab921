SELECT count(*) AS row_count, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM measurements
