SELECT fetch_id, station_id, if(fetched_at < '2025-03-23', 1, 2) AS load_no,
       count(*) AS data_points, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM {{forecast_readings}}
GROUP BY ALL
