SELECT station_id, avg_temp, min_temp, max_temp
FROM {{station_stats}}
ORDER BY avg_temp DESC, station_id
LIMIT 5
