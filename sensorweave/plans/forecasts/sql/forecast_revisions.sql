SELECT station_id, timestamp, count(DISTINCT fetch_id) AS documents,
       first(temperature ORDER BY fetched_at, fetch_id, step_no) AS first_temp,
       last(temperature ORDER BY fetched_at, fetch_id, step_no) AS last_temp,
       min(temperature) AS min_temp, max(temperature) AS max_temp
FROM {{forecast_readings}}
GROUP BY station_id, timestamp
HAVING documents >= 2
