SELECT fetch_id, station_id, fetched_at, step_no, timestamp, temperature, wind_speed, precipitation,
       CASE WHEN precipitation IS NULL THEN NULL WHEN has_1_hour THEN 1 ELSE 6 END AS precipitation_hours
FROM {{accepted_steps}}
