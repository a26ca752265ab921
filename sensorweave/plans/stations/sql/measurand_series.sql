SELECT station_id || '_sensor_wind_speed' AS id, timestamp, wind_speed AS value
FROM measurements
WHERE wind_speed IS NOT NULL
