SELECT station_id || '_sensor_wind_speed' AS id, timestamp, wind_speed AS value
FROM measurements JOIN {{complete_stations}} USING (station_id)
WHERE lower(station_type) = 'mountain' AND wind_speed >= 8
  AND timestamp >= '2025-03-15' AND timestamp < '2025-03-22'
