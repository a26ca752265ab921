SELECT sensor, resource, id, timestamp, value
FROM {{sensor_links}} JOIN {{logger_points}} USING (resource, id)
