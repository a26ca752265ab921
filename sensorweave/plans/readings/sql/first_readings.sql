SELECT timestamp, temperature, wind_speed, precipitation
FROM measurements
WHERE station_id = 'ST001'
ORDER BY ALL NULLS FIRST
LIMIT 48
