SELECT fetch_id, step_no, station_id, timestamp, temperature, wind_speed, precipitation
FROM {{forecast_readings}}
