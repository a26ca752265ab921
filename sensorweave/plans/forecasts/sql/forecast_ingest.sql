SELECT station_id, timestamp, temperature, wind_speed, precipitation FROM {{forecast_readings}}
