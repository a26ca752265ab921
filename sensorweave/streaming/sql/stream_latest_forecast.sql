SELECT station_id, timestamp, temperature, wind_speed, precipitation, fetch_id, fetched_at
FROM {{forecast_readings}}
QUALIFY row_number() OVER (
    PARTITION BY station_id, timestamp ORDER BY fetched_at DESC, fetch_id DESC, step_no DESC
) = 1
