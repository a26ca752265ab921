WITH last_values AS (
    SELECT id, date_trunc('hour', timestamp) AS hour_start, resource, value
    FROM {{logger_points}}
    WHERE resource IN ('battery_voltage', 'load_current', 'cabinet_temperature', 'signal_strength')
    QUALIFY row_number() OVER (
        PARTITION BY id, hour_start, resource ORDER BY timestamp DESC, received_at DESC, value DESC
    ) = 1
)
FROM last_values
PIVOT (max(value) FOR resource IN ('battery_voltage', 'load_current', 'cabinet_temperature', 'signal_strength'))
