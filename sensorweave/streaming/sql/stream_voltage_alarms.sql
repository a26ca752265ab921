-- The low values that the same later value clears make up one alarm.
WITH voltages AS (
    SELECT id, timestamp, min(value) AS value FROM {{logger_points}} WHERE resource = 'battery_voltage' GROUP BY ALL
)
SELECT low.id, min(low.timestamp) AS raised_at, high.timestamp AS cleared_at, min(low.value) AS min_voltage
FROM (FROM voltages WHERE value < 11.8) low
ASOF LEFT JOIN (FROM voltages WHERE value >= 12.4) high ON low.id = high.id AND low.timestamp < high.timestamp
GROUP BY low.id, high.timestamp
