WITH entries AS (SELECT DISTINCT resource, id, timestamp, value FROM {{logger_points}})
SELECT id, timestamp, v.value AS voltage, a.value AS amperes, v.value * a.value AS power
FROM entries v JOIN entries a USING (id, timestamp)
WHERE v.resource = 'battery_voltage' AND a.resource = 'load_current'
