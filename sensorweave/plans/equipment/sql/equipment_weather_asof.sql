WITH homes AS (
    SELECT DISTINCT station[4:] AS station_id, resource, id
    FROM {{installed_links}}
    WHERE starts_with(station, 'wx:') AND resource = 'battery_voltage'
),
voltages AS (FROM homes JOIN {{logger_points}} USING (resource, id)),
weather AS (SELECT station_id, timestamp, max(temperature) AS temperature FROM measurements GROUP BY ALL)
SELECT v.station_id, id, v.timestamp, value AS voltage,
       if(w.timestamp >= v.timestamp - INTERVAL 6 HOUR, w.timestamp, NULL) AS weather_time,
       if(weather_time IS NULL, NULL, w.temperature) AS temperature
FROM voltages v ASOF LEFT JOIN weather w ON v.station_id = w.station_id AND v.timestamp >= w.timestamp
