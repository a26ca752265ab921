SELECT * FROM (
    SELECT station_id, timestamp, name, max(wind_speed) AS wind_speed, max(precipitation) AS precipitation
    FROM measurements JOIN {{coastal_register}} USING (station_id)
    GROUP BY ALL
)
WHERE wind_speed >= 10.8 AND precipitation >= 1
