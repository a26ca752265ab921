WITH peaks AS (
    SELECT station_id, wind_speed AS max_wind, timestamp AS peak_time
    FROM measurements
    WHERE wind_speed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY wind_speed DESC, timestamp) = 1
)
SELECT municipality AS muni_name,
       (row_number() OVER (PARTITION BY municipality ORDER BY max_wind DESC, station_id))::INT AS place,
       station_id, max_wind, peak_time
FROM peaks JOIN {{complete_stations}} USING (station_id)
QUALIFY place <= 3
