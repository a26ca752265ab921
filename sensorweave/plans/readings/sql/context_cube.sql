WITH context AS (
    SELECT station_id, lower(station_type) AS station_type, (2 * floor(latitude / 2))::INT AS latitude_band
    FROM {{complete_stations}}
)
SELECT resource, station_type, latitude_band, count(DISTINCT station_id) AS stations, count(*) AS points,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM {{measurement_points}} JOIN context USING (station_id)
GROUP BY resource, CUBE (station_type, latitude_band)
