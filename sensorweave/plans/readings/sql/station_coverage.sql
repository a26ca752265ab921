SELECT station_id, bool_or(in_register IS NOT NULL) AS listed,
       count(timestamp) AS readings, count(wind_speed) AS wind_readings,
       count(precipitation) AS precipitation_readings,
       count(DISTINCT date_trunc('hour', timestamp)) AS hours,
       min(timestamp) AS first_time, max(timestamp) AS last_time
FROM (SELECT DISTINCT station_id, true AS in_register FROM stations)
FULL JOIN measurements USING (station_id)
GROUP BY station_id
