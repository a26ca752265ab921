WITH edges AS {{context_graph}}, logger_series AS (
    SELECT DISTINCT place.o AS station, resource.o AS resource, external.o AS id
    FROM edges AS link
    JOIN edges AS place ON place.s = link.s AND place.p = 'installedAt' AND place.o_type = 'iri'
    JOIN edges AS unit ON unit.s = link.o AND unit.p = 'hasUnit' AND unit.o_type = 'iri' AND unit.o = 'unit:celsius'
    JOIN edges AS external ON external.s = link.o AND external.p = 'hasExternalId' AND external.o_type = 'string'
    JOIN edges AS resource ON resource.s = link.o AND resource.p = 'hasResource' AND resource.o_type = 'string'
    WHERE link.p = 'hasTimeseries' AND link.o_type = 'iri'
), points AS (
    SELECT 'wx:' || station_id AS station, 'weather' AS store, resource, timestamp, value
    FROM measurements UNPIVOT (value FOR resource IN (temperature, wind_speed, precipitation))
    WHERE resource IN (SELECT measurand FROM measurands WHERE unit = 'unit:DEG_C')
    UNION ALL
    SELECT station, 'logger', resource, timestamp, value
    FROM logger_series JOIN {{logger_points}} USING (resource, id)
)
SELECT station_id, store, resource, timestamp::DATE AS reading_date, count(*) AS points,
       min(timestamp) AS first_time, max(timestamp) AS last_time,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM {{coastal_register}} JOIN points ON station = 'wx:' || station_id
GROUP BY ALL
