WITH RECURSIVE parts AS (SELECT s, o FROM {{context_edges}} WHERE p = 'componentOf'),
under (asset, resource, id) AS (
    SELECT o, resource, id FROM {{sensor_links}} JOIN parts ON s = sensor
    UNION
    SELECT o, resource, id FROM under JOIN parts ON s = asset
)
SELECT asset, resource, count(DISTINCT id) AS series, count(*) AS points,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM under JOIN {{logger_points}} USING (resource, id)
GROUP BY ALL
