SELECT resource, id, coalesce(linked, 0) AS sensors, coalesce(filled, 0) AS points,
       CASE WHEN filled IS NULL THEN 'no_points' WHEN linked IS NULL THEN 'unlinked' ELSE 'linked' END AS status
FROM (SELECT resource, id, count(DISTINCT sensor) AS linked FROM {{sensor_links}} GROUP BY ALL)
FULL JOIN (SELECT resource, id, count(*) AS filled FROM {{logger_points}} GROUP BY ALL) USING (resource, id)
