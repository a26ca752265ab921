SELECT station, resource, count(*) AS points,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM {{installed_links}} JOIN {{logger_points}} USING (resource, id)
GROUP BY ALL
