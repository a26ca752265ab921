-- The default question.
SELECT station, resource, o AS unit, timestamp::DATE::TIMESTAMP AS period_start,
       count(*) AS points, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value,
       last(value ORDER BY timestamp, value) AS last_value
FROM {{installed_links}}
JOIN {{context_edges}} ON s = node AND p = 'hasUnit'
JOIN {{logger_points}} USING (resource, id)
GROUP BY ALL
