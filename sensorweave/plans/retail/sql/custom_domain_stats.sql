SELECT n_name AS nation_name, event_type AS resource, count(*) AS points,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM events JOIN customer ON c_custkey = user_id JOIN nation ON n_nationkey = c_nationkey
WHERE c_mktsegment = 'BUILDING' AND event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
GROUP BY ALL
