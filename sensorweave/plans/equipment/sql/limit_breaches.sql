WITH written AS (
  SELECT s, p, mapped_at, try_cast(replace(trim(o), ',', '.') AS DOUBLE) AS number
  FROM limit_triples
  WHERE o_type <> 'iri' AND regexp_full_match(o, ' *[-+]?(\d+([.,]\d*)?|[.,]\d+)([eE][-+]?\d+)? *')
), latest AS (
  SELECT * FROM written WHERE isfinite(number) QUALIFY mapped_at = max(mapped_at) OVER (PARTITION BY s, p)
), limits AS (
  SELECT s AS sensor,
         max(number) FILTER (p = 'lowerLimit') AS lower_limit,
         min(number) FILTER (p = 'upperLimit') AS upper_limit
  FROM latest GROUP BY s
), judged AS (
  SELECT *, greatest(lower_limit - value, value - upper_limit) AS excess
  FROM (SELECT DISTINCT sensor, resource, id FROM {{sensor_links}})
  JOIN limits USING (sensor)
  JOIN {{logger_points}} USING (resource, id)
)
SELECT sensor, resource, id, date_trunc('day', timestamp)::TIMESTAMP AS day_start, lower_limit, upper_limit,
       count(*) AS points,
       count(*) FILTER (value < lower_limit) AS points_below,
       count(*) FILTER (value > upper_limit) AS points_above,
       max(excess) AS worst_excess,
       min(timestamp) FILTER (excess > 0) AS first_breach,
       max(timestamp) FILTER (excess > 0) AS last_breach
FROM judged GROUP BY ALL HAVING max(excess) > 0
