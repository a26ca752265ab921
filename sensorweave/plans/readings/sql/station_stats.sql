-- The mean is rounded in integer arithmetic, on readings counted in units of 1e-12.
WITH totals AS (
    SELECT station_id, min(t) AS lowest, max(t) AS highest, count(*) AS n,
           sum((t * 1000000000000)::HUGEINT) AS units
    FROM (SELECT station_id, temperature::VARCHAR::DECIMAL(24, 12) AS t FROM measurements)
    GROUP BY station_id
)
SELECT station_id,
       round(lowest, 1)::DOUBLE AS min_temp,
       sign(units) * ((abs(units) + 50000000000::HUGEINT * n) // (100000000000::HUGEINT * n)) / 10 AS avg_temp,
       round(highest, 1)::DOUBLE AS max_temp,
       n AS data_points
FROM totals
