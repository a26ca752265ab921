WITH instants AS (
    SELECT station_id, timestamp, avg(temperature) AS temperature, avg(precipitation) AS precipitation
    FROM measurements
    GROUP BY ALL
),
spans AS (
    SELECT *, (timestamp::DATE + 1)::TIMESTAMP AS midnight,
           least(coalesce(lead(timestamp) OVER (PARTITION BY station_id ORDER BY timestamp),
                          timestamp + INTERVAL 1 HOUR),
                 timestamp + INTERVAL 6 HOUR) AS held_until
    FROM instants
),
pieces AS (
    SELECT *, timestamp::DATE AS reading_date,
           date_diff('microsecond', timestamp, least(held_until, midnight)) / 3600e6 AS held
    FROM spans
    UNION ALL
    SELECT *, midnight::DATE, date_diff('microsecond', midnight, held_until) / 3600e6
    FROM spans
    WHERE held_until > midnight
)
SELECT station_id, reading_date, sum(held) AS hours_covered,
       sum(temperature * held) / sum(held) AS avg_temp, sum(precipitation * held) AS precipitation_mm
FROM pieces
GROUP BY ALL
