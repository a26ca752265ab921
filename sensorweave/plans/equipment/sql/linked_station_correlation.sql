WITH hourly AS (
    SELECT station_id, date_trunc('hour', timestamp) AS hour, round(avg(temperature), 11) AS temperature
    FROM measurements
    GROUP BY ALL
)
SELECT a.station_id, b.station_id AS other_id, count(*) AS hours,
       if(count(DISTINCT a.temperature) > 1 AND count(DISTINCT b.temperature) > 1,
          corr(a.temperature, b.temperature), NULL) AS correlation
FROM {{context_edges}}
JOIN hourly a ON s = 'wx:' || a.station_id
JOIN hourly b ON o = 'wx:' || b.station_id AND a.hour = b.hour
WHERE p = 'relaysTo' AND s <> o
GROUP BY a.station_id, b.station_id
HAVING count(*) >= 24
