SELECT *
FROM (SELECT station_id, timestamp, max(temperature) AS temperature FROM measurements GROUP BY ALL)
QUALIFY floor(temperature)
    IS DISTINCT FROM lag(floor(temperature)) OVER (PARTITION BY station_id ORDER BY timestamp)
