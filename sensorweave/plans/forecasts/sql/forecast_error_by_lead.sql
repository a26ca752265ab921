SELECT lower(station_type) AS station_type,
       (date_diff('microsecond', fetched_at, timestamp) // 86400000000)::INT AS lead_days,
       count(*) AS forecasts,
       avg(temperature - truth) AS bias,
       avg(abs(temperature - truth)) AS mae,
       sqrt(avg((temperature - truth) ** 2)) AS rmse
FROM {{forecast_readings}}
JOIN (SELECT station_id, timestamp, avg(temperature) AS truth FROM measurements GROUP BY ALL)
    USING (station_id, timestamp)
JOIN {{complete_stations}} USING (station_id)
WHERE timestamp >= fetched_at
GROUP BY ALL
