SELECT DISTINCT ON (station_id, timestamp)
       station_id, timestamp, count(*) OVER last_day AS readings, avg(temperature) OVER last_day AS avg_temp
FROM measurements
WINDOW last_day AS (
    PARTITION BY station_id ORDER BY epoch_us(timestamp) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
)
