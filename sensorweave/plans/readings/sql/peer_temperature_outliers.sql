WITH placed AS (
    SELECT station_id, timestamp, temperature, municipality AS muni_name,
           date_trunc('hour', timestamp) AS hour, temperature::VARCHAR::DECIMAL(18, 9) AS exact
    FROM measurements JOIN {{complete_stations}} USING (station_id)
),
votes AS (SELECT muni_name, hour, station_id, median(exact) AS vote FROM placed GROUP BY ALL),
peers AS (SELECT muni_name, hour, median(vote) AS middle FROM votes GROUP BY ALL HAVING count(*) >= 3)
SELECT station_id, timestamp, temperature, muni_name, middle::DOUBLE AS peer_median
FROM placed JOIN peers USING (muni_name, hour)
WHERE abs(exact - middle) > 10
