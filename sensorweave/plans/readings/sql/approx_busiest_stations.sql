SELECT station_id, count(*) AS readings, (SELECT count(*) FROM measurements) AS total
FROM measurements
GROUP BY station_id
HAVING 100 * count(*) >= (SELECT count(*) FROM measurements)
