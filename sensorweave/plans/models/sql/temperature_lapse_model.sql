-- The textbook solution for two predictors, in terms of their correlations.
WITH observations AS (
    SELECT timestamp::DATE AS reading_date, station_id, elevation_m / 1000 AS x, latitude AS z, avg(temperature) AS y
    FROM measurements JOIN {{complete_stations}} USING (station_id)
    GROUP BY ALL
),
fits AS (
    SELECT reading_date, count(*) AS stations, avg(x) AS mean_x, avg(z) AS mean_z, avg(y) AS mean_y,
           (regr_slope(y, x) - regr_slope(z, x) * regr_slope(y, z)) / (1 - corr(x, z) ** 2) AS per_km,
           (regr_slope(y, z) - regr_slope(x, z) * regr_slope(y, x)) / (1 - corr(x, z) ** 2) AS per_degree
    FROM observations
    GROUP BY reading_date
    HAVING count(*) >= 10 AND min(x) < max(x) AND min(z) < max(z) AND 1 - corr(x, z) ** 2 > 1e-12
),
lines AS (SELECT *, mean_y - per_km * mean_x - per_degree * mean_z AS intercept FROM fits)
SELECT reading_date, stations, intercept, per_km, per_degree,
       sqrt(avg((y - intercept - per_km * x - per_degree * z) ** 2)) AS rmse
FROM lines JOIN observations USING (reading_date)
GROUP BY ALL
