-- A row for each reading that is not null.
FROM measurements UNPIVOT (value FOR resource IN (temperature, wind_speed, precipitation))
