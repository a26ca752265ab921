-- Every step of every document that has an array of steps, sound or not.
WITH arrays AS (
    SELECT fetch_id, station_id, fetched_at, try_cast(payload AS JSON) -> '$.properties.timeseries' AS steps
    FROM forecast_docs
),
listed AS (SELECT * REPLACE (steps -> '$[*]' AS steps) FROM arrays WHERE json_type(steps) = 'ARRAY'),
steps AS (
    SELECT * EXCLUDE (steps), generate_subscripts(steps, 1)::INT AS step_no, unnest(steps) AS step
    FROM listed
),
fields AS (
    SELECT * EXCLUDE (step),
           step ->> '$.time' AS written_time,
           json_type(step, '$.data.instant.details') AS details_type,
           coalesce(json_type(step, '$.data.next_1_hours'), 'NULL') <> 'NULL' AS has_1_hour,
           json_extract(step, ['$.data.instant.details.air_temperature',
                               '$.data.instant.details.wind_speed',
                               '$.data.next_1_hours.details.precipitation_amount',
                               '$.data.next_6_hours.details.precipitation_amount']) AS numbers
    FROM steps
)
SELECT fetch_id, station_id, fetched_at, step_no,
       try_strptime(written_time, '%Y-%m-%dT%H:%M:%SZ') AS timestamp,
       try_cast(numbers[1] AS DOUBLE) AS temperature,
       try_cast(numbers[2] AS DOUBLE) AS wind_speed,
       if(has_1_hour, try_cast(numbers[3] AS DOUBLE),
          printf('%.1f', try_cast(numbers[4] AS DOUBLE) / 6)::DOUBLE) AS precipitation,
       has_1_hour,
       details_type IS DISTINCT FROM 'OBJECT'
           OR len([n FOR n IN numbers IF json_type(n) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')]) > 0
           AS bad_step,
       NOT coalesce(strftime(timestamp, '%Y-%m-%dT%H:%M:%SZ') = written_time, false) AS bad_time
FROM fields
