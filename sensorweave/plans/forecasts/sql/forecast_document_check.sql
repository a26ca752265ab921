WITH checked AS (
    SELECT fetch_id, count(*) AS steps, bool_or(bad_step) AS bad_step, bool_or(bad_time) AS bad_time
    FROM {{document_steps}}
    GROUP BY fetch_id
)
SELECT fetch_id, station_id,
       CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN NOT json_valid(payload) THEN 'not_json'
            WHEN json_type(payload, '$.properties.timeseries') IS DISTINCT FROM 'ARRAY' THEN 'no_timeseries'
            WHEN bad_step THEN 'bad_step'
            WHEN bad_time THEN 'bad_time'
            ELSE 'ok' END AS status,
       if(status = 'ok', coalesce(steps, 0), NULL) AS step_count
FROM forecast_docs LEFT JOIN checked USING (fetch_id)
