WITH newest AS (
    SELECT records.* EXCLUDE (line_id)
    FROM {{station_csv_load}} records JOIN station_lines USING (line_id)
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY issued_at DESC, line_id DESC) = 1
),
changed AS (FROM newest EXCEPT FROM stations)
SELECT *, if(station_id IN (SELECT station_id FROM stations), 'updated', 'inserted') AS outcome
FROM changed
UNION
SELECT *, 'unchanged' FROM stations ANTI JOIN changed USING (station_id)
