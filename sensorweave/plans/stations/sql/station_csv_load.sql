WITH split AS (
    SELECT line_id,
           [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS f
    FROM station_lines
    WHERE regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*)){8}')
)
SELECT line_id, f[1] AS station_id, f[2] AS name, f[3] AS municipality,
       f[4]::DOUBLE AS latitude, f[5]::DOUBLE AS longitude, f[6] AS station_type,
       f[7]::BIGINT AS elevation_m, f[8]::BIGINT AS installed_year
FROM split
WHERE f[1] IS NOT NULL
  AND regexp_full_match(coalesce(f[4], '0'), '-?[0-9]{1,18}(\.[0-9]+)?')
  AND regexp_full_match(coalesce(f[5], '0'), '-?[0-9]{1,18}(\.[0-9]+)?')
  AND regexp_full_match(coalesce(f[7], '0'), '-?[0-9]{1,18}')
  AND regexp_full_match(coalesce(f[8], '0'), '-?[0-9]{1,18}')
