WITH cells AS (
    FROM (SELECT DISTINCT station_id AS id, COLUMNS(*)::VARCHAR FROM stations)
    UNPIVOT INCLUDE NULLS (cell FOR parameter IN (
        station_id, name, municipality, latitude, longitude, station_type, elevation_m, installed_year
    ))
)
SELECT id AS station_id,
       parameter,
       CASE WHEN cell IS NULL THEN 'missing'
            WHEN parameter IN ('station_id', 'municipality', 'station_type')
                 AND regexp_matches(cell, '[\x00-\x20<>"{}|^`\\]') THEN 'bad_iri'
            WHEN parameter = 'installed_year' AND length(ltrim(cell, '-')) < 4 THEN 'bad_year'
       END AS problem
FROM cells
WHERE problem IS NOT NULL
