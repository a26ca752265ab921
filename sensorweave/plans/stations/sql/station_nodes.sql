SELECT DISTINCT station_id,
       'http://example.org/' || station_id AS station,
       'http://example.org/municipality/' || municipality AS municipality,
       'http://example.org/StationType' || array_to_string(
           [upper(word[1]) || word[2:] FOR word IN string_split(lower(station_type), ' ')], ' '
       ) AS station_type
FROM stations
