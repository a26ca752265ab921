-- The station graph of a relation named register.
WITH named AS (
    SELECT *,
           'municipality/' || municipality AS place,
           'StationType' || array_to_string(
               [upper(word[1]) || word[2:] FOR word IN string_split(lower(station_type), ' ')], ' '
           ) AS category
    FROM register
),
described AS (SELECT * FROM named WHERE COLUMNS(*) IS NOT NULL),
sensors AS (
    SELECT station_id, measurand, local_name, station_id || '_sensor_' || measurand AS sensor
    FROM register, measurands
),
short (s, p, o, o_double, o_type) AS (
    SELECT station_id, 'type', 'WeatherStation', NULL::DOUBLE, 'iri' FROM described
    UNION SELECT station_id, 'label', name, NULL, 'string' FROM described
    UNION SELECT station_id, 'municipality', place, NULL, 'iri' FROM described
    UNION SELECT station_id, 'stationType', category, NULL, 'iri' FROM described
    UNION SELECT station_id, 'latitude', NULL, latitude, 'double' FROM described
    UNION SELECT station_id, 'longitude', NULL, longitude, 'double' FROM described
    UNION SELECT station_id, 'elevation', elevation_m::VARCHAR, NULL, 'long' FROM described
    UNION SELECT station_id, 'installedYear', installed_year::VARCHAR, NULL, 'gYear' FROM described
    UNION SELECT place, 'label', municipality, NULL, 'string' FROM named WHERE municipality NOT NULL
    UNION SELECT category, 'label', station_type, NULL, 'string' FROM named WHERE station_type NOT NULL
    UNION SELECT local_name, 'type', 'Measurand', NULL, 'iri' FROM measurands
    UNION SELECT local_name, 'label', label, NULL, 'string' FROM measurands
    UNION SELECT local_name, 'hasUnit', unit, NULL, 'string' FROM measurands
    UNION SELECT sensor, 'type', 'Sensor', NULL, 'iri' FROM sensors
    UNION SELECT sensor, 'measurand', local_name, NULL, 'iri' FROM sensors
    UNION SELECT sensor, 'installedAt', station_id, NULL, 'iri' FROM sensors
    UNION SELECT station_id, 'hasSensor', sensor, NULL, 'iri' FROM sensors
    UNION SELECT sensor, 'hasTimeseries', 'ts/' || sensor, NULL, 'iri' FROM sensors
    UNION SELECT 'ts/' || sensor, 'hasExternalId', sensor, NULL, 'string' FROM sensors
    UNION SELECT 'ts/' || sensor, 'hasResource', measurand, NULL, 'string' FROM sensors
)
SELECT 'http://example.org/' || s AS s,
       CASE p WHEN 'type' THEN 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
              WHEN 'label' THEN 'http://www.w3.org/2000/01/rdf-schema#label'
              ELSE 'http://example.org/' || p END AS p,
       if(o_type = 'iri', 'http://example.org/' || o, o) AS o,
       o_double,
       o_type
FROM short
