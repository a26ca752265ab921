SELECT DISTINCT station_id, m.measurand AS resource, 'http://example.org/' || local_name AS measurand,
       station_id || '_sensor_' || m.measurand AS id, 'http://example.org/' || station_id AS station,
       'http://example.org/' || id AS sensor, 'http://example.org/ts/' || id AS node
FROM stations, measurands m
