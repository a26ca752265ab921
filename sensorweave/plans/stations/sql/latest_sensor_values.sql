SELECT station_id, measurand, name, unit, timestamp, value
FROM {{measurement_points}}
JOIN {{complete_stations}} USING (station_id)
JOIN measurands ON measurand = resource
QUALIFY row_number() OVER (PARTITION BY station_id, measurand ORDER BY timestamp DESC, value DESC) = 1
