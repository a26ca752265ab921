SELECT * FROM {{complete_stations}} WHERE lower(station_type) = 'coastal'
