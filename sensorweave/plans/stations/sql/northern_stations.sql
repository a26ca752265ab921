SELECT station_id, latitude, elevation_m AS elevation, name FROM {{complete_stations}} WHERE latitude > 64
