SELECT DISTINCT station_id,
       printf('https://forecast.example/compact?lat=%.4f&lon=%.4f&altitude=%d',
              latitude, longitude, elevation_m) AS url
FROM stations
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND elevation_m IS NOT NULL
