SELECT resource,
       CASE resource WHEN 'temperature' THEN 'TemperatureTimeSeries'
                     WHEN 'wind_speed' THEN 'WindSpeedTimeSeries'
                     ELSE 'PrecipitationTimeSeries' END AS template,
       station_id || '_sensor_' || resource AS id, timestamp, value
FROM {{measurement_points}}
