SELECT station_id, count(*) AS documents, count(*) FILTER (status <> 'ok') AS rejected,
       coalesce(sum(readings), 0)::BIGINT AS data_points
FROM {{forecast_document_check}}
LEFT JOIN (SELECT fetch_id, count(*) AS readings FROM {{forecast_readings}} GROUP BY ALL) USING (fetch_id)
GROUP BY ROLLUP (station_id)
