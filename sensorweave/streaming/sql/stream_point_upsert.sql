SELECT * FROM {{logger_points}}
QUALIFY row_number() OVER (PARTITION BY resource, id, timestamp ORDER BY received_at DESC, value DESC) = 1
