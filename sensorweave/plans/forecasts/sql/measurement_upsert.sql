WITH winners AS (SELECT * EXCLUDE (fetched_at) FROM {{stream_latest_forecast}})
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM measurements ANTI JOIN winners USING (station_id, timestamp)
