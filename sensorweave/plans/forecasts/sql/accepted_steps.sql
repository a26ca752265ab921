SELECT * FROM {{document_steps}}
QUALIFY NOT bool_or(bad_step OR bad_time) OVER (PARTITION BY fetch_id)
