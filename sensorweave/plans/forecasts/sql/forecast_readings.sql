SELECT * FROM {{accepted_steps}} WHERE temperature IS NOT NULL
