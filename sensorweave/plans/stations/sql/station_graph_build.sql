WITH register AS (SELECT * FROM stations)
SELECT * FROM {{register_triples}}
