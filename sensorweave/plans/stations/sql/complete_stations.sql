-- One row for each station that has all its attributes.
SELECT DISTINCT * FROM stations WHERE COLUMNS(*) IS NOT NULL
