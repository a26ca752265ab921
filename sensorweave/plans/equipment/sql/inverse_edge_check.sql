WITH e AS {{context_edges}},
down AS (SELECT s AS station, o AS sensor FROM e WHERE p = 'hasSensor'),
up AS (SELECT o AS station, s AS sensor FROM e WHERE p = 'installedAt')
SELECT *, 'installedAt' AS missing FROM (FROM down EXCEPT FROM up)
UNION ALL
SELECT *, 'hasSensor' FROM (FROM up EXCEPT FROM down)
