WITH e AS {{context_edges}}
SELECT s AS station, o AS sensor
FROM e
WHERE p = 'hasSensor'
  AND s IN (SELECT s FROM e WHERE p = 'type' AND o = 'wx:Gateway')
  AND s IN (
      SELECT a.s
      FROM e a
      JOIN e b ON b.s = a.o AND b.p = 'hasTimeseries'
      JOIN context_triples r ON r.s = b.o AND r.p = 'hasResource' AND r.o_type = 'string'
      WHERE a.p = 'hasSensor' AND r.o = 'battery_voltage'
  )
