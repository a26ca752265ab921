WITH g AS {{context_graph}}
SELECT t.s AS sensor, l.o AS label, n.o AS serial_number, y.o AS installed_year
FROM g t
JOIN g l ON l.s = t.s AND l.p = 'label' AND l.o_type = 'string'
JOIN g n ON n.s = t.s AND n.p = 'serialNumber' AND n.o_type = 'string'
JOIN g y ON y.s = t.s AND y.p = 'installedYear' AND y.o_type = 'gYear'
WHERE t.p = 'type' AND t.o = 'wx:Sensor' AND t.o_type = 'iri'
