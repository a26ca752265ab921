WITH g AS {{context_graph}}
SELECT t.s AS sensor,
       (SELECT min(o) FROM g WHERE s = t.s AND p = 'label' AND o_type = 'string') AS label,
       (SELECT min(o) FROM g WHERE s = t.s AND p = 'serialNumber' AND o_type = 'string') AS serial_number,
       (SELECT min(o) FROM g WHERE s = t.s AND p = 'installedYear' AND o_type = 'gYear') AS installed_year,
       (SELECT min(o) FROM g WHERE s = t.s AND p = 'installedAt' AND o_type = 'iri') AS station,
       (SELECT count(*) FROM g WHERE s = t.s AND p = 'label' AND o_type = 'string') AS label_count
FROM g t
WHERE p = 'type' AND o = 'wx:Sensor' AND o_type = 'iri'
