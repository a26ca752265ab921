WITH e AS {{context_edges}}
SELECT a.s AS station, c.o AS holder, l.o AS holder_label
FROM e a
JOIN e b ON b.s = a.o AND b.p = 'componentOf'
JOIN e c ON c.s = b.o AND c.p = 'componentOf'
JOIN {{context_graph}} l ON l.s = c.o AND l.p = 'label' AND l.o_type = 'string'
WHERE a.p = 'hasSensor'
