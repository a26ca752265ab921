WITH rendered AS (
    SELECT o_type,
           ['<' || array_to_string(
                [if(regexp_matches(c, '[\x00-\x20<>"{}|^`\\]'), printf('%%%02X', unicode(c)), c)
                 FOR c IN string_split(iri, '')], '') || '>'
            FOR iri IN [s, p, o]] AS iris,
           '"' || coalesce(
               replace(replace(replace(replace(o, '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r'),
               regexp_replace(o_double::VARCHAR::DECIMAL(38, 24)::VARCHAR, '(\.\d+?)0*$', '\1')
           ) || '"' AS literal
    FROM {{station_graph_build}}
)
SELECT DISTINCT iris[1] || ' ' || iris[2] || ' '
       || CASE o_type WHEN 'iri' THEN iris[3]
                      WHEN 'string' THEN literal
                      ELSE literal || '^^<http://www.w3.org/2001/XMLSchema#' || o_type || '>' END
       || ' .' AS line
FROM rendered
