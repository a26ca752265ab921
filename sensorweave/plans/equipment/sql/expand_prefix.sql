SELECT g.*,
       coalesce(a.base_iri || s[length(a.prefix) + 2:], s) AS s_full,
       coalesce(b.base_iri || o[length(b.prefix) + 2:], o) AS o_full
FROM {{context_graph}} g
LEFT JOIN prefixes a ON a.prefix = if(contains(s, ':'), split_part(s, ':', 1), NULL)
LEFT JOIN prefixes b ON b.prefix = if(contains(o, ':') AND o_type = 'iri', split_part(o, ':', 1), NULL)
