SELECT s, p, o FROM {{context_graph}} WHERE o_type = 'iri'
