SELECT links.*, o AS station
FROM {{sensor_links}} links JOIN {{context_edges}} ON s = sensor AND p = 'installedAt'
