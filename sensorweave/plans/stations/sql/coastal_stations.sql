SELECT name, municipality AS muni_name, latitude, longitude FROM {{coastal_register}}
