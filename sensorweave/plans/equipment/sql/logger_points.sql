SELECT * FROM series_points WHERE isfinite(value)
