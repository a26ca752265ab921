"""Reports, data quality checks and maintenance for the wide measurement table."""
