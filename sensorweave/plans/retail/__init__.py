"""Graph mapping and queries for the retail domain, with customers as metadata and events as time series."""
