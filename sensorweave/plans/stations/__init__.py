"""The station register, its graph mapping, and queries over the resulting graph."""
