"""Domain-independent DataFrame operators for data skew, time series, graph traversal and nearest neighbours."""
