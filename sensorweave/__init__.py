"""Federated queries over a knowledge graph and its linked time series on Apache Spark."""

__version__ = "0.1.0"
