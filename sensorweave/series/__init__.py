"""Time series views over source tables, and federated queries across those views and a graph."""

from sensorweave.series.links import Links
from sensorweave.series.views import (
    Catalog,
    IdFormat,
    LongTable,
    Selection,
    SeriesView,
    WideTable,
)

__all__ = [
    "Catalog",
    "IdFormat",
    "Links",
    "LongTable",
    "Selection",
    "SeriesView",
    "WideTable",
]
