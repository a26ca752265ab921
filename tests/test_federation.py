"""Tests for time series views and federated queries across views and a graph."""

import math
import re
from dataclasses import replace

import pytest

from sensorweave import queries
from sensorweave.plans.equipment.context import INSTALLED_AT, LINKS
from sensorweave.plans.stations import mapping
from sensorweave.series import Catalog, LongTable, Selection, WideTable, aggregates
from sensorweave.sources.tables import read_table
from tests.building import march, table
from tests.comparing import to_tuples

ALL_MERGEABLE = {f"figure_{n}": sql for n, sql in enumerate(aggregates.MERGE_RULES)}


@pytest.fixture
def weather(spark, odd_dir):
    return mapping.federation(
        mapping.read_station_graph(spark, odd_dir),
        read_table(spark, odd_dir, "measurements"),
    )


@pytest.fixture
def catalog(spark):
    wide_rows = [
        (1, march(8), 0.0, None),
        (1, march(9), math.nan, 5),
        (None, march(8), 1.0, 1),
        (2, None, 1.0, 1),
    ]
    long_rows = [
        ("flow", "1", march(10), 3.0),
        ("flow", "1", march(10), 3.0),
        ("level", "2", march(8), math.inf),
    ]
    pumps_df = table(
        spark, "pump int, timestamp timestamp_ntz, flow double, level int", wide_rows
    )
    return Catalog(
        WideTable(pumps_df, key="pump", resources=["flow", "level"]),
        LongTable(
            table(
                spark,
                "resource string, id string, timestamp timestamp_ntz, value double",
                long_rows,
            )
        ),
    )


@pytest.mark.parametrize(
    ("selection", "values"),
    [
        (Selection(), [0, 3, 3, 5]),
        (Selection(["level"]), [5]),
        (Selection(["unknown"]), []),
        (Selection([]), []),
        (Selection(["flow"], ids=["1", "2"]), [0, 3, 3]),
        (Selection(ids=["01"]), []),
        (Selection(since=march(9), until=march(10)), [5]),
        (Selection(at_least=0, at_most=3), [0, 3, 3]),
    ],
)
def test_selection_filters_all_views(catalog, selection, values):
    assert sorted(value for *_, value in to_tuples(catalog.points(selection))) == values
    totals_df = catalog.summaries([aggregates.SUM], selection).agg(
        *aggregates.merge_partials({"n": aggregates.COUNT})
    )
    assert to_tuples(totals_df) == [(len(values),)]


def test_duplicate_points_get_unique_labels(catalog):
    labels = to_tuples(
        catalog.labelled_points().where("resource = 'flow'").select("label")
    )
    assert len(labels) == len(set(labels)) == 3


def test_catalog_is_filtered_by_view_keys(spark, catalog):
    keys_df = table(
        spark, "resource string, id string", [("flow", "1"), ("flow", "not a number")]
    )
    assert sorted(
        value
        for *_, value in to_tuples(
            catalog.points(Selection().narrowed_to(keys_df, catalog))
        )
    ) == [0, 3, 3]
