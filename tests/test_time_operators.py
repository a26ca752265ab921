"""Time series operators match a sequential reference implementation regardless of partitioning."""

from collections import defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from sensorweave.functions.times import DAY, HOUR
from sensorweave.operators.resampling import (
    as_of_join,
    forward_fill_hours,
    resample,
    trailing_mean,
)
from sensorweave.operators.sessions import sessionize, merge_spans, find_gaps
from sensorweave.operators.timeline import MergeableAggregate, Timeline
from tests.building import march, table
from tests.comparing import assert_same_rows, sorted_rows

SCHEMA = "key string, timestamp timestamp_ntz, value double"


def _random_rows(seed: int) -> list[tuple]:
    rng = Random(seed)
    timestamps = [
        march(8, quarter / 4, rng.choice([0, 0, -1, 1]))
        for quarter in range(4 * 24 * 4)
    ]
    counts = {"dense": 400, "sparse": 25, "single": 1}
    return [
        (key, ts, float(rng.choice([0, 1, 1, 1, 1, 1, 2])))
        for key, count in counts.items()
        for ts in rng.choices(timestamps, k=count)
    ]


ROWS = _random_rows(1)


def _instants() -> dict[str, list[tuple]]:
    """Return each key's series in time order, keeping the maximum value per timestamp."""
    max_values = defaultdict(dict)
    for key, ts, value in sorted(ROWS):
        max_values[key][ts] = value
    return {key: list(values.items()) for key, values in max_values.items()}


@pytest.fixture(params=["spark", "splitting_spark"])
def rows(request):
    return table(request.getfixturevalue(request.param), SCHEMA, ROWS)


@pytest.fixture
def timeline(rows):
    return Timeline(rows, ["key"], F.max("value").alias("value"))


def test_lead_and_lag_cross_slice_boundaries(timeline):
    expected = sorted(
        (key, a, b)
        for key, series in _instants().items()
        for (a, _), (b, _) in pairwise(series)
    )
    lead_df = timeline.with_next("timestamp").select(
        "key", "timestamp", F.expr("next.timestamp AS other")
    )
    lag_df = timeline.with_previous("timestamp").select(
        "key", F.expr("previous.timestamp AS other"), "timestamp"
    )
    for actual in map(sorted_rows, (lead_df, lag_df)):
        assert [row for row in actual if None not in row] == expected
        assert len(actual) == len(expected) + len(_instants())


def test_cumulative_aggregates_cover_all_preceding_and_following_rows(timeline):
    cumulative_df = timeline.with_folds(
        before={"so_far": MergeableAggregate.total("value")},
        after={"to_come": MergeableAggregate.highest("value")},
    )
    assert sorted_rows(cumulative_df) == [
        (
            key,
            ts,
            value,
            sum(v for _, v in series[:n]),
            max((v for _, v in series[n + 1 :]), default=None),
        )
        for key, series in _instants().items()
        for n, (ts, value) in enumerate(series)
    ]


@pytest.mark.parametrize("max_step", [None, HOUR])
def test_runs_are_merged_across_slices(timeline, max_step):
    expected = []
    for key, series in _instants().items():
        runs = [[series[0]]]
        for (prev_ts, prev_value), (ts, value) in pairwise(series):
            if (prev_value > 0) != (value > 0) or ts - prev_ts > (
                max_step or timedelta.max
            ):
                runs.append([])
            runs[-1].append((ts, value))
        for run, next_run in pairwise([*runs, [(None, None)]]):
            min_value = min(value for _, value in run)
            expected.append(
                (
                    key,
                    min_value > 0,
                    run[0][0],
                    run[-1][0],
                    len(run),
                    min_value,
                    next_run[0][0],
                )
            )
    actual_df = timeline.runs(
        F.col("value") > 0, "value", keep=F.col("instants") != 2, max_step=max_step
    )
    assert sorted_rows(actual_df) == sorted(run for run in expected if run[4] != 2)


@pytest.mark.parametrize("span", [DAY, 5 * HOUR, 2 * DAY])
def test_trailing_mean_excludes_window_start(rows, span):
    expected = []
    for key, window_end in {row[:2] for row in ROWS}:
        window = [
            value
            for row_key, ts, value in ROWS
            if row_key == key and window_end - span < ts <= window_end
        ]
        expected.append((key, window_end, len(window), fmean(window)))
    schema = "key string, timestamp timestamp_ntz, readings bigint, mean double"
    assert_same_rows(
        trailing_mean(rows, ["key"], "value", span),
        table(rows.sparkSession, schema, expected),
    )


def test_outlier_outside_window_does_not_affect_trailing_mean(spark):
    rows = table(
        spark,
        SCHEMA,
        [
            ("a", march(8, 1), 1e300),
            ("a", march(8, 20), 0.25),
            ("a", march(9, 2), 0.75),
        ],
    )
    assert sorted_rows(trailing_mean(rows, ["key"], "value", DAY))[-1] == (
        "a",
        march(9, 2),
        2,
        0.5,
    )


def test_as_of_join_preserves_all_left_rows(rows):
    left_rows = [row[:2] for row in _random_rows(2)] + [
        ("unknown", march(9)),
        (None, march(9)),
    ]
    series_by_key, expected = _instants(), []
    for key, ts in left_rows:
        candidates = [
            point
            for point in series_by_key.get(key, [])
            if ts - 2 * HOUR <= point[0] <= ts
        ]
        expected.append((key, ts, *max(candidates, default=(None, None))))
    left_df = table(rows.sparkSession, "key string, timestamp timestamp_ntz", left_rows)
    joined_df = as_of_join(left_df, rows, ["key"], "value", within=2 * HOUR)
    assert_same_rows(
        joined_df.selectExpr("key", "timestamp AS asked", "known.*"),
        table(
            rows.sparkSession,
            "key string, asked timestamp_ntz, timestamp timestamp_ntz, value double",
            expected,
        ),
    )


def test_resample_interpolates_only_short_gaps(spark):
    series = [(0.5, 0.0), (2, 2.0), (2, 4.0), (4, 5.0), (6.25, 9.0)]
    rows = table(
        spark,
        SCHEMA,
        [("a", march(9, hour), value) for hour, value in series]
        + [("b", march(9, 0.5), 1.0)],
    )
    assert sorted_rows(
        resample(rows, ["key"], "value", step=HOUR, max_gap=2 * HOUR)
    ) == [
        ("a", march(9, 1), 1.0, "interpolated"),
        ("a", march(9, 2), 3.0, "observed"),
        ("a", march(9, 3), 4.0, "interpolated"),
        ("a", march(9, 4), 5.0, "observed"),
        ("a", march(9, 5), None, "gap"),
        ("a", march(9, 6), None, "gap"),
    ]


def test_forward_fill_splits_duration_at_midnight(spark):
    rows = table(spark, SCHEMA, [("a", march(8, 22), 1.0), ("a", march(9, 23), 2.0)])
    filled_df = forward_fill_hours(
        Timeline(rows, ["key"], F.max("value").alias("value")),
        at_most=6 * HOUR,
        last=HOUR,
    )
    assert sorted_rows(filled_df.select("value", F.day("reading_date"), "hours")) == [
        (1, 8, 2),
        (1, 9, 4),
        (2, 9, 1),
    ]


def test_session_boundaries_match_gaps(rows):
    gaps = [
        (key, a, b)
        for key, series in _instants().items()
        for (a, _), (b, _) in pairwise(series)
        if b - a > HOUR
    ]
    assert sorted_rows(find_gaps(rows, ["key"], HOUR)) == gaps

    partials = [
        sessionize(rows.where(predicate), ["key"], HOUR)
        for predicate in ("value = 1", "value <> 1")
    ]
    sessions = sorted_rows(
        merge_spans(
            merge_spans(partials[0], ["key"], HOUR).union(partials[1]), ["key"], HOUR
        )
    )
    assert [
        (prev[0], prev[2], curr[1])
        for prev, curr in pairwise(sessions)
        if prev[0] == curr[0]
    ] == gaps
