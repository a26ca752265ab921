"""Test that column functions match Python at full numeric and timestamp precision."""

import math
import struct
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from sensorweave.functions import names, numbers, times
from tests.building import march, table
from tests.comparing import to_tuples, sorted_rows


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on a list of values loaded as column ``x``."""

    def evaluate_expression(expression, data_type, values):
        return [
            result
            for (result,) in to_tuples(
                table(spark, f"x {data_type}", zip(values)).select(expression)
            )
        ]

    return evaluate_expression


@pytest.mark.parametrize(
    ("digits", "values"),
    [
        (1, [tenths / 10 / 6 for tenths in range(-2000, 2001)]),
        (
            4,
            [
                base + n / 100_000
                for base in (-70, 0, 12, 64)
                for n in range(-995, 1000, 10)
            ],
        ),
        (0, [0.5, 1.5, -2.5, 0.49999999999999994, -0.0, 1e300, math.inf]),
    ],
)
def test_round_binary_matches_python_round(evaluate, digits, values):
    rounded = evaluate(numbers.round_binary("x", digits), "double", values)
    assert list(map(repr, rounded)) == [repr(round(value, digits)) for value in values]


def test_plain_decimal_returns_shortest_round_trip_string(evaluate):
    rng = Random(1)
    random_doubles = (struct.unpack("d", rng.randbytes(8))[0] for _ in range(1000))
    values = [
        0.0,
        1.0,
        -100.0,
        1e7,
        1e-5,
        -2e-3,
        2e23,
        1e23,
        5e-324,
        0.1 + 0.2,
        2.0**-44,
        1.7976931348623157e308,
    ]
    values += [rng.uniform(-180, 180) for _ in range(1000)] + [
        x for x in random_doubles if math.isfinite(x)
    ]
    for value, text in zip(
        values, evaluate(numbers.plain_decimal("x"), "double", values)
    ):
        shortest = format(Decimal(repr(value)), "f")
        assert float(text) == value
        assert len(text) == len(shortest if "." in shortest else f"{shortest}.0")
        assert len(text.replace(".", "").strip("-0")) == len(
            shortest.replace(".", "").strip("-0")
        )


def test_rounded_mean_uses_decimal_arithmetic(spark):
    groups = {
        "half": [0.1, 0.2],
        "minus": [-0.2, -0.3],
        "sum": [0.1] * 9 + [0.6],
        "huge": [1e300, 3e300],
    }
    groups |= {
        "none": [None],
        "long": [0.14999, 0.15, 0.15001],
        "below": [0.14999999999999, 0.15],
    }
    df = table(
        spark,
        "key string, x double",
        [(key, x) for key, values in groups.items() for x in values],
    )
    means = dict(sorted_rows(df.groupBy("key").agg(numbers.rounded_mean("x", 1))))
    assert means == {
        "half": 0.2,
        "minus": -0.3,
        "sum": 0.2,
        "huge": 2e300,
        "none": None,
        "long": 0.2,
        "below": 0.1,
    }


def test_exceeds_tolerance_is_false_at_boundary(evaluate):
    assert 16.1 - 6.1 > 10
    exceeded = evaluate(
        numbers.exceeds_tolerance("x", F.lit(6.1), 10),
        "double",
        [16.1, -3.9, 16.1000000001, 1e300],
    )
    assert exceeded == [False, False, True, True]


def test_is_finite_rejects_nan_and_infinity(evaluate):
    values = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(numbers.is_finite("x"), "double", values) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_timestamps_in_dst_gap_are_not_shifted(evaluate):
    timestamps = [march(9, 2.5), march(9, 3, -1), datetime(1969, 12, 31, 23, 59)]
    floored = evaluate(times.floor_time("x", times.HOUR), "timestamp_ntz", timestamps)
    assert floored == [march(9, 2), march(9, 2), datetime(1969, 12, 31, 23)]
    assert evaluate(
        times.hours_between(times.time_literal(march(9)), "x"),
        "timestamp_ntz",
        timestamps[:1],
    ) == [2.5]


def test_timezone_aware_datetime_is_converted_to_utc():
    assert (
        times.format_utc(datetime(2025, 3, 9, 1, tzinfo=timezone(timedelta(hours=2))))
        == "2025-03-08 23:00:00"
    )


@pytest.mark.parametrize(
    "step", [timedelta(0), timedelta(milliseconds=1500), timedelta(hours=-1)]
)
def test_floor_time_requires_positive_whole_second_interval(step):
    with pytest.raises(ValueError, match="whole seconds"):
        times.floor_time("x", step)


def test_case_conversion_handles_ascii_and_non_ascii(evaluate):
    texts = ["COASTAL", " inland  VALLEY ", "o'neil-s 2ND", "ØDE øy", "", None]
    assert evaluate(names.lower_case("x"), "string", texts) == [
        text and text.lower() for text in texts
    ]
    title_cased = ["Coastal", " Inland  Valley ", "O'neil-s 2nd", "Øde Øy", "", None]
    assert evaluate(names.title_case("x"), "string", texts) == title_cased


def test_build_iri_does_not_escape_and_propagates_nulls(evaluate):
    assert evaluate(names.build_iri("urn:", "x"), "string", ["Indre Åby", None]) == [
        "urn:Indre Åby",
        None,
    ]


def test_expand_name_expands_only_declared_prefixes(evaluate):
    inputs = ["wx:a:b", "wx:", "wx", "WX:a", "http://x/y", ":a"]
    expanded = evaluate(
        names.expand_name("x", {"wx": "urn:wx/", "": "urn:base/"}), "string", inputs
    )
    assert expanded == [
        "urn:wx/a:b",
        "urn:wx/",
        "wx",
        "WX:a",
        "http://x/y",
        "urn:base/a",
    ]
    assert evaluate(names.expand_name("x", {}), "string", inputs) == inputs
