"""Test that nearest-neighbour search returns exact results regardless of point density."""

from random import Random

from sensorweave import queries
from sensorweave.equivalent_sql import get_query_sql
from sensorweave.operators.neighbours import nearest_neighbours
from tests.building import station, table, write_tables
from tests.comparing import assert_same_rows, run_sql, sorted_rows


def test_nearest_stations_match_brute_force_across_densities(spark, tmp_path):
    rng, positions = Random(1), [(60.0, 10.0)] * 300
    for latitude, longitude in ((60, 10), (0, 0), (-33, 180), (89, -40)):
        for spread in (1e-6, 1e-5, 1e-3, 0.1, 0.9):
            positions += [
                (
                    latitude + rng.uniform(-spread, spread),
                    longitude + rng.uniform(-spread, spread),
                )
                for _ in range(40)
            ]
    rng.shuffle(positions)
    station_rows = [
        station(f"S{n}", latitude=lat, longitude=lon)
        for n, (lat, lon) in enumerate(positions)
    ]
    data_dir = write_tables(tmp_path, stations=station_rows)
    assert_same_rows(
        queries.nearest_stations(spark, data_dir),
        run_sql(data_dir, get_query_sql(queries.nearest_stations)),
    )


def test_distance_limit_applies_after_rounding(spark):
    degrees_per_metre = 1 / 111_194.926_644_558_73
    points = [
        ("a", 0.0, 0.0),
        ("b", 1000.4 * degrees_per_metre, 0.0),
        ("c", -1000.6 * degrees_per_metre, 0.0),
    ]
    nearest_df = nearest_neighbours(
        table(spark, "id string, latitude double, longitude double", points), 3, 1000
    )
    assert sorted_rows(nearest_df) == [("a", 1, "b", 1000), ("b", 1, "a", 1000)]
