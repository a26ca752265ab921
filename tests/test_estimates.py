"""Tests that sketches and compressed series stay within their stated error bounds."""

from datetime import date

import pytest

from sensorweave import queries
from sensorweave.equivalent_sql import load_sql
from sensorweave.plans.equipment.activity import DailyActivity
from tests.building import march, table
from tests.comparing import to_tuples, run_sql

# For each query, SQL that selects the rows where its result is incorrect or missing.
VIOLATION_QUERIES = {
    "approx_reading_quantiles": f"""
        WITH exact AS (
            SELECT municipality AS muni_name, resource, list(value) AS all_values, count(*) AS n
            FROM ({load_sql("measurement_points")}) JOIN ({load_sql("complete_stations")}) USING (station_id)
            GROUP BY ALL
        ),
        estimates AS (SELECT *, unnest([0.05, 0.5, 0.95]) AS q, unnest([p05, p50, p95]) AS estimate FROM result)
        SELECT muni_name, resource FROM exact FULL JOIN estimates USING (muni_name, resource)
        WHERE (points = n AND p05 <= p50 AND p50 <= p95 AND list_contains(all_values, estimate)
               AND len([v FOR v IN all_values IF v < estimate]) <= (q + 0.01) * n + 1
               AND len([v FOR v IN all_values IF v <= estimate]) >= (q - 0.01) * n - 1) IS NOT TRUE""",
    "approx_graph_profile": """
        WITH exact AS (
            SELECT p, o_type, count(*) AS n, count(DISTINCT s) AS s, count(DISTINCT o) AS o
            FROM context_triples WHERE s IS NOT NULL AND o IS NOT NULL GROUP BY ALL
        )
        FROM exact FULL JOIN result USING (p, o_type)
        WHERE (row_count = n AND abs(subjects - s) <= greatest(2, s / 20)
               AND abs(objects - o) <= greatest(2, o / 20)) IS NOT TRUE""",
    "approx_active_series": """
        WITH dated AS (SELECT resource, id, timestamp::DATE AS day FROM series_points WHERE isfinite(value)),
        exact AS (
            SELECT resource, reading_date, count(*) FILTER (day = reading_date) AS n,
                   count(DISTINCT id) FILTER (day = reading_date) AS on_day, count(DISTINCT id) AS in_week
            FROM (SELECT DISTINCT resource, day AS reading_date FROM dated) JOIN dated USING (resource)
            WHERE day BETWEEN reading_date - 6 AND reading_date
            GROUP BY ALL
        )
        FROM exact FULL JOIN result USING (resource, reading_date)
        WHERE (points = n AND abs(active_day - on_day) <= greatest(2, on_day / 20)
               AND abs(active_week - in_week) <= greatest(2, in_week / 20)) IS NOT TRUE""",
    "series_compression": """
        FROM (SELECT station_id, timestamp, max(temperature) AS actual FROM measurements GROUP BY ALL)
        ASOF LEFT JOIN result USING (station_id, timestamp)
        WHERE (abs(actual - temperature) <= 1) IS NOT TRUE""",
}


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", VIOLATION_QUERIES)
def test_estimates_are_within_error_bounds(request, spark, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert (
        to_tuples(
            run_sql(
                data_dir,
                VIOLATION_QUERIES[name],
                result=getattr(queries, name)(spark, data_dir),
            )
        )
        == []
    )


def test_daily_summaries_support_date_range_queries(spark, tmp_path):
    def make_points(*id_day_pairs):
        rows = [("volt", series_id, march(day)) for series_id, day in id_day_pairs]
        return table(spark, "resource string, id string, timestamp timestamp_ntz", rows)

    activity = DailyActivity(spark, str(tmp_path))
    activity.summarise(make_points(("a", 8), ("", 8), ("a", 9), ("early", 7)))
    activity.summarise(make_points(("a", 9), ("c", 9), ("late", 20)))
    assert to_tuples(activity.between(date(2025, 3, 8), date(2025, 3, 19))) == [
        ("volt", 4, 3)
    ]
