"""Skew handling distributes hot keys across tasks without changing results."""

import statistics
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from sensorweave.graph import DeliveredGraph, Triple, Var
from sensorweave.operators import skew
from sensorweave.operators.lookups import lookup_rows
from sensorweave.operators.ranking import exact_median, latest_by, top_per_group
from sensorweave.operators.timeline import Timeline
from tests.building import table
from tests.comparing import assert_same_rows, to_tuples, sorted_rows


@pytest.fixture
def facts(splitting_spark):
    keys = ["hot"] * 300 + [None] * 20 + [f"cold{n}" for n in range(80)]
    return table(
        splitting_spark,
        "key string, n int",
        [(key, n % 250) for n, key in enumerate(keys)],
    )


@pytest.fixture
def context(splitting_spark):
    rows = [
        ("hot", "a"),
        ("hot", "a"),
        ("hot", "b"),
        ("cold1", "c"),
        ("absent", "d"),
        (None, "e"),
    ]
    return table(splitting_spark, "key string, tag string", rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, context, how):
    assert_same_rows(
        skew.salted_join(facts, context, ["key"], how), facts.join(context, "key", how)
    )


def test_hot_keys_over_limit_are_joined_without_salting(facts, context, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    monkeypatch.setattr(skew, "MAX_PIECES", 2)
    assert to_tuples(skew.find_hot_keys(facts, ["key"])) == [("hot", 2)]
    assert_same_rows(
        skew.salted_join(facts, context, ["key"], "left"),
        facts.join(context, "key", "left"),
    )


@pytest.mark.parametrize(
    "content", ["id", "id div 10000"], ids=["distinct rows", "exact copies"]
)
def test_salted_join_distributes_hot_key_across_partitions(spark, content):
    session = spark.newSession()
    session.conf.set(skew.ROWS_PER_GROUP_SETTING, "100")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts = session.range(0, 10_000, numPartitions=100).selectExpr(
        "if(id < 0, 'cold', 'hot') AS key", content
    )
    joined_df = skew.salted_join(
        facts, table(session, "key string", [("hot",)]), ["key"]
    )
    rows_per_partition = Counter(to_tuples(joined_df.select(F.spark_partition_id())))
    assert rows_per_partition.total() == 10_000
    assert max(rows_per_partition.values()) < 4_000


def test_graph_pattern_supports_aqe_skew_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    triples = table(
        session,
        "context_triples",
        [(str(n), "in", "0", "iri", None) for n in range(5_000)],
    )
    matches = DeliveredGraph(triples).match(
        Triple(Var("a"), "in", Var("b")), Triple(Var("b"), "in", Var("c"))
    )
    assert len(matches.collect()) == 5_000
    matches.explain()
    assert "skew=true" in capsys.readouterr().out


def test_broadcast_join_skips_hot_key_detection(spark, explain):
    assert "Aggregate" not in explain(
        skew.salted_join(spark.range(10**9), spark.range(10), ["id"])
    )


def test_timeline_distributes_dense_series_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(skew.ROWS_PER_GROUP_SETTING, "100")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    one_day_df = session.range(8_640).selectExpr(
        "'hot' AS key",
        "TIMESTAMP_NTZ '2025-03-09 00:00:00' + id * INTERVAL 10 SECONDS AS timestamp",
    )
    with_next_df = Timeline(one_day_df, ["key"], F.count("*").alias("rows")).with_next(
        "rows"
    )
    rows_per_partition = Counter(to_tuples(with_next_df.select(F.spark_partition_id())))
    assert rows_per_partition.total() == 8_640
    assert max(rows_per_partition.values()) < 3_500


def test_salted_join_rejects_full_outer_join(facts, context):
    with pytest.raises(ValueError, match="repeated context rows"):
        skew.salted_join(facts, context, ["key"], "full")


def test_duplicates_are_numbered_consecutively(splitting_spark):
    counts = {None: 2, "one": 1, "three": 3, "four": 4, "many": 11}
    df = table(
        splitting_spark,
        "key string",
        [(key,) for key, count in counts.items() for _ in range(count)],
    )
    expected = Counter(
        (key, n + 1) for key, count in counts.items() for n in range(count)
    )
    assert Counter(to_tuples(skew.number_duplicates(df, "copy"))) == expected


def test_oversized_lookup_raises_instead_of_truncating(spark):
    assert len(lookup_rows(spark.range(5), limit=5)) == 5
    with pytest.raises(ValueError, match="more than 5 rows"):
        lookup_rows(spark.range(6), limit=5)


def test_latest_by_returns_entire_latest_row(spark):
    df = table(
        spark,
        "value int, key string, version int",
        [(9, "a", 1), (None, "a", 2), (7, "a", None)],
    )
    assert to_tuples(latest_by(df, ["key"], ["version"])) == [(None, "a", 2)]


def test_top_per_group_returns_top_n_rows_with_rank(spark):
    df = table(spark, "key string, n int", [("a", 1), ("a", 3), ("a", 2), ("b", 5)])
    assert sorted_rows(top_per_group(df, ["key"], [F.desc("n")], 2)) == [
        ("a", 2, 2),
        ("a", 3, 1),
        ("b", 5, 1),
    ]


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_medians_are_exact(request, session):
    rng = Random(1)
    tenths = {
        size: [rng.randrange(-9, 9) for _ in range(size)] for size in range(1, 40)
    }
    rows = [
        (size, value / 10) for size, values in tenths.items() for value in values
    ] + [(1, None), (0, None)]
    medians = exact_median(
        table(request.getfixturevalue(session), "key int, x double", rows), ["key"], "x"
    )
    assert sorted_rows(medians) == [
        (size, statistics.median(values) / 10, size, min(values) / 10, max(values) / 10)
        for size, values in tenths.items()
    ]


def test_hot_key_condition_classifies_all_rows_including_null_keys(facts):
    is_hot = skew.hot_key_condition(facts, ["key"])
    assert Counter(to_tuples(facts.where(is_hot).select("key"))) == {
        ("hot",): 300,
        (None,): 20,
    }
    assert facts.where(~is_hot).count() == 80


def test_uniformly_distributed_keys_are_not_hot(splitting_spark, monkeypatch, explain):
    monkeypatch.setattr(skew, "_COUNTED_SLOTS", 1)
    df = splitting_spark.range(1_000)
    assert "Range" not in explain(df.where(skew.hot_key_condition(df, ["id"])))
