"""Append and merge sinks recover from a failure at any point during a write."""

from types import SimpleNamespace

import pytest

from sensorweave import workspace
from sensorweave.sources.sinks import (
    AppendTable,
    BufferedTable,
    MergeTable,
    replace_table,
)
from tests.building import table
from tests.comparing import sorted_rows
from tests.stopping import stop_before_mark

SCHEMA = "part string, n bigint"


def _add(stored, changes):
    """Sum `n` per partition. Deliberately not idempotent, so a merge applied twice is detectable."""
    return stored.unionByName(changes).groupBy("part").sum("n").toDF("part", "n")


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: MergeTable(spark, str(tmp_path / "totals"), SCHEMA, "part")


@pytest.fixture
def merge(spark, open_table):
    return lambda batch_id, *rows: open_table().merge(
        table(spark, SCHEMA, rows), _add, number=batch_id
    )


def test_merge_rewrites_only_affected_partitions(open_table, merge, tmp_path):
    merge(0, ("a", 1), ("b", 1))
    original_files = set(tmp_path.glob("totals/part=a/*"))
    merge(1, ("b", 2), ("c", 2))
    merge(1, ("b", 2), ("c", 2))
    merge(2)
    assert sorted_rows(open_table().read()) == [("a", 1), ("b", 3), ("c", 2)]
    assert set(tmp_path.glob("totals/part=a/*")) == original_files
    assert open_table().next_number() == 3


@pytest.mark.parametrize("mark", ["merged-0", "created"])
def test_interrupted_first_merge_leaves_table_empty(open_table, merge, mark):
    with stop_before_mark(mark):
        merge(0, ("stale", 1))
    assert sorted_rows(open_table().read()) == []
    merge(0, ("a", 1))
    assert sorted_rows(open_table().read()) == [("a", 1)]


@pytest.mark.parametrize("mark", ["staged-1", "merged-1"])
def test_retried_merge_is_applied_exactly_once(open_table, merge, mark):
    merge(0, ("a", 1))
    with stop_before_mark(mark):
        merge(1, ("a", 2))
    merge(1, ("a", 2))
    assert sorted_rows(open_table().read()) == [("a", 3)]


def test_recovers_partition_corrupted_during_overwrite(open_table, merge, tmp_path):
    merge(0, ("a", 1), ("b", 1))
    with stop_before_mark("merged-1"):
        merge(1, ("a", 2))
    for data_file in tmp_path.glob("totals/part=a/*.parquet"):
        data_file.write_bytes(b"")
    assert sorted_rows(open_table().read()) == [("a", 3), ("b", 1)]


def test_replace_clears_partitions_missing_from_input(spark, open_table, merge):
    merge(0, ("http://example.org/a#b c+d%20", 1), ("kept", 1))
    open_table().replace(table(spark, SCHEMA, [("kept", 5)]))
    assert sorted_rows(open_table().read()) == [("kept", 5)]
    open_table().replace(table(spark, SCHEMA, []))
    assert sorted_rows(open_table().read()) == []


def test_merge_rejects_overwriting_unread_partitions(spark, open_table, merge):
    merge(0, ("a", 1), ("b", 1))
    with pytest.raises(ValueError, match=r"has not read: \['b'\]"):
        open_table().merge(table(spark, SCHEMA, [("b", 9)]), _add, scope=lambda: ["a"])
    assert sorted_rows(open_table().read()) == [("a", 1), ("b", 1)]


@pytest.mark.parametrize(
    "mark", ["added-1", "added-2", "staged-2", "merged-2", "added-3"]
)
def test_buffered_batches_are_applied_exactly_once_after_restart(spark, tmp_path, mark):
    def run_job():
        totals = BufferedTable(spark, str(tmp_path / "totals"), SCHEMA, "part", _add)
        for batch_id, rows in enumerate(
            [[("a", 1), ("b c/d%", 1)], [("b c/d%", 2)], [("new", 4)], [("a", 8)]]
        ):
            totals.add(table(spark, SCHEMA, rows), batch_id)
            if batch_id == 2:
                totals.compact()
        return totals

    with stop_before_mark(mark):
        run_job()
    assert sorted_rows(run_job().read()) == [("a", 9), ("b c/d%", 3), ("new", 4)]


def test_reopened_table_keeps_original_bucket_count(spark, tmp_path):
    BufferedTable(spark, str(tmp_path / "totals"), SCHEMA, "part", _add, buckets=3).add(
        table(spark, SCHEMA, [])
    )
    bucket = BufferedTable(
        spark, str(tmp_path / "totals"), SCHEMA, "part", _add, buckets=50
    ).bucket_of("id")
    assert spark.range(100).select(bucket).distinct().count() == 3


def test_retried_append_overwrites_previous_attempt(spark, tmp_path):
    log = AppendTable(spark, str(tmp_path / "log"), SCHEMA)
    assert sorted_rows(log.read()) == []
    for batch_id, row in [(0, ("a", 1)), (1, ("first try", 2)), (1, ("b", 2))]:
        log.write(table(spark, SCHEMA, [row]), batch_id)
    assert sorted_rows(log.read()) == [("a", 1, 0), ("b", 2, 1)]
    assert sorted_rows(log.before(1)) == [("a", 1)]


def test_sinks_do_not_overwrite_files_from_other_writers(spark, tmp_path):
    df = table(spark, SCHEMA, [("a", 1)])
    external_path = str(tmp_path / "foreign")
    plain_path = str(tmp_path / "plain")
    df.write.parquet(external_path)
    replace_table(df, plain_path)
    for write in (
        lambda: replace_table(df.limit(0), external_path),
        lambda: AppendTable(spark, external_path, SCHEMA).write(df, 0),
        lambda: MergeTable(spark, external_path, SCHEMA, "part").replace(df.limit(0)),
        lambda: MergeTable(spark, plain_path, SCHEMA, "part").replace(df.limit(0)),
    ):
        with pytest.raises(FileExistsError, match="did not write"):
            write()
    assert sorted_rows(spark.read.parquet(external_path, plain_path)) == [("a", 1)] * 2


def _fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    session = _fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.new_scratch_path(session, "paths").startswith(
        "hdfs:///shared/paths-"
    )


def test_local_session_without_checkpoint_dir_uses_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        workspace.get_shared_folder(session)
        == workspace.get_shared_folder(session)
        == str(next(tmp_path.iterdir()))
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(_fake_cluster_session({}), "paths")
