"""Tests for the size limits on text batches passed to Python workers."""

from sensorweave.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    SLICE_BYTES,
    map_batches,
    map_column,
)


def _make_large_texts(session):
    return session.range(0, 1_000, numPartitions=1).selectExpr(
        "repeat('x', 10000) AS text"
    )


def test_batch_and_slice_sizes_are_bounded(spark):
    texts = _make_large_texts(spark.newSession())
    batch_sizes = map_batches(
        texts,
        lambda batches: ({"bytes": batch.nbytes} for batch in batches),
        "bytes long",
    )
    slice_sizes = map_column(
        texts, "text", lambda values: [[values.nbytes] * len(values)], "bytes long"
    )
    assert max(row.bytes for row in batch_sizes.collect()) < 1.01 * BATCH_BYTES
    assert max(row.bytes for row in slice_sizes.collect()) < 1.01 * SLICE_BYTES


def test_preserves_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    map_column(
        _make_large_texts(session), "text", lambda values: [values], "copy string"
    )
    assert session.conf.get(BATCH_BYTES_SETTING) == "32m"
