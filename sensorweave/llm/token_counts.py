"""Map-side token counting using a lookup table of token counts per pre-token."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorweave.llm.batches import (
    WorkerSingleton,
    flatten_bytes,
    map_column,
    map_in_arrow,
    slice_batch,
    segment_sums,
)
from sensorweave.llm.pretokens import ID_TYPE, PretokenEncoder, load_tokenizer_json
from sensorweave.llm.words import HASH_MULTIPLIER

# Each slot stores the full pre-token and its length in two 64-bit words, so hash collisions cannot cause false hits.
KEY_BYTES = 15
SLOT = np.dtype([("low", "<u8"), ("high", "<u8"), ("tokens", "u1")])

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, *, table: np.ndarray | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text, without adding special tokens.

    Frequent pre-tokens are looked up in a broadcast ``table`` from ``build_token_count_table``. Misses are encoded
    using each worker's cache. Counting requires no shuffle, and the table affects only speed, never the results.

    Null text is treated as empty. Returns one row per input row, including duplicates and rows with a null ID.
    Empty input returns no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    broadcast_table = spark.sparkContext.broadcast(
        build_token_count_table(docs, tokenizer_file) if table is None else table
    )
    encoder = WorkerSingleton(
        spark, PretokenEncoder, load_tokenizer_json(tokenizer_file)
    )

    def count_batch_tokens(texts: pa.Array) -> list[np.ndarray]:
        pretokens, offsets = encoder.get().split(texts)
        token_counts = lookup_token_counts(broadcast_table.value, pretokens.dictionary)
        miss_indices = np.flatnonzero(token_counts < 0)
        token_counts[miss_indices] = _token_lengths(
            encoder.get(), pretokens.dictionary.take(miss_indices)
        )
        return [segment_sums(token_counts[pretokens.indices.to_numpy()], offsets)]

    texts = docs.selectExpr(
        "doc_id", "bigint(coalesce(octet_length(text), 0)) AS n_bytes", "text"
    )
    return map_column(texts, "text", count_batch_tokens, "n_tokens long")


def build_token_count_table(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    slots: int = 1 << 19,
    summary_entries: int = 1 << 18
) -> np.ndarray:
    """Build a hash table of token counts for frequent pre-tokens, using 17 bytes per slot regardless of the corpus.

    Frequencies are estimated from the full text of all documents. Each task keeps a summary of at most
    ``summary_entries`` pre-tokens, and only the summaries are merged. They retain every pre-token with a relative
    frequency of at least ``1 / summary_entries``. Each pre-token maps to one slot, and collisions are resolved by
    keeping the one with the highest merged count, so a lookup is a single probe.
    """
    tokenizer_json = load_tokenizer_json(tokenizer_file)
    table = np.zeros(slots, SLOT)
    encoder = WorkerSingleton(docs.sparkSession, PretokenEncoder, tokenizer_json)

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = pa.schema(
            {"pretoken": pa.binary(), "count": pa.int64()}
        ).empty_table()
        for chunk in (
            chunk for batch in batches for chunk in slice_batch(batch, "text")
        ):
            summary = _update_frequency_summary(
                summary, encoder.get().split(chunk["text"])[0], summary_entries
            )
        for batch in summary.to_batches():
            yield batch.append_column(
                "slot", pa.array(_keys(batch["pretoken"], slots)[2])
            )

    top_pretokens = (
        map_in_arrow(
            docs.select("text"),
            summarize_partition,
            StructType.fromDDL("pretoken binary, count long, slot long"),
        )
        .groupBy("slot", "pretoken")
        .agg(F.sum("count").alias("count"))
        .groupBy("slot")
        .agg(F.max(F.struct("count", "pretoken"))["pretoken"].alias("pretoken"))
        .toArrow()["pretoken"]
        .combine_chunks()
    )
    low, high, slot_indices = _keys(top_pretokens, slots)
    table["low"][slot_indices], table["high"][slot_indices] = low, high
    table["tokens"][slot_indices] = _token_lengths(
        PretokenEncoder(tokenizer_json), top_pretokens
    )
    return table


def lookup_token_counts(table: np.ndarray, pretokens: pa.Array) -> np.ndarray:
    """Return the token count of each pre-token, or -1 if it is not in the table."""
    low, high, slot_indices = _keys(pretokens, len(table))
    entries = table.take(slot_indices)
    return np.where(
        (entries["low"] == low) & (entries["high"] == high),
        entries["tokens"].astype(np.int64),
        -1,
    )


def _update_frequency_summary(
    summary: pa.Table, pretokens: pa.DictionaryArray, max_entries: int
) -> pa.Table:
    """Add pre-tokens that fit in a slot, then decrement all counts until at most ``max_entries`` remain (Misra-Gries)."""
    counts = np.bincount(pretokens.indices.to_numpy())
    batch_counts = pa.table(
        [pretokens.dictionary.cast(pa.binary()), counts], schema=summary.schema
    )
    eligible = batch_counts.filter(
        pc.less_equal(pc.binary_length(batch_counts["pretoken"]), KEY_BYTES)
    )
    grouped = pa.concat_tables([summary, eligible]).group_by(
        "pretoken", use_threads=False
    )
    aggregated = grouped.aggregate([("count", "sum")])
    totals = aggregated["count_sum"].to_numpy()
    if len(totals) > max_entries:
        totals = totals - np.partition(totals, -max_entries - 1)[-max_entries - 1]
    return pa.table([aggregated["pretoken"], totals], schema=summary.schema).filter(
        totals > 0
    )


def _keys(pretokens: pa.Array, slots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack each pre-token's first 15 bytes and length into two 64-bit words, and return them with its slot index.

    Pre-tokens longer than 15 bytes never match a stored key.
    """
    data, offsets = flatten_bytes(pretokens)
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), KEY_BYTES + 1)
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    low = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    high = (
        uint64_view[starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 7)]
        | lengths.astype(np.uint64) << 56
    )
    hashes = low * HASH_MULTIPLIER + high
    return (
        low,
        high,
        (((hashes ^ hashes >> 32) * HASH_MULTIPLIER >> 32) % slots).astype(np.int64),
    )


def _token_lengths(encoder: PretokenEncoder, pretokens: pa.Array) -> np.ndarray:
    return pc.binary_length(encoder.ids_of(pretokens)).to_numpy() // ID_TYPE.itemsize
