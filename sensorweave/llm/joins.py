"""Join per-document results back to the corpus, using a Bloom filter to avoid shuffling unmatched documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Bloom filter has at most 2^20 rows of two longs, regardless of data size. As it saturates, more false
# positives reach the exact join that follows, but the results are unaffected.
FILTER_BITS = 1 << 26


def document_key(*columns: str) -> Column:
    """Build the join ``key`` from the document id and a hash of the text and any additional ``columns``.

    The key is never null, and it distinguishes different rows with duplicate or null ids.
    """
    return F.struct(F.col("doc_id"), F.hash("text", *columns).alias("content")).alias(
        "key"
    )


def digest(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches on ``key`` against the materialized ``keys_df``."""
    bit_index = f"pmod(xxhash64({key}), {FILTER_BITS})"
    word_index = F.expr(f"{bit_index} div 64")
    bit_mask = F.expr(f"shiftleft(1L, int({bit_index} % 64))")
    bitmap = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def left_join_with_bloom_filter(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join to the materialized table ``right`` on ``key``, skipping the shuffle for definite non-matches."""
    candidates, unmatched = split_by_bloom_filter(left, right, "key")
    return candidates.join(_with_shuffle_hash_hint(right), "key", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def exclude_by_key(docs: DataFrame, key: Column, exclusions: DataFrame) -> DataFrame:
    """Anti join ``docs`` to the materialized table ``exclusions`` on ``key``, leaving the remaining rows unchanged."""
    candidates, unmatched = split_by_bloom_filter(
        docs.select(key.alias("key"), F.struct("*").alias("row")), exclusions, "key"
    )
    return (
        candidates.join(_with_shuffle_hash_hint(exclusions), "key", "left_anti")
        .unionByName(unmatched)
        .select("row.*")
    )


def _with_shuffle_hash_hint(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting the texts. This side grows with the corpus, so never broadcast it."""
    return df.hint("shuffle_hash")


def unpack_row_struct(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``columns``, replacing fields of the same name in place."""
    fields = [
        (
            columns.pop(name.lower()).alias(name.lower())
            if name.lower() in columns
            else F.col("row")[name].alias(name)
        )
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*fields, *(column.alias(name) for name, column in columns.items()))
