"""Encode text to BPE token ids and decode it, matching the tokenizers library exactly.

Ids are packed as little-endian unsigned 32-bit integers, the format that training jobs read.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorweave.llm.batches import WorkerSingleton, flatten_bytes, map_column, map_rows
from sensorweave.llm.joins import digest
from sensorweave.llm.pretokens import (
    CACHE_ENTRIES,
    ID_TYPE,
    PretokenEncoder,
    load_tokenizer_json,
)

FIRST_WINDOW_CHARS = 128
# Larger than the number of tokens that the text of any special token or contraction can span.
MIN_MATCHING_TOKENS = 24

Encoded = tuple[str, np.ndarray]


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    leaf_chars: int = 16_384,
    decoded: bool = False,
    cache_entries: int = CACHE_ENTRIES,
) -> DataFrame:
    """Tokenize each full text into ``doc_id``, ``n_tokens`` and packed ``ids``, without adding special tokens.

    Texts longer than ``leaf_chars`` are recursively split in half, possibly mid-word. The chunks are rebalanced
    across the cluster, encoded, and merged pairwise with ``merge_encodings``. Shorter texts are encoded
    without a shuffle. ``decoded`` adds the ``text`` that ``decode`` would return, computed in the same worker.
    Each worker caches up to ``cache_entries`` pre-tokens, at about 40 bytes each; this does not affect the ids.

    Null texts are encoded as empty strings. Returns one row per input row, including duplicates and rows with
    null ids; empty input yields empty output. Other columns are ignored.
    """
    codec = WorkerSingleton(
        docs.sparkSession, Codec, load_tokenizer_json(tokenizer_file), cache_entries
    )
    fields = "ids binary, text string" if decoded else "ids binary"

    def build_output(ids: pa.Array) -> list[pa.Array]:
        return [ids, codec.get().decode(ids)] if decoded else [ids]

    def split_rows(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            for position, chunk in enumerate(split_text(row["text"], leaf_chars)):
                yield row | {"position": position, "text": chunk}

    def merge_chunks(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            encodings = [
                (chunk["text"], np.frombuffer(chunk["ids"], ID_TYPE))
                for chunk in row["leaves"]
            ]
            _, ids = merge_encodings(encodings, codec.get().encode_plainly)
            values = (
                column[0].as_py() for column in build_output(pa.array([ids.tobytes()]))
            )
            yield from repeat(
                dict(zip(["ids", "text"], values), doc_id=row["doc_id"]), row["copies"]
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    is_long = F.octet_length("text") > leaf_chars
    long_texts = texts.where(is_long).withColumn("content", digest(F.col("text")))
    chunks = map_rows(
        long_texts, split_rows, "doc_id long, content binary, position int, text string"
    ).hint("rebalance")
    grouped_chunks = (
        map_column(
            chunks,
            "text",
            lambda batch: [codec.get().encode(batch)],
            "ids binary",
            keep=True,
        )
        .groupBy("doc_id", "content")
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "text", "ids"))).alias(
                "leaves"
            ),
            F.expr("count_if(position = 0) AS copies"),
        )
    )
    short_df = map_column(
        texts.where(~is_long),
        "text",
        lambda batch: build_output(codec.get().encode(batch)),
        fields,
    )
    encoded_df = short_df.union(
        map_rows(grouped_chunks, merge_chunks, f"doc_id long, {fields}")
    )
    return encoded_df.selectExpr(
        "doc_id", f"length(ids) div {ID_TYPE.itemsize} AS n_tokens", "* EXCEPT (doc_id)"
    )


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode packed ``ids`` into a ``text`` column, including special tokens. Null ids decode to an empty string.

    Out-of-vocabulary ids are skipped. An existing ``text`` column is replaced; other columns pass through.
    """
    codec = WorkerSingleton(df.sparkSession, Codec, load_tokenizer_json(tokenizer_file))
    return map_column(
        df.drop("text"),
        "ids",
        lambda ids: [codec.get().decode(ids)],
        "text string",
        keep=True,
    )


def split_text(text: str, leaf_chars: int) -> list[str]:
    """Recursively halve a long text. Combining marks stay with their base character because NFC may reorder them."""
    middle = len(text) // 2
    while middle < len(text) and unicodedata.category(text[middle]).startswith("M"):
        middle += 1
    if len(text) <= leaf_chars or middle == len(text):
        return [text]
    return split_text(text[:middle], leaf_chars) + split_text(text[middle:], leaf_chars)


def merge_encodings(
    chunks: Sequence[Encoded], encode_text: Callable[[str], np.ndarray]
) -> Encoded:
    """Merge consecutive encoded chunks into the full text and its token ids.

    A window around the boundary between two halves is encoded both as a whole and one side at a time. Comparing
    the results shows which tokens change at the boundary. The window doubles until, on each side, it either covers
    the entire half or matches that half's encoding for a run of tokens beyond the changed ones.
    A BPE sequence is valid if all adjacent pairs are, so the encodings can be spliced within such a run.
    """
    if len(chunks) == 1:
        return chunks[0]
    left, left_ids = merge_encodings(chunks[: len(chunks) // 2], encode_text)
    right, right_ids = merge_encodings(chunks[len(chunks) // 2 :], encode_text)
    window_chars = FIRST_WINDOW_CHARS
    while True:
        tail = encode_text(left[-window_chars:])
        head = encode_text(right[:window_chars])
        window_ids = encode_text(left[-window_chars:] + right[:window_chars])
        prefix_len = _common_prefix_length(tail, window_ids)
        suffix_len = _common_prefix_length(head[::-1], window_ids[prefix_len:][::-1])
        changed_left = len(tail) - prefix_len
        changed_right = len(head) - suffix_len
        left_matches = (
            window_chars >= len(left)
            or _common_prefix_length(tail[::-1], left_ids[::-1])
            >= changed_left + MIN_MATCHING_TOKENS
        )
        right_matches = (
            window_chars >= len(right)
            or _common_prefix_length(head, right_ids)
            >= changed_right + MIN_MATCHING_TOKENS
        )
        if left_matches and right_matches:
            before = left_ids[: len(left_ids) - changed_left]
            after = right_ids[changed_right:]
            return left + right, np.concatenate(
                [before, window_ids[prefix_len : len(window_ids) - suffix_len], after]
            )
        window_chars *= 2


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the common prefix of two arrays."""
    min_len = min(len(left), len(right))
    return int(np.flatnonzero(left[:min_len] != right[:min_len]).min(initial=min_len))


class Codec(PretokenEncoder):
    """An encoder that also decodes packed token ids to text."""

    @cached_property
    def _tokens(self) -> pa.Array:
        ids = range(max(self.tokenizer.get_vocab().values()) + 1)
        return pa.array(
            [self.tokenizer.id_to_token(token_id) for token_id in ids], pa.string()
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each id sequence to text. Tokens are joined with spaces if the tokenizer has no decoder."""
        data, offsets = flatten_bytes(packed)
        ids = data.view(ID_TYPE)
        offsets = offsets // ID_TYPE.itemsize
        all_in_vocab = not self._tokens.null_count and ids.max(initial=0) < len(
            self._tokens
        )
        if self.tokenizer.decoder is None and all_in_vocab:
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, self._tokens.take(ids)), " "
            )
        sequences = np.split(ids, offsets[1:-1])
        return pa.array(
            [
                self.tokenizer.decode(seq.tolist(), skip_special_tokens=False)
                for seq in sequences
            ]
        )
