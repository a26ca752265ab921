"""Hash-based deduplication of lines and passages across a corpus."""

import string
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorweave.llm.batches import map_in_arrow, map_rows, slice_batch
from sensorweave.llm.joins import document_key, split_by_bloom_filter
from sensorweave.llm.words import Words, hash_values, window_hashes
from sensorweave.operators.skew import join_summary
from sensorweave.workspace import materialize

# A 96-bit digest makes an accidental collision unlikely even with 10^13 units.
DIGEST_BYTES = 12
_SPANS = "array<struct<start: int, end: int, first_doc_id: long>>"
RESULT_FIELDS = f"doc_id long, text string, removed_chars long, removed_spans {_SPANS}"
SHORT_LINE_FIELDS = "n_short_lines long, short_line_chars long"


@dataclass(frozen=True)
class DedupUnits:
    """Units of text to hash for deduplication: lines or paragraphs with at least ``min_words`` words.

    Line hashes miss a passage copied into the middle of a line. Unless ``passage_words`` is None, selected windows
    of ``window_words`` words are therefore hashed too. They are selected by content (winnowing, Schleimer
    et al., 2003), so all copies of a passage of ``passage_words`` words share at least one window. The windows
    cover such a passage except for at most ``passage_words - window_words`` words at either end.

    Units are compared as sequences of NFKC-normalized, lowercased words with surrounding punctuation stripped.
    Punctuation-only units keep their punctuation. Lines and paragraphs with fewer than ``long_words`` words
    are flagged as short, which only affects how their removal is reported.
    """

    paragraphs: bool = False
    min_words: int = 1
    passage_words: int | None = 50
    window_words: int = 32
    long_words: int = 20

    def __post_init__(self):
        if self.passage_words is not None and self.passage_words < self.window_words:
            raise ValueError("a passage must be at least as long as a window")

    def find(self, texts: pa.Array) -> tuple[np.ndarray, dict[str, pa.Array]]:
        """Return each unit's text index and its ``digest``, ``start``, ``end``, ``short`` and ``again`` columns.

        ``again`` flags a unit that duplicates an earlier, non-overlapping unit in the same text.
        """
        words = Words(texts)
        normalized = pc.utf8_lower(
            pc.utf8_normalize(words.vocabulary.cast(pa.large_string()), "NFKC")
        )
        trimmed = pc.ascii_trim(normalized, string.punctuation)
        hashes = hash_values(trimmed)[words.codes]
        lines = self._lines(words)
        starts, stops = np.concatenate([lines, self._windows(words, hashes)], axis=1)
        hash_view = memoryview(hashes)
        digests = [
            xxhash.xxh3_128_digest(hash_view[a:b])[:DIGEST_BYTES]
            for a, b in zip(starts.tolist(), stops.tolist())
        ]
        # Hash punctuation-only units untrimmed; otherwise lines such as "}" and "---" would share a digest.
        cumulative_bytes = np.concatenate(
            [[0], np.cumsum(pc.binary_length(trimmed).to_numpy()[words.codes])]
        )
        for unit_idx in np.flatnonzero(
            cumulative_bytes[starts] == cumulative_bytes[stops]
        ):
            punctuation = words.data[
                words.starts[starts[unit_idx]] : words.ends[stops[unit_idx] - 1]
            ].tobytes()
            digests[unit_idx] = xxhash.xxh3_128_digest(b" ".join(punctuation.split()))[
                :DIGEST_BYTES
            ]
        digests = pa.array(digests, pa.binary())
        text_indices = words.text_of[starts]

        _, group_ids = np.unique(
            text_indices * len(text_indices)
            + digests.dictionary_encode().indices.to_numpy(),
            return_inverse=True,
        )
        earliest_stops = np.full(len(group_ids), len(hashes))
        np.minimum.at(earliest_stops, group_ids, stops)
        text_offsets, char_starts, char_ends = words.characters_before(
            np.array(
                [
                    words.text_bounds[text_indices],
                    words.starts[starts],
                    words.ends[stops - 1],
                ]
            )
        )
        return text_indices, {
            "digest": digests,
            "start": pa.array(char_starts - text_offsets, pa.int32()),
            "end": pa.array(char_ends - text_offsets, pa.int32()),
            "short": pa.array(
                (np.arange(len(starts)) < lines.shape[1])
                & (stops - starts < self.long_words)
            ),
            "again": pa.array(starts >= earliest_stops[group_ids]),
        }

    def _lines(self, words: Words) -> np.ndarray:
        """Return the [start, stop) word range of each line or paragraph with at least ``min_words`` words."""
        break_indices = np.searchsorted(
            words.starts, np.flatnonzero(words.data == ord("\n"))
        )
        if self.paragraphs:
            break_indices = break_indices[1:][break_indices[1:] == break_indices[:-1]]
        boundaries = np.union1d(break_indices, words.bounds)
        return np.array([boundaries[:-1], boundaries[1:]])[
            :, np.diff(boundaries) >= self.min_words
        ]

    def _windows(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Return the [start, stop) word range of the minimum-hash window in each possible passage."""
        if self.passage_words is None or len(hashes) < self.passage_words:
            return np.empty((2, 0), np.int64)
        windows_per_passage = self.passage_words - self.window_words + 1
        candidate_hashes = sliding_window_view(
            window_hashes(hashes, self.window_words), windows_per_passage
        )
        passage_starts = words.window_starts(self.passage_words)
        is_selected = np.zeros(len(hashes), bool)
        for chunk in np.array_split(passage_starts, 1 + len(passage_starts) // 10_000):
            is_selected[chunk + candidate_hashes[chunk].argmin(axis=1)] = True
        return np.flatnonzero(is_selected) + np.array([[0], [self.window_words]])


def remove_repeats(
    docs: DataFrame,
    units: DedupUnits = DedupUnits(),
    *,
    rank_by: str | None = None,
    report_short: bool = False,
) -> DataFrame:
    """Deduplicate text units across the corpus, keeping the first occurrence of each.

    Occurrences are ordered by the ``rank_by`` column (nulls last), then ``doc_id``, then position in the document.
    Each output row has the ``RESULT_FIELDS``: the remaining text and the removed spans. Spans are [``start``, ``end``)
    code point offsets into the original text, with the ID of the document where the span's leading unit first occurs.
    ``report_short`` adds the ``SHORT_LINE_FIELDS``: the number of removed short lines not covered by a longer
    duplicate, and the portion of ``removed_chars`` attributable only to those lines.

    Null and empty texts are unchanged. Rows with the same rank and ID, such as duplicate rows, are not deduplicated
    against each other. Rows with a null ID rank last. Other columns are ignored, and empty input returns no rows.
    """
    doc_id = F.col("doc_id").cast("long")
    rank = (
        F.struct(F.isnull(rank_by), F.col(rank_by).alias("by"), doc_id.alias("doc_id"))
        if rank_by
        else doc_id
    )
    ranked = docs.select(
        document_key(), F.when(doc_id.isNotNull(), rank).alias("rank"), "text"
    )
    occurrences = materialize(_find_occurrences(ranked, units), "units")
    digest_stats = occurrences.groupBy("digest").agg(
        F.min("rank").alias("first"), F.count("*").alias("copies")
    )
    duplicate_digests = materialize(digest_stats.where("copies > 1"), "repeated-units")
    span = F.struct(
        "start",
        "end",
        F.col("first.doc_id" if rank_by else "first").alias("first_doc_id"),
        "short",
    )
    duplicate_spans = materialize(
        join_summary(occurrences, duplicate_digests, ["digest"], "copies")
        .where("again OR NOT rank <=> first")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(span)).alias("spans")),
        "repeated-spans",
    )
    candidates, unmatched = split_by_bloom_filter(
        ranked.drop("rank"), duplicate_spans, "key"
    )
    joined = candidates.join(
        duplicate_spans.hint("shuffle_hash"), "key", "left"
    ).select("key.doc_id", "text", "spans")
    deduplicated = map_rows(
        joined, _remove_spans, f"{RESULT_FIELDS}, {SHORT_LINE_FIELDS}"
    )
    cleaned = deduplicated.union(
        unmatched.selectExpr(
            "key.doc_id", "text", "0L", f"CAST(array() AS {_SPANS})", "0L", "0L"
        )
    )
    return (
        cleaned if report_short else cleaned.drop("n_short_lines", "short_line_chars")
    )


def _find_occurrences(ranked: DataFrame, units: DedupUnits) -> DataFrame:
    def extract_units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in slice_batch(batch, "text")
        ):
            text_indices, columns = units.find(chunk["text"])
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(text_indices),
                    "rank": chunk["rank"].take(text_indices),
                    **columns,
                }
            )

    unit_schema = StructType.fromDDL(
        "digest binary, start int, end int, short boolean, again boolean"
    )
    return map_in_arrow(
        ranked, extract_units, StructType([*ranked.drop("text").schema, *unit_schema])
    )


def _remove_spans(rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        text, raw_spans = row["text"], row["spans"] or []
        spans, long_spans = _merge_spans(text, raw_spans), _merge_spans(
            text, [span for span in raw_spans if not span["short"]]
        )
        if spans:
            keep_starts, keep_stops = [0, *(span["end"] for span in spans)], [
                *(span["start"] for span in spans),
                len(text),
            ]
            text = "".join(
                text[start:stop] for start, stop in zip(keep_starts, keep_stops)
            )
        yield {
            "doc_id": row["doc_id"],
            "text": text,
            "removed_chars": _length(spans),
            "removed_spans": spans,
            "n_short_lines": sum(
                span["short"] and not _is_covered(span, long_spans)
                for span in raw_spans
            ),
            "short_line_chars": _length(spans) - _length(long_spans),
        }


def _length(spans: list[dict]) -> int:
    return sum(span["end"] - span["start"] for span in spans)


def _is_covered(span: dict, merged: list[dict]) -> bool:
    next_idx = bisect_right(merged, span["start"], key=lambda other: other["start"])
    return next_idx > 0 and span["end"] <= merged[next_idx - 1]["end"]


def _merge_spans(text: str, spans: list[dict]) -> list[dict]:
    """Merge sorted spans that overlap or are separated only by whitespace.

    A span that covers whole lines is extended to include the trailing newline.
    """
    merged = []
    for span in spans:
        if merged and not text[merged[-1]["end"] : span["start"]].strip():
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(
                {name: span[name] for name in ("start", "end", "first_doc_id")}
            )
    for span in merged:
        at_line_start = span["start"] == 0 or text[span["start"] - 1] == "\n"
        span["end"] += at_line_start and text.startswith("\n", span["end"])
    return merged
