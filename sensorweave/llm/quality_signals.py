"""Per-document text statistics used by the quality rules."""

import numpy as np
import pandas as pd
import pyarrow as pa

from sensorweave.llm.batches import segment_sums
from sensorweave.llm.words import Words

SYMBOLS = b"#*$%&|<>"
SIGNAL_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_capitals long"
)
REPEAT_WIDTH = 3


def count_signals(texts: pa.Array) -> list:
    """Compute ``SIGNAL_FIELDS`` over each full text. All counts are zero for a null text.

    ``word_chars`` counts code points in words, ``n_symbols`` counts characters in ``SYMBOLS`` and ``n_capitals``
    counts A-Z. ``n_lines`` counts non-blank lines, of which ``n_dup_lines`` duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """
    words = Words(texts)
    whitespace_counts = np.diff(words.text_bounds) - segment_sums(
        words.ends - words.starts, words.bounds
    )
    word_chars = np.diff(words.characters_before(words.text_bounds)) - whitespace_counts
    uppercase_offsets = np.flatnonzero(
        (words.data >= ord("A")) & (words.data <= ord("Z"))
    )
    encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in encoded_texts
    ]
    return [
        words.counts,
        word_chars,
        [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded_texts],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        _count_repeated_words(words),
        [len(lines) for lines in lines_per_text],
        np.diff(np.searchsorted(uppercase_offsets, words.text_bounds)),
    ]


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WIDTH)
    repeated_starts = starts[
        pd.Index(words.window_keys(starts, REPEAT_WIDTH)).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WIDTH)] = True
    return segment_sums(is_repeated, words.bounds)
