"""Vectorized whitespace tokenization and word n-gram hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import xxhash

from sensorweave.llm.batches import unflatten_bytes, flatten_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Fibonacci hashing constant: 2^64 divided by the golden ratio, an odd number that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """All matches of ``WORD_PATTERN`` in a batch of texts, stored in order as flat arrays. Null texts have no words.

    ``starts`` and ``ends`` are byte offsets into ``data``, the concatenated texts. ``codes`` are indices into
    ``vocabulary``. The words of text ``i`` occupy the slice ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = flatten_bytes(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)
        tokens = unflatten_bytes(
            self.data[is_word_byte],
            np.concatenate([[0], np.cumsum(self.ends - self.starts)]),
        )
        encoded = tokens.dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    def window_starts(self, ngram_size: int) -> np.ndarray:
        """Return the starting word index of each n-gram that lies within a single text."""
        end_text_indices = self.text_of[ngram_size - 1 :]
        return np.flatnonzero(self.text_of[: len(end_text_indices)] == end_text_indices)

    def window_keys(self, starts: np.ndarray, ngram_size: int) -> np.ndarray:
        """Encode each (text index, n-gram) pair as a collision-free integer key. Later texts get larger keys."""
        keys = self.text_of[starts]
        key_bound = len(self.counts)
        radix = len(self.vocabulary)
        for offset in range(ngram_size):
            if key_bound * radix >= 2**63:
                keys, key_bound = pa.array(
                    keys
                ).dictionary_encode().indices.to_numpy().astype(np.int64), len(keys)
            keys = keys * radix + self.codes[starts + offset]
            key_bound = key_bound * radix
        return keys

    def characters_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert UTF-8 byte offsets in ``data`` to code point offsets."""
        continuation_bytes = np.flatnonzero((self.data & 0xC0) == 0x80)
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)


def hash_values(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each value that is stable across machines."""
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def window_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a hash for each word n-gram, indexed by the position of its first word."""
    hashes = np.zeros(max(0, len(word_hashes) - ngram_size + 1), np.uint64)
    for offset in range(ngram_size):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
    return (hashes ^ (hashes >> 32)) * HASH_MULTIPLIER
