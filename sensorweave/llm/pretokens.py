"""Split texts into pre-tokens, which a BPE tokenizer encodes independently, so each is encoded only once.

Supports tokenizers whose pre-tokens never extend from a visible character into whitespace, or from one character
class (letter, digit or punctuation/symbol) into another. Ambiguous boundaries, such as those around apostrophes,
combining marks and special tokens, are left for the tokenizer itself to split.
"""

import os
import unicodedata
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sensorweave.llm.batches import unflatten_bytes, flatten_bytes

ID_TYPE = np.dtype("<u4")
CACHE_ENTRIES = 800_000
CACHE_CHUNKS = 64
MAX_CACHED_LENGTH = 48
PIECES_PER_CALL = 4_096

LETTER, DIGIT, SIGN, BINDING, BLANK, UNKNOWN = range(6)
_KIND_OF_CATEGORY = {
    "L": LETTER,
    "N": DIGIT,
    "P": SIGN,
    "S": SIGN,
    "M": BINDING,
    "Z": UNKNOWN,
    "C": UNKNOWN,
}
_BEYOND_BASIC_PLANE = 0x10000
_PROBE_TEXT = (
    "It's 12345 o'clock,  (really)!\n\nNew_line:\ttab x1y .end\r\n Größe İ, 你好。 "
)


def load_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON definition. Relative paths are resolved against ``TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


class PretokenCache:
    """LFU cache of pre-tokens and their packed token ids, stored in flat arrays at about 40 bytes per entry.

    When full, the least frequently used half is evicted. Each lookup scans all entries, so use large batches.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._entries = pa.schema(
            {"pretoken": pa.binary(), "ids": pa.binary()}
        ).empty_table()
        self._uses = np.zeros(0, np.uint32)

    def __len__(self) -> int:
        return len(self._entries)

    def ids_of(
        self, pretokens: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the packed token ids of each pre-token, calling ``encode`` for cache misses."""
        pretokens = pretokens.cast(pa.binary())
        query_indices = pc.index_in(self._entries["pretoken"], value_set=pretokens)
        is_hit = query_indices.is_valid()
        hits = self._entries["ids"].filter(is_hit)
        take_indices = np.full(len(pretokens), -1)
        take_indices[query_indices.drop_null().to_numpy()] = np.arange(len(hits))
        misses = pretokens.filter(take_indices < 0)
        take_indices[take_indices < 0] = len(hits) + np.arange(len(misses))
        encoded = encode(misses)
        self._uses += is_hit.to_numpy()
        self._add(pa.table({"pretoken": misses, "ids": encoded}))
        return pa.concat_arrays([*hits.chunks, encoded]).take(take_indices)

    def _add(self, entries: pa.Table) -> None:
        cacheable = entries.filter(
            pc.less_equal(pc.binary_length(entries["pretoken"]), MAX_CACHED_LENGTH)
        )
        self._entries = pa.concat_tables([self._entries, cacheable])
        self._uses = np.concatenate([self._uses, np.ones(len(cacheable), np.uint32)])
        if len(self) > self._capacity:
            keep_mask = np.zeros(len(self), bool)
            keep_mask[
                np.argsort(self._uses, kind="stable")[len(self) - self._capacity // 2 :]
            ] = True
            # Decay the counts so that entries that are no longer hot can eventually be evicted.
            self._entries, self._uses = (
                self._entries.filter(keep_mask),
                self._uses[keep_mask] // 2,
            )
        if self._entries["ids"].num_chunks > CACHE_CHUNKS:
            self._entries = self._entries.combine_chunks()


class PretokenEncoder:
    """Wraps a tokenizer with a bounded pre-token cache. Does not truncate, pad or add special tokens."""

    def __init__(self, tokenizer_json: str, cache_entries: int = CACHE_ENTRIES):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_token_chars = "".join(
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        no_split = {
            "'",
            *(character for character in added_token_chars if not character.isalpha()),
        }
        classes = [
            BINDING if chr(cp) in no_split else _classify_character(chr(cp))
            for cp in range(_BEYOND_BASIC_PLANE)
        ]
        self._kinds = np.array([*classes, BINDING], np.uint8)
        self._cache = PretokenCache(cache_entries)
        if (
            self.encode(pa.array([_PROBE_TEXT]))[0].as_py()
            != self.encode_plainly(_PROBE_TEXT).tobytes()
        ):
            raise ValueError(
                "this tokenizer's pre-tokens reach across white space or kinds of characters"
            )

    def encode_plainly(self, text: str) -> np.ndarray:
        """Encode one text directly with the tokenizer, bypassing the cache."""
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. Null texts give an empty sequence."""
        pretokens, text_offsets = self.split(texts)
        data, byte_offsets = flatten_bytes(
            self.ids_of(pretokens.dictionary).take(pretokens.indices)
        )
        return unflatten_bytes(data, byte_offsets[text_offsets]).cast(pa.binary())

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split n texts into a flat, ordered array of pre-tokens and the n + 1 offsets that delimit the texts."""
        data, text_offsets = flatten_bytes(texts)
        code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
        classes = self._kinds.take(code_points, mode="clip")
        before, after = classes[:-1], classes[1:]
        is_start = np.ones(len(classes), bool)
        is_start[1:] = (before <= BINDING) & (after == BLANK) | (before <= SIGN) & (
            after <= SIGN
        ) & (before != after)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-1][(data & 0xC0) != 0x80] = is_start
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return unflatten_bytes(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, text_offsets
        )

    def ids_of(self, pretokens: pa.Array) -> pa.Array:
        """Return the packed token ids of each pre-token, falling back to the tokenizer on a cache miss."""
        return self._cache.ids_of(pretokens, self._encode_each)

    def _encode_each(self, pretokens: pa.Array) -> pa.Array:
        chunks = []
        for start in range(0, len(pretokens), PIECES_PER_CALL):
            batch = (
                pretokens.slice(start, PIECES_PER_CALL)
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(
                np.array(encoding.word_ids, np.int64), np.arange(len(batch) + 1)
            )
            chunks.append(
                unflatten_bytes(
                    np.array(encoding.ids, ID_TYPE).view(np.uint8),
                    offsets * ID_TYPE.itemsize,
                )
            )
        return (
            pa.chunked_array(chunks, pa.large_binary())
            .combine_chunks()
            .cast(pa.binary())
        )


def _classify_character(character: str) -> int:
    """Return the character class used to find pre-token boundaries.

    Falls back to ``BINDING`` or ``UNKNOWN`` if the Unicode version, normalisation or lowercasing could change it.
    """
    if character in " \t\n\v\f\r":
        return BLANK
    char_class = _KIND_OF_CATEGORY[unicodedata.category(character)[0]]
    is_stable = (
        char_class == _KIND_OF_CATEGORY[unicodedata.ucd_3_2_0.category(character)[0]]
        and unicodedata.is_normalized("NFC", character)
        and len(character.lower()) == 1
    )
    return char_class if is_stable else max(char_class, BINDING)
