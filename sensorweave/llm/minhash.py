"""MinHash signatures and pairwise comparison within a bounded cell: signature filtering, then exact verification.

Signatures use b-bit MinHash with one byte per minimum (Li and König, 2010). They are compared in batches, and a
pair is pruned once it is too unlikely to reach the threshold (BayesLSH; Satuluri and Parthasarathy, 2012).
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sensorweave.llm.binomial import at_most
from sensorweave.llm.words import HASH_MULTIPLIER, Words, hash_values, window_hashes

BATCH_VALUES = 64
# Sized so that a batch stays in the CPU cache while every hash function is applied to it.
SHINGLES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    Words are compared after ASCII lowercasing. A text with fewer words than a shingle is treated as one shingle.
    ``miss_probability`` determines both the number of LSH bands (of ``band_values`` values each) needed for a pair
    at the threshold to become a candidate, and how unlikely a match must be before a candidate is pruned.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-5
    band_values: int = 8

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and 1 <= self.band_values <= 8
            and 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "percent is from 1 to 100, band_values from 1 to 8, and miss_probability between 0 and 1"
            )

    @property
    def match_rate(self) -> float:
        """The expected signature match rate at the threshold, including the 1/256 chance of a byte collision."""
        return self.percent / 100 + (1 - self.percent / 100) / 256

    @property
    def bands(self) -> int:
        """The number of LSH bands in a signature."""
        band_miss_probability = max(
            1 - self.match_rate**self.band_values, self.miss_probability
        )
        return math.ceil(
            math.log(self.miss_probability) / math.log(band_miss_probability)
        )

    @cached_property
    def checkpoints(self) -> list[tuple[int, int]]:
        """The pruning threshold after each batch, as (values compared so far, minimum matches required).

        Under a uniform prior, the posterior probability that the match rate reaches p after m matches in n
        values is that of at most m successes in n + 1 trials at rate p. The miss probability is split evenly
        across batches.
        """
        signature_length = self.bands * self.band_values
        batch_ends = [
            *range(BATCH_VALUES, signature_length, BATCH_VALUES),
            signature_length,
        ]
        alpha = self.miss_probability / len(batch_ends)
        rate = self.match_rate

        def find_min_matches(n_compared: int) -> int:
            return bisect_left(
                range(n_compared),
                alpha,
                key=lambda matches: at_most(matches, n_compared + 1, rate),
            )

        return [(end, find_min_matches(end)) for end in batch_ends]

    def sketch(self, texts: pa.Array) -> list:
        """Compute each text's exact distinct shingle count and MinHash signature (null if it has no shingles)."""
        words = Words(pc.ascii_lower(texts))
        width = self.shingle_words
        word_hashes = hash_values(words.vocabulary)[words.codes]
        starts = words.window_starts(width)
        is_distinct = (
            np.diff(np.sort(words.window_keys(starts, width)), prepend=-1) != 0
        )
        sizes = np.bincount(words.text_of[starts[is_distinct]], minlength=len(texts))

        shingles = np.zeros(len(word_hashes), np.uint64)
        is_shingle = np.zeros(len(word_hashes), bool)
        shingles[starts], is_shingle[starts] = (
            window_hashes(word_hashes, width)[starts],
            True,
        )
        for idx in np.flatnonzero((words.counts > 0) & (words.counts < width)):
            start, stop = words.bounds[idx : idx + 2]
            shingles[start], is_shingle[start], sizes[idx] = (
                xxhash.xxh3_64_intdigest(word_hashes[start:stop]),
                True,
                1,
            )
        signatures = self._signatures(
            shingles[is_shingle], words.text_of[is_shingle], len(texts)
        )
        return [
            sizes,
            [
                signature.tobytes() if size else None
                for size, signature in zip(sizes, signatures)
            ],
        ]

    def _signatures(
        self, shingles: np.ndarray, text_ids: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Compute MinHash signatures. Each hash function permutes the shingle hashes with its own odd multiplier."""
        seeds = range(self.bands * self.band_values)
        multipliers = np.array(
            [xxhash.xxh32_intdigest(b"%d" % seed) | 1 for seed in seeds], np.uint32
        )
        hashes = (shingles >> 32).astype(np.uint32) | 1
        min_hashes = np.full((len(multipliers), n_texts), 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), SHINGLES_PER_BATCH):
            batch = hashes[start : start + SHINGLES_PER_BATCH]
            batch_ids = text_ids[start : start + SHINGLES_PER_BATCH]
            offsets = np.flatnonzero(np.diff(batch_ids, prepend=-1))
            permuted = np.empty_like(batch)
            batch_minima = np.empty((len(multipliers), len(offsets)), np.uint32)
            for multiplier, row in zip(multipliers, batch_minima):
                np.minimum.reduceat(
                    np.multiply(batch, multiplier, out=permuted), offsets, out=row
                )
            min_hashes[:, batch_ids[offsets]] = np.minimum(
                min_hashes[:, batch_ids[offsets]], batch_minima
            )
        return (min_hashes.T * HASH_MULTIPLIER >> 56).astype(np.uint8)

    def screen(self, cell: list[dict]) -> Iterator[dict]:
        """Filter a cell's candidate pairs by signature and yield the remaining members with their ``partners``.

        A pair consists of a ``left`` and a ``right`` member from different components. It is assigned to its first
        matching band, and is left to another cell if both members have a ``bands`` list that omits that band.
        """
        fields = ("doc_id", "component", "n_shingles", "left", "right")
        ids, components, sizes, is_left, is_right = (
            np.array([member[name] for member in cell]) for name in fields
        )
        left = np.flatnonzero(is_left)[:, None]
        right = np.flatnonzero(is_right)
        is_symmetric = is_right[left] & is_left[right]
        pair_mask = np.where(
            is_symmetric,
            components[left] < components[right],
            components[left] != components[right],
        )
        pair_mask &= 100 * np.minimum(
            sizes[left], sizes[right]
        ) >= self.percent * np.maximum(sizes[left], sizes[right])
        if not pair_mask.any():
            return
        signatures = np.frombuffer(
            b"".join(member["signature"] for member in cell), np.uint8
        ).reshape(len(cell), -1)
        rows, columns = np.nonzero(
            pair_mask & self._is_own(cell, signatures, left, right)
        )
        left_idx, right_idx = self.survivors(signatures, left[rows, 0], right[columns])
        partners = {idx: [] for idx in {*left_idx.tolist(), *right_idx.tolist()}}
        for idx, partner_id in zip(left_idx.tolist(), ids[right_idx].tolist()):
            partners[idx].append(partner_id)
        yield from (
            cell[idx] | {"partners": partner_ids}
            for idx, partner_ids in partners.items()
        )

    def _is_own(
        self,
        cell: list[dict],
        signatures: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        keys = np.zeros((len(cell), self.bands, 8), np.uint8)
        band_mask = np.zeros((len(cell), self.bands), bool)
        keys[:, :, : self.band_values] = signatures.reshape(
            len(cell), self.bands, self.band_values
        )
        keys = keys.view(np.uint64)[:, :, 0]
        for member, member_mask in zip(cell, band_mask):
            member_mask[member["bands"] or slice(None)] = True
        band_matches = keys[left] == keys[right]
        first_band = band_matches.argmax(axis=2)
        return band_matches.any(axis=2) & (
            band_mask[left, first_band] | band_mask[right, first_band]
        )

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of ``signatures`` row indices that have enough matches at every checkpoint."""
        matches, start = np.zeros(len(left), np.int64), 0
        for end, min_matches in self.checkpoints:
            if not len(left):
                break
            matches += (
                signatures[left, start:end] == signatures[right, start:end]
            ).sum(axis=1)
            keep_mask, start = matches >= min_matches, end
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right

    def confirm(self, cell: list[dict]) -> Iterator[dict]:
        """Verify candidate pairs by exact Jaccard similarity and merge their components with union-find.

        Yields an edge from each merged component ``s`` to the smallest component ``o`` connected to it.
        Already connected pairs are skipped, and a cell yields fewer edges than it has members.
        """
        members_by_id, parents = defaultdict(list), {}
        for member in cell:
            members_by_id[member["doc_id"]].append(member)
        get_shingles = cache(self.shingles)

        def find_root(component: int) -> int:
            while component in parents:
                component = parents[component]
            return component

        for member in cell:
            for partner in (
                partner
                for doc_id in member["partners"]
                for partner in members_by_id[doc_id]
            ):
                root_a = find_root(member["component"])
                root_b = find_root(partner["component"])
                if root_a != root_b and self.are_alike(
                    get_shingles(member["text"]), get_shingles(partner["text"])
                ):
                    parents[max(root_a, root_b)] = min(root_a, root_b)
        yield from (
            {"s": component, "o": find_root(component)} for component in parents
        )

    def shingles(self, text: str) -> set[bytes]:
        """Return the full shingle set of a text."""
        words = text.encode().lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def are_alike(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether the Jaccard similarity of two shingle sets meets the threshold."""
        n_shared = len(left & right)
        return n_shared > 0 and 100 * n_shared >= self.percent * (
            len(left) + len(right) - n_shared
        )
