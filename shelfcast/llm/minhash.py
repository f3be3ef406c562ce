"""Shingling, MinHash signatures, LSH banding, and near-duplicate comparison within a single task."""

import math
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfcast.llm.batches import (
    Packed,
    Words,
    byte_classes,
    list_array,
    mix64,
    lengths_to_offsets,
    struct_array,
    text_slices,
    window_hashes,
)

SKETCH_SCHEMA = "n_shingles bigint, set_digest binary, buckets array<bigint>"

_WORD_BYTES = byte_classes(b" \t\n\v\f\r", other=1)
_SHINGLE_BATCH_SIZE = 1024


class MinHash:
    """Similarity settings and hash functions for near-duplicate detection with MinHash LSH.

    Two texts are near duplicates if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at
    least ``threshold``. Texts are split on ASCII whitespace, with A-Z lowercased; a text with fewer words forms a
    single shingle. The ``num_hashes`` signature values are split into the longest bands that keep the false negative
    probability for a pair at the threshold within ``max_false_negative_rate``.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        num_hashes: int = 160,
        max_false_negative_rate: float = 1e-5,
    ):
        if (
            not 0 < threshold <= 1
            or (1 - threshold) ** num_hashes > max_false_negative_rate
        ):
            raise ValueError(
                "the threshold must be at most 1, and high enough for so few minima"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.shingle_words = shingle_words
        self.rows = max(
            rows
            for rows in range(1, num_hashes + 1)
            if (1 - threshold**rows) ** (num_hashes // rows) <= max_false_negative_rate
        )
        self.bands = num_hashes // self.rows
        # Minimum number of matching signature values. The probability that a pair at the threshold has fewer is far
        # below the allowed false negative rate.
        binomial_pmf = (
            math.comb(num_hashes, n)
            * threshold**n
            * (1 - threshold) ** (num_hashes - n)
            for n in range(num_hashes + 1)
        )
        self.min_agreement = sum(
            cdf < max_false_negative_rate / 100 for cdf in accumulate(binomial_pmf)
        )
        seeds = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64))[:, None]
        self._factors = (seeds >> 32).astype(np.uint32) | 1
        self._terms = seeds.astype(np.uint32)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        sets = []
        for text_slice in text_slices(texts):
            words = Words.of(Packed.of(pc.ascii_lower(texts[text_slice])), _WORD_BYTES)
            shingles = window_hashes(words.hashes, self.shingle_words)
            for start, end in pairwise(words.offsets.tolist()):
                if end - start < self.shingle_words:
                    sets.append(
                        window_hashes(words.hashes[start:end], max(end - start, 1))
                    )
                else:
                    sorted_shingles = np.sort(
                        shingles[start : end - self.shingle_words + 1]
                    )
                    sets.append(
                        sorted_shingles[
                            np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                        ]
                    )
        return sets

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        sets = self.shingle_sets(texts)
        return list_array(
            lengths_to_offsets([len(shingles) for shingles in sets]),
            np.concatenate(sets).view(np.int64),
        )

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_SCHEMA`` struct per text: shingle count, shingle set digest and one LSH bucket per band."""
        sets = self.shingle_sets(texts)
        return struct_array(
            n_shingles=pa.array([len(shingles) for shingles in sets], pa.int64()),
            set_digest=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            ),
            buckets=list_array(
                np.arange(len(sets) + 1) * self.bands,
                self._buckets(self._signatures(sets)).ravel(),
            ),
        )

    def merge_linked(
        self,
        texts: pa.Array,
        components: np.ndarray,
        sides: np.ndarray | None = None,
        band: int | None = None,
    ) -> np.ndarray:
        """Merge the components of near-duplicate rows under their smallest id, and return each row's component id.

        A candidate pair must share a bucket and have enough matching signature values, and is then verified by exact
        Jaccard similarity. If ``sides`` is given, only rows on different sides are compared. If ``band`` is given,
        only pairs whose first bucket collision is in that band are compared.
        """
        sets = self.shingle_sets(texts)
        signatures = self._signatures(sets)
        buckets = self._buckets(signatures)
        components = components.copy()
        sizes = np.array([len(shingles) for shingles in sets])
        vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
        sets, in_row = np.split(shingle_ids, np.cumsum(sizes)[:-1]), np.zeros(
            len(vocabulary), bool
        )

        for row in np.flatnonzero(sizes[:-1]):
            is_candidate = (
                (components != components[row])
                & (sizes > 0)
                & (sides is None or sides != sides[row])
            )
            candidates = row + 1 + np.flatnonzero(is_candidate[row + 1 :])
            collisions = buckets[candidates] == buckets[row]
            candidates = candidates[
                collisions.any(axis=1)
                & (band is None or collisions.argmax(axis=1) == band)
            ]
            candidates = candidates[
                (signatures[candidates] == signatures[row]).sum(axis=1)
                >= self.min_agreement
            ]
            if not len(candidates):
                continue
            in_row[sets[row]] = True
            is_shared = in_row.take(
                np.concatenate([sets[candidate] for candidate in candidates.tolist()])
            )
            in_row[sets[row]] = False
            intersection = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union = sizes[row] + sizes[candidates] - intersection
            for candidate in candidates[
                intersection * self.threshold.denominator
                >= union * self.threshold.numerator
            ]:
                if components[candidate] != components[row]:
                    min_id, max_id = sorted(components[[row, candidate]])
                    components[components == max_id] = min_id
        return components

    def _signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures: the minimum of each shingle set under each multiply-add hash function."""
        signatures = np.full((len(sets), len(self._factors)), 0xFFFFFFFF, np.uint32)
        for signature, shingles in zip(signatures, sets, strict=True):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                hashes = self._factors * (
                    shingles[start : start + _SHINGLE_BATCH_SIZE] >> 32
                ).astype(np.uint32)
                hashes += self._terms
                np.minimum(signature, hashes.min(axis=1), out=signature)
        return signatures

    def _buckets(self, signatures: np.ndarray) -> np.ndarray:
        num_banded_hashes = self.bands * self.rows
        hashes = mix64(
            signatures[:, :num_banded_hashes]
            | np.arange(num_banded_hashes, dtype=np.uint64) << 32
        )
        return hashes.reshape(-1, self.bands, self.rows).sum(axis=2).view(np.int64)
