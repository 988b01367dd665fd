"""Shingle sets and their b-bit MinHash signatures (Li and König, "b-Bit Minwise Hashing", 2010)."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from canopygrid.llm.texts import (
    Batches,
    sizes_to_bounds,
    flatten_bytes,
    ngram_hashes,
    mix64,
    hash_multipliers,
    run_bounds,
    slice_batches,
    split_words,
)
from canopygrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

SKETCH_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, fingerprint binary, signature binary, "
    "buckets array<long>"
)

# Maximum probability that the similarity estimate rejects a pair exactly at the threshold.
_FALSE_NEGATIVE_RATE = 1e-8

# The low bits of a product barely depend on the multiplier, so they are dropped from the hashes.
_WEAK_BITS = np.uint64(16)

_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MinHash:
    """MinHash with ``bands`` × ``rows`` hashes; signatures keep the lowest ``bits`` of each minimum.

    With the defaults, the probability that two sets share no LSH band is 3e-6 at a similarity of
    0.8 and 7e-9 at 0.85, and a signature takes 40 bytes.
    """

    shingle_words: int = 5
    bands: int = 32
    rows: int = 5
    bits: int = 2

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.n_minima * self.bits % 64:
            raise ValueError(
                "signatures must fill 64-bit words, with 1, 2, 4 or 8 bits a minimum"
            )

    @property
    def n_minima(self) -> int:
        """The number of hash functions."""
        return self.bands * self.rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than ``shingle_words`` words is one shingle, or none if it has no words.
        """
        words = split_words(pc.ascii_lower(texts))
        hashes = words.vocabulary_hashes()[words.ids]
        shingles = ngram_hashes(hashes, self.shingle_words)
        sets = []
        for start, end in itertools.pairwise(words.bounds.tolist()):
            if end - start >= self.shingle_words:
                doc_shingles = np.sort(shingles[start : end - self.shingle_words + 1])
                sets.append(
                    doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]
                )
            else:
                sets.append(ngram_hashes(hashes[start:end], max(end - start, 1)))
        return sets

    def sketch(self, batches: Batches) -> Batches:
        """Convert texts to ``SKETCH_SCHEMA`` rows. Equal fingerprints mean equal shingle sets."""
        for batch in slice_batches(batches):
            sets = self.shingle_sets(batch["text"])
            minima = self._minima(sets)
            buckets = mix64(
                minima.reshape(-1, self.rows) @ hash_multipliers(self.rows)
            ).view(np.int64)
            low_bits = minima & np.uint64((1 << self.bits) - 1)
            slots = low_bits.reshape(len(sets), -1, 64 // self.bits)
            signatures = (slots << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(
                axis=2
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in sets
                    ],
                    "signature": [signature.tobytes() for signature in signatures],
                    "buckets": list(buckets.reshape(-1, self.bands)),
                }
            )

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Unpack binary signatures into rows of 64-bit words."""
        words = flatten_bytes(signatures)[0].view(np.uint64)
        return words.reshape(-1, self.n_minima * self.bits // 64)

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from signatures with 64-bit words along the last axis."""
        low_bit_mask = np.uint64(sum(1 << bit for bit in range(0, 64, self.bits)))
        n_mismatches = np.int32(0)
        for word_idx in range(left.shape[-1]):
            diff_bits = left[..., word_idx] ^ right[..., word_idx]
            for step in range(self.bits.bit_length() - 1):
                diff_bits |= diff_bits >> np.uint64(1 << step)
            n_mismatches = n_mismatches + np.bitwise_count(diff_bits & low_bit_mask)
        return self._corrected(self.n_minima - n_mismatches)

    def least_estimate(self, threshold: float) -> float:
        """Return the estimate below which a pair is almost certainly under ``threshold``."""
        n = self.n_minima
        p_match = threshold + (1 - threshold) / 2**self.bits
        pmf = (
            math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k)
            for k in range(n + 1)
        )
        min_matches = sum(
            cdf <= _FALSE_NEGATIVE_RATE for cdf in itertools.accumulate(pmf)
        )
        return self._corrected(min_matches)

    def _corrected(self, n_matches: np.ndarray | int) -> np.ndarray | float:
        """Convert a match count to a Jaccard estimate, correcting for random b-bit collisions."""
        p_collision = 2.0**-self.bits
        return (n_matches / self.n_minima - p_collision) / (1 - p_collision)

    def _minima(self, sets: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets)
        starts = sizes_to_bounds(sizes)[:-1][sizes > 0]
        minima = np.zeros((len(sets), self.n_minima), np.uint64)
        permuted = np.empty_like(shingles)
        for column, multiplier in enumerate(hash_multipliers(self.n_minima)):
            np.multiply(shingles, multiplier, out=permuted)
            minima[sizes > 0, column] = np.minimum.reduceat(permuted, starts)
        return minima >> _WEAK_BITS


def meets_jaccard_threshold(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Return a boolean matrix of the pairs with exact Jaccard similarity >= ``threshold``."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = shingles.argsort(kind="stable")
    doc_freqs = np.diff(run_bounds(shingles[order]))
    # Compute intersection sizes as products of an incidence matrix, one column per shared shingle.
    rows = np.repeat(np.arange(len(sets)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    overlap = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(doc_freqs), _COLUMN_BATCH_SIZE):
        entries = slice(*columns.searchsorted([start, start + _COLUMN_BATCH_SIZE]))
        matrix = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, len(doc_freqs) - start)), np.float32
        )
        matrix[rows[entries], columns[entries] - start] = 1
        overlap += (matrix @ matrix.T).astype(np.int64)
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    return (
        overlap * ratio.denominator
        >= (sizes[:, None] + sizes - overlap) * ratio.numerator
    )
