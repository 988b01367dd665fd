"""Words and hashes of many texts at once, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from canopygrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

Batches = Iterator[pa.RecordBatch]

# Working arrays take some thirty times the text they describe, so tasks go through it in slices.
SLICE_BYTES = 2 << 20

# The constants of the SplitMix64 generator: its increment and its two multipliers.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TokenisedTexts(NamedTuple):
    """Text i consists of the words ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same in every task."""
        hashes = map(xxhash.xxh3_64_intdigest, self.vocabulary)
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For every run of ``width`` words within a text: that text, and its start in ``ids``."""
        counts = np.maximum(np.diff(self.bounds) - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )


def split_words(texts: pa.Array) -> TokenisedTexts:
    """Split strings, none of them null, at ASCII white space. The words are bytes."""
    lists = pc.ascii_split_whitespace(texts)
    parts = lists.flatten()
    is_word = pc.binary_length(parts).to_numpy() > 0
    coded = parts.filter(is_word).dictionary_encode()
    bounds = sizes_to_bounds(is_word)[lists.offsets.to_numpy()]
    return TokenisedTexts(as_bytes(coded.dictionary), coded.indices.to_numpy(), bounds)


def as_bytes(texts: pa.Array) -> np.ndarray:
    """An array of ``bytes`` objects."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in a row, and the bounds of each value."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values[bounds[i]:bounds[i + 1]]`` for each i, without copying them."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def text_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts that hold about ``n_bytes`` together, or end in a longer text."""
    before = sizes_to_bounds(pc.binary_length(texts).to_numpy())[:-1]
    bounds = run_bounds(before // n_bytes).tolist()
    return map(slice, bounds, bounds[1:])


def slice_batches(batches: Batches, n_bytes: int = SLICE_BYTES) -> Batches:
    """Cut batches down by the size of their column ``text``."""
    for batch in batches:
        for rows in text_slices(batch["text"], n_bytes):
            yield batch[rows]


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Cut batches that are sorted by an integer key anew, so that none parts equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group = run_bounds(batch[key].to_numpy())[-2]
        if last_group or (held and held[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)


def groups(batches: Batches, key: str) -> Batches:
    """One batch for each value of the integer key by which the batches are sorted."""
    for batch in rebatch_by_key(batches, key):
        bounds = run_bounds(batch[key].to_numpy()).tolist()
        for first, end in zip(bounds, bounds[1:]):
            yield batch[first:end]


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where parts of these sizes start when laid in a row, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs of rows that agree in all keys."""
    is_bound = np.ones(len(keys[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_bound)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``sizes[i]`` numbers from ``starts[i]`` on, for all i in a row."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_multipliers(count: int) -> np.ndarray:
    """Odd 64-bit numbers that look random and are the same in every task."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_RATIO_64
    ) | np.uint64(1)


def ngram_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` unsigned 64-bit symbols, by where it starts."""
    hashes = np.full(max(len(symbols) - width + 1, 0), width, np.uint64)
    for step in range(width):
        hashes *= _GOLDEN_RATIO_64
        hashes += symbols[step : step + len(hashes)]
    return mix64(hashes)
