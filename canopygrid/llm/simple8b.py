"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a word are a selector that sets the number of slots in the 60-bit payload. Each
slot stores its id plus one. Zero is an escape code for ids too wide to pack efficiently, which are
stored in a separate array. Every block of ids starts a new word and records its offsets into both
arrays, so encoding is vectorised across blocks and any block can be decoded independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from canopygrid.llm.texts import sizes_to_bounds
from canopygrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

IDS_PER_BLOCK = 1024

# The number of slots for each selector.
SLOTS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 120, 240)
PAYLOAD_BITS = 60

# The smallest id that doesn't fit in a 20-bit slot (a third of the payload).
FIRST_ESCAPED_ID = (1 << 20) - 1

_SLOTS = np.array(SLOTS, np.uint8)


class PackedIds(NamedTuple):
    """Simple-8b encoded ids.

    Row b of ``offsets`` holds block b's start offsets into ``words`` and ``escapes``. A final row
    holds the end offsets.
    """

    words: np.ndarray
    escapes: np.ndarray
    offsets: np.ndarray


def encode(ids: np.ndarray) -> PackedIds:
    """Encode unsigned 32-bit ids, packing as many as possible into each word."""
    escape_idx = np.flatnonzero(ids >= FIRST_ESCAPED_ID)
    values = ids + np.uint32(1)
    values[escape_idx] = 0
    block_bounds = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
    best_selectors = _densest_selectors(values)
    starts = _word_starts(best_selectors, block_bounds)
    selectors = best_selectors[starts]
    words = np.empty(len(starts), np.uint64)
    for selector, rows in _rows_by_selector(selectors):
        start_idx = starts[rows]
        bits = PAYLOAD_BITS // SLOTS[selector]
        packed_words = np.full(len(rows), selector << PAYLOAD_BITS, np.uint64)
        for slot in range(SLOTS[selector]):
            packed_words |= values[slot:][start_idx].astype(np.uint64) << np.uint64(
                slot * bits
            )
        words[rows] = packed_words
    offsets = np.column_stack(
        [idx.searchsorted(block_bounds) for idx in (starts, escape_idx)]
    )
    return PackedIds(words, ids[escape_idx], offsets)


def decode(packed: PackedIds, start: int, end: int) -> np.ndarray:
    """Return the ids at positions ``[start, end)``, decoding only the blocks that contain them."""
    first_block = start // IDS_PER_BLOCK
    end_block = -(-end // IDS_PER_BLOCK)
    (first_word, first_escape), (end_word, end_escape) = packed.offsets[
        [first_block, end_block]
    ]
    words = packed.words[first_word:end_word]
    selectors = (words >> np.uint64(PAYLOAD_BITS)).astype(np.uint8)
    starts = sizes_to_bounds(_SLOTS[selectors])
    values = np.empty(starts[-1], np.uint32)
    for selector, rows in _rows_by_selector(selectors):
        start_idx = starts[rows]
        packed_words = words[rows]
        bits = PAYLOAD_BITS // SLOTS[selector]
        for slot in range(SLOTS[selector]):
            values[slot:][start_idx] = (
                packed_words & np.uint64((1 << bits) - 1)
            ).astype(np.uint32)
            packed_words >>= np.uint64(bits)
    ids = values - np.uint32(1)
    ids[values == 0] = packed.escapes[first_escape:end_escape]
    return ids[start - first_block * IDS_PER_BLOCK :][: end - start]


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """For each position, return the selector that packs the most values starting there."""
    blocks = np.full(
        (-(-len(values) // IDS_PER_BLOCK), IDS_PER_BLOCK), 0xFFFFFFFF, np.uint32
    )
    blocks.ravel()[: len(values)] = values
    selectors = np.zeros(blocks.shape, np.uint8)
    # Column i of ``window_or`` is the bitwise OR of all values in a word starting at position i.
    window_or = blocks
    for prev_slots, slots in zip(SLOTS, SLOTS[1:]):
        window_or = (
            window_or[:, : prev_slots - slots] | window_or[:, slots - prev_slots :]
        )
        fits = window_or < (1 << PAYLOAD_BITS // slots)
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] += fits
    return selectors.ravel()[: len(values)]


def _word_starts(selectors: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return the position of each word's first value, with the scan vectorised across blocks."""
    is_start = np.zeros(len(selectors), bool)
    positions = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + _SLOTS[selectors[positions]]
        in_bounds = positions < ends
        positions = positions[in_bounds]
        ends = ends[in_bounds]
    return np.flatnonzero(is_start)


def _rows_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    groups = [
        np.flatnonzero(selectors == n) for n in range(int(selectors.max(initial=0)) + 1)
    ]
    return [(selector, rows) for selector, rows in enumerate(groups) if len(rows)]
