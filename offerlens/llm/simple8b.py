"""Simple-8b encoding of token ids (Anh and Moffat, 2010), with escapes and independent blocks.

The top 4 bits of a 64-bit word select how many equal-width slots fill the other 60. A slot stores
id + 1. The escape code 0 means the id is stored in a separate array, so a rare large id does not
widen its neighbours' slots. Each block starts a new word and stores its offsets into the ids,
words and escapes, so any range of blocks can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from offerlens.llm.arrays import sizes_to_offsets, positions_by_value

# Slots per word and bits per slot, indexed by selector. Zero-width slots encode runs of id 0.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_BLOCKS_PER_BATCH = 32


class PackedBlocks(NamedTuple):
    """Encoded ids. Each of the three offset arrays has one entry per block plus an end offset."""

    words: np.ndarray
    escapes: np.ndarray
    id_offsets: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def encode(
    ids: np.ndarray, block_size: int = 1024, escape_bits: int = 15
) -> PackedBlocks:
    """Pack ids greedily, escaping those that need a slot wider than ``escape_bits`` bits."""
    if ids.min(initial=0) < 0 or not 1 <= escape_bits <= 60:
        raise ValueError("ids must not be negative, and a slot has 1 to 60 bits")
    escape_indices = np.flatnonzero(ids >= 2**escape_bits - 1)
    codes = ids.astype(np.min_scalar_type(2**escape_bits)) + 1
    codes[escape_indices] = 0
    id_offsets = np.append(np.arange(0, len(ids), block_size), len(ids))
    batches = np.split(codes, id_offsets[_BLOCKS_PER_BATCH:-1:_BLOCKS_PER_BATCH])
    selectors = np.concatenate(
        [_densest_selectors(batch, block_size) for batch in batches]
    )

    is_word_start = np.zeros(len(ids), bool)
    cursors, ends = id_offsets[:-1], id_offsets[1:]
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + SLOTS[selectors[cursors]]
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]
    word_starts = np.flatnonzero(is_word_start)

    words = np.empty(len(word_starts), np.uint64)
    for selector, indices in positions_by_value(selectors[word_starts]):
        word = np.uint64(selector << 60)
        bits = int(BITS[selector])
        starts = word_starts[indices]
        for slot in range(SLOTS[selector] if bits else 0):
            word |= codes[slot:][starts].astype(np.uint64) << slot * bits
        words[indices] = word
    return PackedBlocks(
        words,
        ids[escape_indices].astype(np.min_scalar_type(ids.max(initial=0))),
        id_offsets,
        np.searchsorted(word_starts, id_offsets),
        np.searchsorted(escape_indices, id_offsets),
    )


def decode(packed: PackedBlocks, start: int = 0, end: int | None = None) -> np.ndarray:
    """Decode the ids at positions ``[start, end)``, reading only the blocks that contain them."""
    end = packed.id_offsets[-1] if end is None else end
    start_block = np.searchsorted(packed.id_offsets, start, "right") - 1
    end_block = np.searchsorted(packed.id_offsets, end)
    words = packed.words[
        packed.word_offsets[start_block] : packed.word_offsets[end_block]
    ]
    selectors = (words >> 60).astype(np.uint8)
    offsets = sizes_to_offsets(SLOTS[selectors])
    ids = np.ones(offsets[-1], np.int64)
    for selector, indices in positions_by_value(selectors):
        word = words[indices].view(np.int64)
        bits = int(BITS[selector])
        starts = offsets[indices]
        for slot in range(SLOTS[selector] if bits else 0):
            ids[slot:][starts] = word >> slot * bits & 2**bits - 1
    ids -= 1
    ids[ids < 0] = packed.escapes[
        packed.escape_offsets[start_block] : packed.escape_offsets[end_block]
    ]
    return ids[
        start - packed.id_offsets[start_block] : end - packed.id_offsets[start_block]
    ]


def concatenate(parts: list[PackedBlocks]) -> PackedBlocks:
    """Concatenate the blocks of all parts in order and recompute their offsets."""
    words, escapes, *offsets = zip(*parts)
    merged_offsets = (
        sizes_to_offsets(np.concatenate([np.diff(part) for part in field]))
        for field in offsets
    )
    return PackedBlocks(np.concatenate(words), np.concatenate(escapes), *merged_offsets)


def _densest_selectors(codes: np.ndarray, block_size: int) -> np.ndarray:
    """Return, for each start position, the selector that packs the most codes within the block."""
    remaining = np.resize(
        np.minimum(np.arange(block_size, 0, -1), 255).astype(np.uint8), len(codes)
    )
    remaining[-255:] = np.minimum(
        remaining[-255:], np.arange(len(remaining[-255:]), 0, -1)
    )
    padded = np.pad(codes, (0, SLOTS[0]))
    selectors = np.full(len(codes), len(SLOTS) - 1, np.uint8)
    window_max = codes.copy()
    window_min = codes.copy()
    for selector in reversed(range(len(SLOTS) - 1)):
        for slot in range(SLOTS[selector + 1], SLOTS[selector]):
            np.maximum(window_max, padded[slot : slot + len(codes)], out=window_max)
            np.minimum(window_min, padded[slot : slot + len(codes)], out=window_min)
        bits = int(BITS[selector])
        fits = (window_max < 2**bits) if bits else (window_max == 1) & (window_min == 1)
        fits &= remaining >= int(SLOTS[selector])
        if not fits.any():
            break
        # Codes that fit a selector also fit every selector with fewer slots.
        selectors -= fits
    return selectors
