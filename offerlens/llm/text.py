"""Vectorised splitting and hashing of words and lines, avoiding a Python object per span."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from offerlens.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"
_MAX_SHORT_SPAN_BYTES = 32


def byte_class(members) -> bytes:
    """Build a translation table that maps ``members`` to 1 and all other bytes to 0."""
    member_set = set(members)
    return bytes(byte in member_set for byte in range(256))


NOT_WHITESPACE = byte_class(set(range(256)) - set(WHITESPACE))


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a batch. ``offsets[i]:offsets[i + 1]`` selects the spans of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBatch:
    """A contiguous UTF-8 buffer of newline-terminated texts. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array, *, lower: bool = False) -> None:
        """Build the buffer, lowercasing ASCII letters if ``lower`` is set."""
        empty = pa.scalar("", column.type)
        newline = pa.scalar("\n", column.type)
        terminated = pc.binary_join_element_wise(
            column.fill_null(empty), empty, newline
        )
        self.bytes, self.offsets = from_binary_array(
            pc.ascii_lower(terminated) if lower else terminated
        )
        self._padded = self.bytes.tobytes() + bytes(8)

    def mask(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a :func:`byte_class` table."""
        return np.frombuffer(self._padded.translate(class_table), bool, len(self.bytes))

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes matching a byte class in each text, including its trailing newline."""
        return np.add.reduceat(
            self.mask(class_table), self.offsets[:-1], dtype=np.int32
        )

    def words(self, class_table: bytes = NOT_WHITESPACE) -> Spans:
        """Return the maximal runs of bytes in a byte class. The class must exclude newlines."""
        boundaries = np.flatnonzero(np.diff(self.mask(class_table), prepend=False))
        return self._spans(boundaries[0::2].copy(), boundaries[1::2])

    def lines(self) -> Spans:
        """Return the newline-delimited spans. An empty text has one empty line."""
        ends = np.flatnonzero(self.bytes == ord("\n"))
        return self._spans(np.concatenate([[0], ends + 1])[:-1], ends)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash per span. Short spans are hashed in vectorised 8-byte blocks."""
        blocks = np.ndarray(len(self.bytes), "<u8", self._padded, strides=1)
        starts = spans.starts
        sizes = spans.ends - spans.starts

        def load_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return blocks[positions] << (64 - 8 * np.minimum(remaining, 8)).view(
                np.uint64
            )

        span_hashes = mix64(
            load_blocks(starts, sizes) + sizes.view(np.uint64) * GOLDEN_GAMMA
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _MAX_SHORT_SPAN_BYTES, 8):
            remaining = sizes[pending] - offset
            span_hashes[pending] = mix64(
                span_hashes[pending] + load_blocks(starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        bounds = zip(starts[pending].tolist(), spans.ends[pending].tolist())
        digests = (
            xxhash.xxh3_64_intdigest(self._padded[start:end]) for start, end in bounds
        )
        span_hashes[pending] = np.fromiter(digests, np.uint64, len(pending))
        return span_hashes

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))


def window_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each sliding window (n-gram) of ``window_size`` words within a text.

    Returns the window hashes, the index of each window's first word, and per-text window offsets.
    """
    counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    window_starts = concat_ranges(offsets[:-1], counts)
    n_positions = max(len(word_hashes) - window_size + 1, 0)
    rolling_hashes = word_hashes[:n_positions].copy()
    for shift in range(1, window_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += word_hashes[shift : shift + n_positions]
    return mix64(rolling_hashes[window_starts]), window_starts, sizes_to_offsets(counts)
