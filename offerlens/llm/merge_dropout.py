"""SentencePiece BPE encoding with seeded BPE-dropout (Provilkov et al., 2020).

Each pair of adjacent symbols that forms a piece is a merge candidate. A priority queue yields the
highest-scoring candidate, breaking ties by leftmost position. A keyed hash of its position and piece
decides whether it is dropped. Otherwise it is merged, creating new candidates with its neighbours.

No merge can join two characters that are never adjacent in a piece, so a text splits into short,
independent segments. Segments of similar length are processed together as a vectorised batch.
"""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from offerlens.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary_array,
    mix64,
    mix64_scalar,
    sizes_to_offsets,
    positions_by_value,
    concat_ranges,
)

_SPACE_MARK = "▁"
# Segments are batched and padded by length, up to these widths. Longer ones each use a heap.
_WIDTHS = (1, 2, 3, 4, 6, 8, 10, 12, 16, 24, 64)
_POSITION_BITS = 6
_NO_MERGE = np.iinfo(np.int32).max >> _POSITION_BITS << _POSITION_BITS
_TOMBSTONE = -1


class PieceModel:
    """Encoder and decoder for a BPE model with byte fallback and no text normalisation."""

    def __init__(self, serialised: bytes) -> None:
        """Build the lookup tables. Raises ValueError if the model cannot round-trip all text."""
        model = SentencePieceProcessor(model_proto=serialised)
        self.size = model.vocab_size()
        self._unknown = model.unk_id()
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if self._unknown in self._byte_ids or model.normalize("ﬁ  A") != "▁ﬁ▁▁A":
            raise ValueError(
                "the model must have byte fallback and must not normalise text"
            )
        vocab = {
            model.id_to_piece(piece).replace(_SPACE_MARK, " "): piece
            for piece in range(self.size)
            if not (
                model.is_control(piece)
                or model.is_byte(piece)
                or model.is_unknown(piece)
            )
        }
        surfaces = {piece: text.encode() for text, piece in vocab.items()}
        surfaces |= {piece: bytes([byte]) for byte, piece in enumerate(self._byte_ids)}
        ordered_surfaces = [surfaces.get(piece, b"") for piece in range(self.size)]
        self._surfaces = pa.array(ordered_surfaces, pa.large_binary())
        self._character_ids = np.full(0x110000, self._unknown, np.int32)
        characters = [text for text in vocab if len(text) == 1]
        self._character_ids[list(map(ord, characters))] = [
            vocab[text] for text in characters
        ]

        # Map each pair of ids that can be adjacent within a piece to its merge result, if any.
        pairs = {
            (a, b): self._unknown for text in vocab for a, b in zip(text, text[1:])
        }
        pairs |= {(t[:i], t[i:]): vocab[t] for t in vocab for i in range(1, len(t))}
        id_pairs = {
            (vocab[a], vocab[b]): piece
            for (a, b), piece in pairs.items()
            if {a, b} <= vocab.keys()
        }
        self._merges = {
            pair: piece for pair, piece in id_pairs.items() if piece != self._unknown
        }
        self._pairs = pd.Index([left * self.size + right for left, right in id_pairs])
        self._pair_pieces = np.array([*id_pairs.values(), self._unknown], np.int32)
        scores = np.array([model.get_score(piece) for piece in range(self.size)])
        self._ranks = (
            np.unique(-scores, return_inverse=True)[1] << _POSITION_BITS
        ).astype(np.int32)
        self._ranks[self._unknown] = _NO_MERGE

    def encode(
        self, texts: list[str | None], keys: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. Each text's 64-bit key seeds its dropout."""
        prefixed_texts = [f" {text}" if text else "" for text in texts]
        sizes = np.array([len(text) for text in prefixed_texts])
        offsets = sizes_to_offsets(sizes)
        code_points = np.frombuffer(
            "".join(prefixed_texts).encode("utf-32-le"), np.uint32
        )
        symbols = self._character_ids[code_points]
        sampler = _Draws(concat_ranges(keys, sizes).view(np.uint64), dropout)

        pair_indices = self._find(symbols[:-1], symbols[1:])
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = pair_indices < 0
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        initial_pieces = self._pair_pieces[pair_indices]
        for length_bucket, segments in positions_by_value(
            np.searchsorted(_WIDTHS, lengths)
        ):
            if length_bucket == len(_WIDTHS):
                for start, length in zip(
                    starts[segments].tolist(), lengths[segments].tolist()
                ):
                    self._merge_one(symbols[start : start + length], start, sampler)
            elif length_bucket:
                self._merge_many(
                    symbols,
                    initial_pieces,
                    starts[segments],
                    lengths[segments],
                    sampler,
                )

        token_starts = np.flatnonzero(symbols != _TOMBSTONE)
        return self._spell_unknown(
            symbols[token_starts],
            code_points[token_starts],
            np.searchsorted(token_starts, offsets),
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each list of token ids. Invalid UTF-8 bytes become replacement characters."""
        content, token_offsets = from_binary_array(pc.take(self._surfaces, ids))
        text_offsets = token_offsets[offsets]
        return [
            content[start:end].tobytes().removeprefix(b" ").decode(errors="replace")
            for start, end in zip(text_offsets[:-1], text_offsets[1:])
        ]

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) * self.size + right)

    def _merge_many(
        self,
        symbols: np.ndarray,
        initial_pieces: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        sampler: "_Draws",
    ) -> None:
        """Apply BPE merges to a batch of segments, updating ``symbols`` in place.

        ``queues[position, segment]`` is the rank of the candidate that starts there, with the
        position in its low bits, so a column's minimum is the segment's next candidate.
        """
        positions = np.arange(lengths.max(), dtype=np.int32)[:, None]
        pieces = initial_pieces.take(starts + positions, mode="clip")
        pieces[positions >= lengths - 1] = self._unknown
        queues = self._ranks[pieces] | positions
        n_segments = len(starts)
        flat_queues = queues.ravel()
        flat_pieces = pieces.ravel()
        # The length of each symbol, stored at both its first and its last character.
        spans = np.ones(len(symbols), np.int8)

        def enqueue_candidates(
            segments: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> None:
            position = left - starts[segments]
            piece = self._pair_pieces[self._find(symbols[left], symbols[right])]
            slots = position * n_segments + segments
            flat_pieces[slots], flat_queues[slots] = (
                piece,
                self._ranks[piece] | position,
            )

        while len(segments := np.flatnonzero((best := queues.min(axis=0)) < _NO_MERGE)):
            position = best[segments] & np.int64(2**_POSITION_BITS - 1)
            slots, left = position * n_segments + segments, starts[segments] + position
            flat_queues[slots] = _NO_MERGE
            accepted = np.flatnonzero(~sampler.skips(left, flat_pieces[slots]))
            segments, slots, left = segments[accepted], slots[accepted], left[accepted]

            right = left + spans[left]
            end = right + spans[right]
            symbols[left], symbols[right] = flat_pieces[slots], _TOMBSTONE
            flat_queues[slots + (right - left) * n_segments] = _NO_MERGE
            spans[left] = spans[end - 1] = (end - left).astype(np.int8)
            interior = np.flatnonzero(slots >= n_segments)
            enqueue_candidates(
                segments[interior],
                left[interior] - spans[left[interior] - 1],
                left[interior],
            )
            interior = np.flatnonzero(end < (starts + lengths)[segments])
            enqueue_candidates(segments[interior], left[interior], end[interior])

    def _merge_one(self, segment: np.ndarray, start: int, sampler: "_Draws") -> None:
        """Apply BPE merges to one long segment in place, using a heap as the priority queue."""
        symbols = segment.tolist()
        spans, heap = [1] * len(symbols), []

        def enqueue_candidate(left: int, right: int) -> None:
            pair = symbols[left], symbols[right]
            if pair in self._merges:
                heapq.heappush(
                    heap, (int(self._ranks[self._merges[pair]]), left, right, pair)
                )

        for left in range(len(symbols) - 1):
            enqueue_candidate(left, left + 1)
        while heap:
            _, left, right, pair = heapq.heappop(heap)
            piece = self._merges[pair]
            is_stale = pair != (symbols[left], symbols[right])
            if is_stale or sampler.skips_one(start + left, piece):
                continue
            end = right + spans[right]
            symbols[left], symbols[right] = piece, _TOMBSTONE
            spans[left] = spans[end - 1] = end - left
            if left:
                enqueue_candidate(left - spans[left - 1], left)
            if end < len(symbols):
                enqueue_candidate(left, end)
        segment[:] = symbols

    def _spell_unknown(
        self, ids: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback: replace out-of-vocabulary characters with UTF-8 byte pieces."""
        unknown_indices = np.flatnonzero(ids == self._unknown)
        utf8_bytes = np.frombuffer(
            code_points[unknown_indices].tobytes().decode("utf-32-le").encode(),
            np.uint8,
        )
        is_lead_byte = utf8_bytes & 0xC0 != 0x80
        ids[unknown_indices] = self._byte_ids[utf8_bytes[is_lead_byte]]
        insert_after = unknown_indices[np.cumsum(is_lead_byte)[~is_lead_byte] - 1]
        expanded_ids = np.insert(
            ids, insert_after + 1, self._byte_ids[utf8_bytes[~is_lead_byte]]
        )
        return expanded_ids, offsets + np.searchsorted(insert_after, offsets)


class _Draws:
    """Dropout sampler that hashes the key of a candidate's first character and its merged piece."""

    def __init__(self, character_keys: np.ndarray, dropout: float) -> None:
        self._keys = character_keys
        self._limit = round(dropout * 2**32)

    def skips(self, positions: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return (
            mix64(self._keys[positions] + pieces.astype(np.uint64) * GOLDEN_GAMMA) >> 32
            < self._limit
        )

    def skips_one(self, position: int, piece: int) -> bool:
        return (
            mix64_scalar(self._keys.item(position) + piece * int(GOLDEN_GAMMA)) >> 32
            < self._limit
        )
