"""Candidate filters for an exact Jaccard similarity join, applied to lines sharing a rare word.

No filter rejects a pair that meets the threshold:

- prefix: under a global word ordering, similar sets share a word in their prefixes;
- length: similar sets have similar sizes;
- position: enough words must remain from the shared word onwards (Xiao et al., 2008);
- parity: each word flips one bit of a 128-bit bitmap, and the Hamming distance between bitmaps is
  a lower bound on the number of differing words (Sandes et al., 2020);
- count: large sets saturate the bitmap, so they use a longer prefix and must share several prefix
  words (Wang et al., 2012).
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from offerlens.llm.arrays import chunk_slices, concat_ranges, run_offsets

PARITY_BITS = 128
_PAIRS_PER_BATCH = 2**16
_INITIAL_CHUNK_SIZE = 32


class Entries(NamedTuple):
    """Prefix words, each with its ``position`` in a line of ``size`` distinct words."""

    word: np.ndarray
    doc_id: np.ndarray
    line: np.ndarray
    size: np.ndarray
    position: np.ndarray
    low_parity: np.ndarray
    high_parity: np.ndarray

    def take(self, indices: np.ndarray) -> "Entries":
        """Return the entries selected by ``indices``."""
        return Entries(*(field[indices] for field in self))


class ScanResult(NamedTuple):
    """Candidate pairs and truncation flags from a scan.

    Attributes:
        probes, partners: The candidate pairs, as indices into the two inputs.
        is_cut: Per probe, whether its candidates were truncated at the limit.
        is_needed: Per partner, whether it is in the search range of a truncated probe.
    """

    probes: np.ndarray
    partners: np.ndarray
    is_cut: np.ndarray
    is_needed: np.ndarray


@dataclass(frozen=True)
class PrefixFilter:
    """Candidate filters for a given Jaccard similarity threshold."""

    threshold: Fraction

    def n_shared(self, sizes: np.ndarray) -> np.ndarray:
        """Return the number of prefix words each set must share with a similar set."""
        return 1 + sizes // PARITY_BITS

    def prefix_sizes(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length of each set, with words ordered rarest first."""
        min_sizes, max_sizes = self._partner_sizes(sizes)
        return np.minimum(sizes, sizes - min_sizes + self.n_shared(max_sizes))

    def scan(
        self,
        probes: Entries,
        probe_groups: np.ndarray,
        partners: Entries,
        partner_groups: np.ndarray,
        limit: int,
    ) -> ScanResult:
        """Find each probe's candidates among the earlier lines of its group.

        Partners must be sorted by group and size, so the length and position filters reduce to a
        range lookup. Each probe emits at most ``limit`` candidates per required shared word.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        slack = self.n_shared(probes.size) - 1
        min_sizes, max_sizes = self._partner_sizes(probes.size)
        max_overlap = probes.size - probes.position + slack
        max_sizes = np.clip(
            max_overlap * (numerator + denominator) // numerator - probes.size,
            0,
            max_sizes,
        )
        keys = partner_groups << 32 | partners.size
        starts = np.searchsorted(keys, probe_groups << 32 | min_sizes)
        ends = np.searchsorted(keys, probe_groups << 32 | max_sizes, "right")

        max_candidates = limit * (slack + 1)
        n_candidates = np.zeros_like(starts)
        cursors = starts.copy()
        pairs = [np.empty((2, 0), np.int64)]
        active = np.flatnonzero(starts < ends)
        chunk_size = _INITIAL_CHUNK_SIZE
        while len(active):
            steps = np.minimum(ends[active] - cursors[active], chunk_size)
            for batch in chunk_slices(steps, _PAIRS_PER_BATCH):
                probe_idx = np.repeat(active[batch], steps[batch])
                partner_idx = concat_ranges(cursors[active[batch]], steps[batch])
                probe_idx, partner_idx = self._passing(
                    probes, probe_idx, partners, partner_idx
                )
                offsets = run_offsets(probe_idx)
                within_limit = (
                    n_candidates[probe_idx] + concat_ranges(0, np.diff(offsets))
                    < max_candidates[probe_idx]
                )
                pairs.append(
                    np.stack([probe_idx[within_limit], partner_idx[within_limit]])
                )
                n_candidates[probe_idx[offsets[:-1]]] += np.diff(offsets)
            cursors[active] += steps
            active = active[
                (cursors[active] < ends[active])
                & (n_candidates <= max_candidates)[active]
            ]
            chunk_size *= 2

        is_truncated = n_candidates > max_candidates
        start_counts = np.bincount(starts[is_truncated], minlength=len(keys) + 1)
        end_counts = np.bincount(ends[is_truncated], minlength=len(keys) + 1)
        return ScanResult(
            *np.hstack(pairs),
            is_truncated,
            np.cumsum(start_counts - end_counts)[:-1] > 0
        )

    def _partner_sizes(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-sizes * numerator // denominator), sizes * denominator // numerator

    def _passing(
        self,
        probes: Entries,
        probe_idx: np.ndarray,
        partners: Entries,
        partner_idx: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        numerator, denominator = self.threshold.as_integer_ratio()
        hamming = np.bitwise_count(
            (probes.low_parity[probe_idx] ^ partners.low_parity[partner_idx]).view("u8")
        )
        hamming += np.bitwise_count(
            (probes.high_parity[probe_idx] ^ partners.high_parity[partner_idx]).view(
                "u8"
            )
        )
        size_sums = probes.size[probe_idx] + partners.size[partner_idx]
        parity_matches = np.flatnonzero(
            hamming * np.int64(numerator + denominator)
            <= size_sums * (denominator - numerator)
        )
        probe_idx = probe_idx[parity_matches]
        partner_idx = partner_idx[parity_matches]
        probe = probes.take(probe_idx)
        partner = partners.take(partner_idx)
        max_overlap = partner.size - partner.position + self.n_shared(probe.size) - 1
        is_earlier = np.where(
            partner.doc_id == probe.doc_id,
            partner.line < probe.line,
            partner.doc_id < probe.doc_id,
        )
        is_candidate = is_earlier & (
            max_overlap * (numerator + denominator)
            >= size_sums[parity_matches] * numerator
        )
        return probe_idx[is_candidate], partner_idx[is_candidate]
