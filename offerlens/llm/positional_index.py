"""A positional inverted index over a corpus, with exact phrase and proximity search.

The index is partitioned by document. Each row is a segment covering a few megabytes of text, with
sorted term hashes and ascending positions per term. This spreads the postings of a frequent term
across all segments, so neither indexing nor searching shuffles postings.

A search starts from each phrase's rarest term in the segment, shifts its positions to candidate
phrase starts, and intersects them with the other terms' posting lists, rarest first.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import corpus
from offerlens.llm.arrays import (
    chunk_slices,
    merge_spans,
    sizes_to_offsets,
    parent_indices,
    positions_by_value,
    concat_ranges,
)
from offerlens.llm.tasks import (
    LARGE_ROW_WRITE_OPTIONS,
    Columns,
    map_batches,
    map_partitions,
)
from offerlens.llm.text import TextBatch, byte_class
from offerlens.sources.scratch import store
from offerlens.sources.stages import read_stage, write_stage

# A word is a run of digits, letters and non-ASCII characters.
_WORD_BYTES = byte_class(
    [*(string.digits + string.ascii_lowercase).encode(), *range(0x80, 0x100)]
)
# The dtypes of a segment's arrays. Each array is serialised as one binary value.
_ARRAY_DTYPES = {
    "doc_ids": "<i8",
    "doc_sizes": "<i4",
    "terms": "<u8",
    "term_sizes": "<i4",
    "positions": "<i4",
}
_MATCHES_SCHEMA = "doc_id bigint, phrase_id string, start bigint, end bigint"
_CANDIDATES_PER_BATCH = 2**18


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted positional index. Words are ASCII-lowercased and compared by 64-bit hash."""

    segments: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = 2**22
    ) -> "PositionalIndex":
        """Index all documents and write the index to a new directory.

        Null texts have no words. Rows are deduplicated by id, keeping the longest text. Rows with
        a null id and any extra columns are ignored.
        """
        texts = corpus.ensure_min_partitions(
            corpus.deduplicate_by_id(corpus.select_texts_with_id(docs))
        )
        schema = ", ".join(f"{name} binary" for name in _ARRAY_DTYPES)
        segments = map_batches(texts, _build_segment, schema, segment_bytes)
        return cls(
            write_stage(segments, path, replace=False, options=LARGE_ROW_WRITE_OPTIONS)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an existing index from ``path``."""
        return cls(read_stage(spark, path))

    def documents(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for each indexed document, without reading postings."""
        doc_arrays = self.segments.select("doc_ids", "doc_sizes")
        return map_partitions(
            doc_arrays, _list_documents, "doc_id bigint, n_words bigint"
        )

    def search(
        self,
        phrases: DataFrame,
        window: int | None = None,
        slop: int = 0,
        block_bytes: int = 2**21,
    ) -> DataFrame:
        """Return each match as ``doc_id``, ``phrase_id`` and the word range ``[start, end)``.

        Args:
            phrases: Rows with ``phrase_id`` (returned as a string) and ``text``. A phrase without
                words matches nothing.
            window: If set, longer phrases are split into sliding windows of this many words, each
                searched separately. Overlapping or adjacent matches of a phrase are then merged.
            slop: Maximum total number of extra words between a phrase's words. The words must
                appear in order, and only the shortest match per start position is returned.
            block_bytes: Approximate size of each broadcast block of phrases.
        """
        queries = phrases.select(
            F.col("phrase_id").cast("string"), corpus.text_column()
        )
        queries = store(
            queries.toDF("phrase_id", "text").dropna(subset="text").distinct(),
            "phrases",
        )
        row_bytes = F.octet_length(F.concat_ws(" ", "phrase_id", "text"))
        n_blocks = 1 + (queries.agg(F.sum(row_bytes)).first()[0] or 0) // block_bytes
        block_matches = []
        for block_id in range(n_blocks):
            block = queries.where(
                F.pmod(F.xxhash64("phrase_id", "text"), F.lit(n_blocks)) == block_id
            )
            broadcast_block = phrases.sparkSession.sparkContext.broadcast(
                block.toArrow()
            )
            search = partial(_search_segments, broadcast_block, window, slop)
            block_matches.append(
                store(map_partitions(self.segments, search, _MATCHES_SCHEMA), "matches")
            )
            broadcast_block.destroy()
        return reduce(DataFrame.union, block_matches)


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct term hashes, each word's term index and per-text word offsets."""
    texts = TextBatch(column, lower=True)
    words = texts.words(_WORD_BYTES)
    term_ids, terms = pd.factorize(texts.hashes(words), sort=True)
    return terms, term_ids, words.offsets


def _build_segment(batch: pa.RecordBatch) -> Columns:
    terms, term_ids, offsets = _words(batch["text"])
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))) & 0xFFFFFFFF
    arrays = (
        batch["doc_id"].to_numpy(),
        np.diff(offsets),
        terms,
        np.bincount(term_ids),
        positions,
    )
    return [
        [array.astype(dtype).tobytes()]
        for array, dtype in zip(arrays, _ARRAY_DTYPES.values())
    ]


def _deserialise_arrays(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict[str, np.ndarray]]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        yield {
            name: np.frombuffer(content, _ARRAY_DTYPES[name])
            for name, content in row.items()
        }


def _list_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    return (list(arrays.values()) for arrays in _deserialise_arrays(batches))


class _Segment:
    """The postings of one segment as a sorted array of ``term << 32 | position``."""

    def __init__(self, arrays: dict[str, np.ndarray]) -> None:
        self.doc_ids = arrays["doc_ids"]
        self.doc_offsets = sizes_to_offsets(arrays["doc_sizes"])
        self.terms = arrays["terms"]
        self.sizes = arrays["term_sizes"]
        self.offsets = sizes_to_offsets(self.sizes)
        self.postings = np.append(
            parent_indices(self.offsets) << 32 | arrays["positions"], 2**62
        )

    def find_terms(self, hashes: np.ndarray) -> np.ndarray:
        """Return the segment-local term id of each hash, or -1 if it is absent."""
        indices = np.searchsorted(self.terms, hashes)
        return np.where(self.terms.take(indices, mode="clip") == hashes, indices, -1)

    def matches(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Match a matrix of equal-length phrases, yielding (row, document, start, end) arrays."""
        rarity_order = np.argsort(self.sizes[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), rarity_order[:, 0]]
        counts = self.sizes[rarest_terms]
        for chunk in chunk_slices(counts, _CANDIDATES_PER_BATCH // (slop + 1)):
            rows = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
            positions = (
                self.postings[
                    concat_ranges(self.offsets[rarest_terms[chunk]], counts[chunk])
                ]
                & 0xFFFFFFFF
            )
            starts = (positions - rarity_order[rows, 0])[:, None] - np.arange(slop + 1)
            candidates = np.unique((rows[:, None] << 32 | starts)[starts >= 0])
            rows = candidates >> 32
            starts = candidates & 0xFFFFFFFF
            for term_offsets in rarity_order.T[1:]:
                min_positions = starts + term_offsets[rows]
                within_slop = (
                    self._next(phrases[rows, term_offsets[rows]], min_positions)
                    <= min_positions + slop
                )
                rows = rows[within_slop]
                starts = starts[within_slop]
            ends = starts + phrases.shape[1]
            if slop:
                rows, starts, ends = self._in_order(phrases, rows, starts, ends + slop)
            doc_indices = np.searchsorted(self.doc_offsets, starts, "right") - 1
            within_doc = ends <= self.doc_offsets[doc_indices + 1]
            yield rows[within_doc], doc_indices[within_doc], starts[within_doc], ends[
                within_doc
            ]

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``positions``, or >= 2**32 if none."""
        term_keys = terms << 32
        return (
            self.postings[np.searchsorted(self.postings, term_keys | positions)]
            - term_keys
        )

    def _in_order(
        self,
        phrases: np.ndarray,
        rows: np.ndarray,
        starts: np.ndarray,
        max_ends: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Greedily match terms in order from each start, keeping matches within ``max_ends``."""
        candidates = np.stack([rows, starts, starts, max_ends])
        candidates = candidates[:, self._next(phrases[rows, 0], starts) == starts]
        for terms in phrases.T:
            candidates[2] = self._next(terms[candidates[0]], candidates[2]) + 1
            candidates = candidates[:, candidates[2] <= candidates[3]]
        return tuple(candidates[:3])


def _search_segments(
    shared: Broadcast, window: int | None, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    phrase_ids, texts = (column.combine_chunks() for column in shared.value.columns)
    terms, term_ids, offsets = _words(texts)
    sizes = np.diff(offsets)
    widths = np.minimum(sizes, window or sizes)
    n_windows = np.where(sizes > 0, sizes - widths + 1, 0)
    window_to_phrase = parent_indices(sizes_to_offsets(n_windows))
    window_starts = concat_ranges(offsets[:-1], n_windows)
    widths = widths[window_to_phrase]
    for segment in (
        _Segment(arrays)
        for arrays in _deserialise_arrays(batches)
        if len(arrays["terms"])
    ):
        local_term_ids = segment.find_terms(terms)[term_ids]
        missing_cumsum = sizes_to_offsets(local_term_ids < 0)
        candidate_windows = np.flatnonzero(
            missing_cumsum[window_starts + widths] == missing_cumsum[window_starts]
        )
        matches = np.empty((4, 0), np.int64)
        for width, indices in positions_by_value(widths[candidate_windows]):
            windows = candidate_windows[indices]
            term_matrix = local_term_ids[
                window_starts[windows, None] + np.arange(width)
            ]
            for rows, *locations in segment.matches(term_matrix, slop):
                matches = np.hstack(
                    [matches, np.stack([window_to_phrase[windows[rows]], *locations])]
                )
                matches = _merge_matches(matches) if window else matches
        phrase_indices, doc_indices, starts, ends = matches
        doc_starts = segment.doc_offsets[doc_indices]
        yield segment.doc_ids[doc_indices], phrase_ids.take(
            phrase_indices
        ), starts - doc_starts, ends - doc_starts


def _merge_matches(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent matches for each (phrase, document) pair."""
    phrase_indices, doc_indices, starts, ends = matches
    pairs, pair_indices = np.unique(
        phrase_indices << 32 | doc_indices, return_inverse=True
    )
    starts, ends = merge_spans(pair_indices << 32 | starts, pair_indices << 32 | ends)
    pairs = pairs[starts >> 32]
    return np.stack([pairs >> 32, pairs, starts, ends]) & 0xFFFFFFFF
