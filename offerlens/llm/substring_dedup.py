"""Substring deduplication that hashes units of text and keeps the earliest occurrence of each.

Units are lines or paragraphs. A passage pasted into the middle of a line changes that line's
digest, so every sliding window of ``passage_words`` words is also a unit. Digests are grouped
across the whole corpus. Each batch is deduplicated before the shuffle and emits one occurrence per
digest, which limits skew even when a unit appears in most documents.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm import corpus
from offerlens.llm.arrays import (
    to_list_array,
    merge_spans,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from offerlens.llm.parcels import PACKED_RECORDS_SCHEMA, Buckets, coalesce_records
from offerlens.llm.tasks import Columns, map_batches, releasing_shuffles, row_function
from offerlens.llm.text import Spans, TextBatch, window_hashes
from offerlens.sources.scratch import store

# Field indices of an occurrence record. Known duplicates need only the first three.
_DOC, _FIRST_WORD, _N_WORDS, _RANK, _DIGEST, _IS_REPEAT = range(6)
_DEDUP_RESULT_SCHEMA = (
    "text string, n_removed_words bigint, n_removed_chars bigint, "
    "removed array<struct<start: bigint, end: bigint>>"
)
_WORD_PATTERN = re.compile(r"\S+", re.ASCII)
_BATCH_BYTES = 2**21
_TEXT_BYTES_PER_BUCKET = 2**22
_OCCURRENCES_PER_BATCH = 2**20


@dataclass(frozen=True)
class UnitConfig:
    """Configuration of the text units to deduplicate.

    Units are compared by their words, ignoring whitespace and ASCII case.

    Attributes:
        kind: The unit type. Lines end at a line feed, and paragraphs at a blank line.
        min_words: Shorter lines or paragraphs are skipped because they repeat by chance.
        passage_words: Sliding window length in words, or None to disable passage units.
    """

    kind: Literal["line", "paragraph"] = "line"
    min_words: int = 20
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if self.kind not in ("line", "paragraph"):
            raise ValueError(f"unknown kind of unit: {self.kind!r}")


def remove_repeated_units(
    docs: DataFrame, units: UnitConfig = UnitConfig(), rank: Column | None = None
) -> DataFrame:
    """Remove all but the earliest occurrence of each unit from ``text``.

    Occurrences are ordered by their document's integer ``rank`` (nulls last), then by ``doc_id``
    and position. Adds ``n_removed_words``, ``n_removed_chars`` and the ``removed`` spans, as
    half-open code point ranges in the original text. Each span includes the whitespace on one side.

    Null texts stay null. Rows are deduplicated by id, keeping one with the longest text. Rows with
    a null id and all other columns pass through unchanged.
    """
    spark = docs.sparkSession
    docs = corpus.deduplicate_by_id(docs)
    ranked_docs = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"),
        corpus.text_column(),
        F.coalesce(F.lit(0) if rank is None else rank, F.lit(2**63 - 1)).cast("bigint"),
    )
    ranked_docs = ranked_docs.toDF("doc_id", "text", "rank")
    n_bytes = ranked_docs.agg(F.sum(F.octet_length("text"))).first()[0]
    digest_buckets = Buckets.holding(spark, n_bytes, _TEXT_BYTES_PER_BUCKET)
    doc_buckets = Buckets.holding(spark, n_bytes, 4 * _TEXT_BYTES_PER_BUCKET)
    bounds_name = corpus.temp_column_name()
    emit_units = partial(_emit_units, units, digest_buckets)
    # Map-side deduplication depends on a batch's rows, so a retried task must form the same batches.
    sorted_docs = corpus.ensure_min_partitions(ranked_docs).sortWithinPartitions(
        "doc_id"
    )
    occurrences = map_batches(
        sorted_docs, emit_units, PACKED_RECORDS_SCHEMA, _BATCH_BYTES
    )
    repeats = digest_buckets.gather(
        occurrences, partial(_emit_repeats, doc_buckets), PACKED_RECORDS_SCHEMA
    )
    spans = doc_buckets.gather(
        repeats, _spans_per_doc, f"doc_id bigint, {bounds_name} array<int>"
    )
    with releasing_shuffles(spark):
        spans = store(spans, "repeated-units")
    dedup_result = row_function(spark, _cut, _DEDUP_RESULT_SCHEMA)(
        corpus.text_column(), bounds_name
    )
    return corpus.expand_struct(
        corpus.join_on_doc_id(docs, spans, "left"), dedup_result
    ).drop(bounds_name)


def _unit_offsets(texts: TextBatch, words: Spans, kind: str) -> np.ndarray:
    """Return the word offsets of the line or paragraph boundaries in a batch."""
    line_offsets = np.searchsorted(words.starts, texts.lines().starts)
    if kind == "paragraph":
        line_offsets = line_offsets[1:][np.diff(line_offsets) == 0]
    return np.union1d(line_offsets, words.offsets)


def _emit_units(units: UnitConfig, buckets: Buckets, batch: pa.RecordBatch) -> Columns:
    texts = TextBatch(batch["text"], lower=True)
    words = texts.words()
    word_hashes = texts.hashes(words)
    offsets = _unit_offsets(texts, words, units.kind)
    starts, sizes = offsets[:-1], np.diff(offsets)
    digests = np.add.reduceat(
        mix64(word_hashes + concat_ranges(0, sizes).view(np.uint64)), starts
    )
    occurrences = np.stack([starts, sizes, digests.view(np.int64)])[
        :, sizes >= units.min_words
    ]
    if units.passage_words:
        digests, starts, _ = window_hashes(
            word_hashes, words.offsets, units.passage_words
        )
        sizes = np.full_like(starts, units.passage_words)
        occurrences = np.hstack(
            [occurrences, np.stack([starts, sizes, digests.view(np.int64)])]
        )
    starts, sizes, digests = occurrences
    doc_indices = parent_indices(words.offsets)[starts]
    doc_ids, ranks = (
        batch[name].to_numpy()[doc_indices] for name in ("doc_id", "rank")
    )
    records = np.stack(
        [
            doc_ids,
            starts - words.offsets[doc_indices],
            sizes,
            ranks,
            digests,
            0 * doc_ids,
        ]
    )

    is_repeat = _is_repeat(records)
    local_repeats = np.pad(
        _merge_doc_spans(records[:_RANK, is_repeat]), ((0, 3), (0, 0))
    )
    local_repeats[_IS_REPEAT] = 1
    records = np.hstack([records.compress(~is_repeat, axis=1), local_repeats])
    return buckets.parcels(
        records, mix64(records[_DIGEST] + records[_IS_REPEAT] * records[_DOC])
    )


def _is_repeat(records: np.ndarray) -> np.ndarray:
    """Flag all but the earliest occurrence of each digest. Only duplicated digests are ranked."""
    digest_order = np.argsort(records[_DIGEST])
    group_sizes = np.diff(run_offsets(records[_DIGEST][digest_order]))
    duplicate_indices = digest_order[np.repeat(group_sizes > 1, group_sizes)]
    sort_keys = [
        records[field][duplicate_indices]
        for field in (_FIRST_WORD, _DOC, _RANK, _DIGEST)
    ]
    ranked_indices = duplicate_indices[np.lexsort(sort_keys)]
    # A line and a passage may cover the same span, but their digests differ, so they never match.
    is_repeat = np.zeros(records.shape[1], bool)
    is_repeat[ranked_indices[1:]] = np.diff(records[_DIGEST][ranked_indices]) == 0
    return is_repeat


def _emit_repeats(
    by_doc: Buckets, _: int, parts: Iterator[np.ndarray]
) -> Iterator[Columns]:
    earliest = np.empty((_IS_REPEAT + 1, 0), np.int64)
    for batch in coalesce_records(parts, _OCCURRENCES_PER_BATCH):
        records = np.hstack([earliest, batch]) if earliest.size else batch
        is_repeat = _is_repeat(records) | (records[_IS_REPEAT] == 1)
        earliest = records.compress(~is_repeat, axis=1)
        repeats = records[:_RANK, is_repeat]
        yield by_doc.parcels(repeats, mix64(repeats[_DOC]))


def _merge_doc_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent word spans within each document and return them sorted."""
    doc_ids, doc_indices = np.unique(spans[_DOC], return_inverse=True)
    starts = doc_indices << 32 | spans[_FIRST_WORD]
    starts, ends = merge_spans(starts, starts + spans[_N_WORDS])
    return np.stack([doc_ids[starts >> 32], starts & 0xFFFFFFFF, ends - starts])


def _spans_per_doc(_: int, parts: Iterator[np.ndarray]) -> Iterator[Columns]:
    spans = np.empty((_RANK, 0), np.int64)
    for batch in coalesce_records(parts, _OCCURRENCES_PER_BATCH):
        spans = _merge_doc_spans(np.hstack([spans, batch]))
    doc_ids, starts, sizes = spans
    offsets = run_offsets(doc_ids)
    yield doc_ids[offsets[:-1]], to_list_array(
        np.stack([starts, starts + sizes], 1).ravel(), 2 * offsets
    )


def _cut(texts: pa.Array, bounds: pa.Array) -> Columns:
    rows = map(_remove_spans, texts.to_pylist(), bounds.to_pylist())
    return [list(column) for column in zip(*rows)]


def _remove_spans(text: str | None, bounds: list[int] | None) -> tuple:
    """Remove the word spans in ``bounds``, a flat list of alternating start and end indices."""
    if not bounds:
        return text, 0, 0, []
    words = [word.span() for word in _WORD_PATTERN.finditer(text)]
    kept_parts, removed_spans, cursor = [], [], 0
    for start, end in zip(bounds[0::2], bounds[1::2]):
        if start == 0 or "\n" in text[words[start - 1][1] : words[start][0]]:
            span = words[start][0], words[end][0] if end < len(words) else len(text)
        else:
            span = words[start - 1][1], words[end - 1][1]
        kept_parts.append(text[cursor : span[0]])
        removed_spans.append(span)
        cursor = span[1]
    deduped_text = "".join([*kept_parts, text[cursor:]])
    return (
        deduped_text,
        sum(bounds[1::2]) - sum(bounds[0::2]),
        len(text) - len(deduped_text),
        removed_spans,
    )
