"""Remove near-duplicates of earlier lines using an exact set similarity join on their words.

1. Count all words in a fixed-size table to rank them by rarity.
2. Reduce each line to a digest of its word set and a prefix of its rarest words. Deduplicate
   identical sets by digest, keeping only the earliest line.
3. Group lines by prefix word and generate candidate pairs with :mod:`prefix_filter`.
4. Fetch the candidates' text and verify the Jaccard similarity of their word sets.

One earlier match is enough to remove a line, so the first round limits the candidates per line and
compares lines that share a frequent word only within blocks. Unmatched lines go through further
rounds until their candidates are exhausted. This finds every duplicate without generating all
pairs for large groups of near-duplicates.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm import corpus
from offerlens.llm.arrays import (
    to_binary_array,
    from_binary_array,
    hash_columns,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    sorted_distinct,
)
from offerlens.llm.parcels import PACKED_RECORDS_SCHEMA, Buckets, pack, unpack
from offerlens.llm.prefix_filter import Entries, PrefixFilter
from offerlens.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    map_partitions,
    releasing_shuffles,
)
from offerlens.llm.text import TextBatch
from offerlens.operators.skew import join_dimension
from offerlens.sources.scratch import Workspace, store

_LINE_KEYS = ["doc_id", "line"]
_MATCH_KEYS = ["match_doc_id", "match_line"]
_SUMMARIES_SCHEMA = (
    "doc_id bigint, line bigint, digest_sum bigint, digest_xor bigint, size bigint, "
    "low_parity bigint, high_parity bigint, prefix_size bigint, prefix binary"
)
# Each scan result is either a candidate pair or an entry needed in a later round.
_SCAN_RESULTS_SCHEMA = ", ".join(
    f"{name} bigint" for name in (*Entries._fields, "is_open", *_MATCH_KEYS, "n_shared")
)
_WORD_BITS = 40
_COUNTER_BITS = 22
_COUNTER_BUCKETS = Buckets(16)
_ENTRIES_PER_BUCKET = 2**18
_SUMMARY_BATCH_BYTES = 2**22
_LIMIT_GROWTH_FACTOR = 32


@dataclass(frozen=True)
class LineJoinConfig:
    """Settings for the line similarity join. Only ``threshold`` affects which lines are removed.

    Attributes:
        threshold: Minimum Jaccard similarity between two lines' word sets.
        block_size: Approximate maximum number of lines compared per prefix word in one task.
        first_candidates: Candidate limit per line and prefix word in the first round.
    """

    threshold: float = 0.8
    block_size: int = 50_000
    first_candidates: int = 2

    def __post_init__(self) -> None:
        if not 0.1 <= self.threshold <= 1:
            raise ValueError("the threshold must lie between 0.1 and 1")

    @property
    def filter(self) -> PrefixFilter:
        """The prefix filter for this threshold."""
        return PrefixFilter(Fraction(self.threshold).limit_denominator(10_000))


def remove_similar_lines(
    docs: DataFrame, join: LineJoinConfig = LineJoinConfig()
) -> DataFrame:
    """Remove the lines identified by :func:`find_similar_lines` from ``text``.

    Adds ``n_lines`` (before removal), ``n_removed`` and ``removed_lines`` (zero-based indices).
    Blank lines are kept. Null text stays null and has no lines. Rows are deduplicated by id,
    keeping one with the longest text. Rows with a null id and all other columns are unchanged.
    """
    df, result_col = _with_deduplicated_text(docs, join)
    return corpus.expand_struct(df, F.col(result_col)).drop(result_col)


def drop_similar_lines(
    docs: DataFrame, join: LineJoinConfig = LineJoinConfig()
) -> DataFrame:
    """Like :func:`remove_similar_lines`, but add no columns and drop documents that become blank."""
    df, result_col = _with_deduplicated_text(docs, join)
    text = F.col(result_col)["text"]
    n_removed = F.col(result_col)["n_removed"]
    retained_docs = df.where((n_removed == 0) | text.rlike(r"[^\x20\x09-\x0D]"))
    return retained_docs.withColumn("text", text).drop(result_col)


def find_similar_lines(
    docs: DataFrame, join: LineJoinConfig = LineJoinConfig()
) -> DataFrame:
    """Return the ``doc_id`` and ``line`` of each near-duplicate line, with one earlier match.

    Lines are split on line feeds and ordered by document id and line number. Words are split on
    ASCII whitespace and ASCII-lowercased. The earlier line may itself be a duplicate. Rows are
    deduplicated by id, keeping the longest text. Rows with a null id are ignored.
    """
    return _similar_lines(
        corpus.deduplicate_by_id(corpus.select_texts_with_id(docs)), join
    )


def _with_deduplicated_text(
    docs: DataFrame, join: LineJoinConfig
) -> tuple[DataFrame, str]:
    """Add a struct of deduplicated text and line counts; return the DataFrame and column name."""
    docs = corpus.deduplicate_by_id(docs)
    duplicates = _similar_lines(corpus.select_texts_with_id(docs), join)
    temp_col = corpus.temp_column_name()
    removed_by_doc = duplicates.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("line")).alias(temp_col)
    )
    removed_indices = F.coalesce(temp_col, F.array().cast("array<bigint>"))

    def remove_lines(lines: Column) -> Column:
        n_lines = F.zeroifnull(F.array_size(lines)).cast("bigint")
        retained_indices = F.array_except(
            F.sequence(F.lit(0), n_lines - 1), removed_indices
        )
        deduped_text = F.array_join(
            F.transform(retained_indices, lambda line: lines[line]), "\n"
        )
        return F.struct(
            F.when(F.col(temp_col).isNull(), corpus.text_column())
            .otherwise(deduped_text)
            .alias("text"),
            n_lines.alias("n_lines"),
            F.array_size(removed_indices).cast("bigint").alias("n_removed"),
            removed_indices.alias("removed_lines"),
        )

    # Explode a single-element array so the struct is evaluated once, not once per field access.
    result = F.explode(
        F.transform(F.array(F.split(corpus.text_column(), "\n")), remove_lines)
    )
    joined = corpus.join_on_doc_id(docs, store(removed_by_doc, "removed-lines"), "left")
    return joined.withColumn(temp_col, result), temp_col


def _similar_lines(texts: DataFrame, join: LineJoinConfig) -> DataFrame:
    spark = texts.sparkSession
    with releasing_shuffles(spark), Workspace(spark, "line-dedup") as workspace:
        partitioned = corpus.ensure_min_partitions(texts)
        rarity = spark.sparkContext.broadcast(_count_words(partitioned))
        summaries = map_batches(
            partitioned, partial(_summarise_lines, join, rarity), _SUMMARIES_SCHEMA
        )
        summaries = workspace.store(summaries)
        lines = corpus.mark_exact_duplicates(
            summaries,
            ["digest_sum", "digest_xor"],
            dict(zip(_LINE_KEYS, _MATCH_KEYS)),
            workspace,
        )
        n_entries = summaries.agg(F.sum("prefix_size")).first()[0] or 0
        buckets = Buckets.holding(spark, n_entries, _ENTRIES_PER_BUCKET)
        unique_lines = lines.where(~F.col("is_copy")).select(
            *_LINE_KEYS, "size", "low_parity", "high_parity", "prefix"
        )
        emit_prefixes = partial(_emit_prefixes, join, rarity, buckets)
        packed_entries = map_batches(
            unique_lines, emit_prefixes, PACKED_RECORDS_SCHEMA, _SUMMARY_BATCH_BYTES
        )
        scan_results = buckets.gather(
            packed_entries, partial(_scan_bucket, join), _SCAN_RESULTS_SCHEMA
        )
        matches = _resolve_matches(
            workspace.store(scan_results), texts, join, workspace
        )
        rarity.unpersist()
        exact_duplicates = lines.where("is_copy").select(*_LINE_KEYS, *_MATCH_KEYS)
        return store(exact_duplicates.unionByName(matches), "similar-lines")


def _resolve_matches(
    scan_results: DataFrame,
    texts: DataFrame,
    join: LineJoinConfig,
    workspace: Workspace,
) -> DataFrame:
    """Verify candidates in rounds until every line is matched or has no candidates left."""
    is_pair = F.col("n_shared") > 0
    build_side = scan_results.where(~is_pair).select(
        *Entries._fields, F.lit(False).alias("is_left")
    )
    matches = _verify_candidates(scan_results.where(is_pair), texts, join, workspace)
    limit = join.first_candidates
    while True:
        unmatched = scan_results.where(F.col("is_open") == 1).join(
            matches, _LINE_KEYS, "left_anti"
        )
        probe_side = unmatched.select(
            *Entries._fields, F.lit(True).alias("is_left")
        ).distinct()
        probe_side = workspace.store(probe_side)
        if probe_side.isEmpty():
            return matches
        limit *= _LIMIT_GROWTH_FACTOR
        entries = probe_side.unionByName(build_side)
        cells = corpus.partition_into_cells(
            entries, "word", F.lit(1), join.block_size, workspace
        )
        scan = partial(_scan_cells, join, limit)
        scan_results = workspace.store(
            map_groups(cells, ["word", *corpus.CELL_KEYS], scan, _SCAN_RESULTS_SCHEMA)
        )
        matches = matches.unionByName(
            _verify_candidates(scan_results.where(is_pair), texts, join, workspace)
        )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, join: LineJoinConfig, workspace: Workspace
) -> DataFrame:
    """Return each line's earliest candidate that meets the Jaccard similarity threshold."""
    has_min_overlap = (F.count("*") >= F.min("n_shared")).alias("enough")
    pairs = workspace.store(
        candidates.groupBy(*_LINE_KEYS, *_MATCH_KEYS)
        .agg(has_min_overlap)
        .where("enough")
    )
    if pairs.isEmpty():
        return pairs.drop("enough")
    lines_to_fetch = pairs.select(*_LINE_KEYS).union(pairs.select(*_MATCH_KEYS))
    lines_to_fetch = workspace.store(
        lines_to_fetch.groupBy("doc_id").agg(F.collect_set("line").alias("wanted"))
    )
    doc_lines = corpus.join_on_doc_id(texts, lines_to_fetch, "inner").withColumn(
        "lines", F.split("text", "\n")
    )
    selected_lines = F.transform(
        "wanted",
        lambda line: F.struct(
            line.alias("line"), F.col("lines")[line].alias("content")
        ),
    )
    lowercased = F.translate("content", string.ascii_uppercase, string.ascii_lowercase)
    contents = doc_lines.select("doc_id", F.inline(selected_lines)).withColumn(
        "content", lowercased
    )
    contents = workspace.store(contents)
    # One early line can be a candidate for many others; join_dimension handles this key skew.
    pair_texts = join_dimension(
        pairs, contents.toDF(*_MATCH_KEYS, "other"), _MATCH_KEYS
    ).join(contents, _LINE_KEYS)
    word_sets = pair_texts.withColumns(
        {name: _word_set(name) for name in ("content", "other")}
    )
    numerator, denominator = join.filter.threshold.as_integer_ratio()
    overlap = F.size(F.array_intersect("content", "other")).cast("bigint")
    total_size = (F.size("content") + F.size("other")).cast("bigint")
    match = F.when(
        overlap * (numerator + denominator) >= total_size * numerator,
        F.struct(*_MATCH_KEYS),
    )
    earliest = (
        word_sets.groupBy(*_LINE_KEYS)
        .agg(F.min(match).alias("match"))
        .dropna(subset="match")
    )
    return workspace.store(earliest.select(*_LINE_KEYS, "match.*"))


def _word_set(line_col: str) -> Column:
    normalized = F.regexp_replace(line_col, r"[\x09-\x0D]", " ")
    return F.array_except(F.split(normalized, " "), F.array(F.lit("")))


def _count_words(texts: DataFrame) -> np.ndarray:
    """Estimate word frequencies in 2**22 hashed counters, quantized as ceil(4 * log2(count)).

    Hash collisions inflate the estimates, which makes prefixes less selective but does not affect
    correctness. In return, the table is bounded at 4 MiB for any corpus.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(2**_COUNTER_BITS, np.int64)
        for batch in batches:
            batch_texts = TextBatch(batch["text"], lower=True)
            np.add.at(
                counts,
                _top_bits(batch_texts.hashes(batch_texts.words()), _COUNTER_BITS),
                1,
            )
        records = _nonzero_counts(counts)
        yield _COUNTER_BUCKETS.parcels(records, records[0].view(np.uint64))

    def merge_counts(bucket: int, parts: Iterator[np.ndarray]) -> Iterator[Columns]:
        counts = np.zeros(2**_COUNTER_BITS, np.int64)
        for counter_indices, n in parts:
            counts[counter_indices] += n
        yield [bucket], [pack(_nonzero_counts(counts))]

    partial_counts = map_partitions(
        texts.select("text"), count_partition, PACKED_RECORDS_SCHEMA
    )
    log_counts = np.zeros(2**_COUNTER_BITS, np.uint8)
    for row in _COUNTER_BUCKETS.gather(
        partial_counts, merge_counts, PACKED_RECORDS_SCHEMA
    ).collect():
        counter_indices, n = unpack(row.parcel)
        log_counts[counter_indices] = np.ceil(4 * np.log2(n))
    return log_counts


def _nonzero_counts(counts: np.ndarray) -> np.ndarray:
    counter_indices = np.flatnonzero(counts)
    return np.stack([counter_indices, counts[counter_indices]])


def _top_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    return (hashes >> (64 - n_bits)).view(np.int64)


def _summarise_lines(
    join: LineJoinConfig, rarity: Broadcast, batch: pa.RecordBatch
) -> Columns:
    texts = TextBatch(batch["text"], lower=True)
    words, lines = texts.words(), texts.lines()
    codes, vocabulary = pd.factorize(texts.hashes(words))
    by_hash = np.argsort(vocabulary)
    log_counts = rarity.value[_top_bits(vocabulary[by_hash], _COUNTER_BITS)]
    by_rarity = by_hash[np.argsort(log_counts, kind="stable")]
    ranks = np.empty_like(by_rarity)
    ranks[by_rarity] = np.arange(len(ranks))

    line_indices = parent_indices(
        np.append(np.searchsorted(words.starts, lines.starts), len(codes))
    )
    line_word_keys = sorted_distinct(line_indices << 32 | ranks[codes])
    offsets = run_offsets(line_word_keys >> 32)
    starts, sizes = offsets[:-1], np.diff(offsets)
    hashes = vocabulary[by_rarity][line_word_keys & 0xFFFFFFFF]
    nonblank_lines = line_word_keys[starts] >> 32
    doc_indices = parent_indices(lines.offsets)[nonblank_lines]

    bits = np.uint64(1) << (hashes & 63)
    high_parity = np.bitwise_xor.reduceat(bits * (hashes >> 6 & 1), starts)
    low_parity = np.bitwise_xor.reduceat(bits, starts) ^ high_parity
    prefix_sizes = join.filter.prefix_sizes(sizes)
    prefixes = _top_bits(hashes[concat_ranges(starts, prefix_sizes)], _WORD_BITS)
    return (
        batch["doc_id"].take(doc_indices),
        nonblank_lines - lines.offsets[doc_indices],
        np.add.reduceat(hashes, starts).view(np.int64),
        np.bitwise_xor.reduceat(hashes, starts).view(np.int64),
        sizes,
        low_parity.view(np.int64),
        high_parity.view(np.int64),
        prefix_sizes,
        to_binary_array(prefixes, sizes_to_offsets(prefix_sizes)),
    )


def _emit_prefixes(
    join: LineJoinConfig, rarity: Broadcast, buckets: Buckets, batch: pa.RecordBatch
) -> Columns:
    """Bucket prefix entries by word, salting frequent words with a 1-based block id (0 otherwise)."""
    words, offsets = from_binary_array(batch["prefix"], np.int64)
    sizes = np.diff(offsets)
    line_fields = {
        name: np.repeat(batch[name].to_numpy(), sizes)
        for name in batch.column_names[:-1]
    }
    entries = Entries(word=words, position=concat_ranges(0, sizes), **line_fields)
    n_blocks = np.ceil(2 ** (np.arange(248) / 4) / join.block_size).astype(np.uint64)
    n_blocks = n_blocks[rarity.value[words >> (_WORD_BITS - _COUNTER_BITS)]]
    frequent = np.flatnonzero(n_blocks > 1)
    blocks = np.zeros_like(words)
    line_hashes = hash_columns([entries.doc_id[frequent], entries.line[frequent]])
    blocks[frequent] = 1 + line_hashes % n_blocks[frequent]
    return buckets.parcels(
        np.stack([blocks, *entries]), mix64(blocks << _WORD_BITS | words)
    )


def _scan_bucket(
    join: LineJoinConfig, _: int, parts: Iterator[np.ndarray]
) -> Iterator[Columns]:
    records = np.hstack(list(parts))
    groups = pd.factorize(records[0] << _WORD_BITS | records[1])[0]
    order = np.argsort(groups << 32 | Entries(*records[1:]).size)
    blocks, *fields = records.take(order, axis=1)
    entries, groups = Entries(*fields), groups[order]
    scan = join.filter.scan(entries, groups, entries, groups, join.first_candidates)
    later = entries.take(scan.probes)
    n_shared = np.where(scan.is_cut[scan.probes], 1, join.filter.n_shared(later.size))
    is_pending = scan.is_cut | (blocks > 0)
    carryover = np.flatnonzero(is_pending | scan.is_needed)
    yield _build_scan_results(
        later,
        entries.take(scan.partners),
        n_shared,
        entries.take(carryover),
        is_pending[carryover],
    )


def _scan_cells(
    join: LineJoinConfig, limit: int, cells: pa.RecordBatch, offsets: np.ndarray
) -> Columns:
    entries = Entries(*(cells[name].to_numpy() for name in Entries._fields))
    groups = parent_indices(offsets)
    order = np.argsort(groups << 32 | entries.size)
    is_probe = cells["is_left"].to_numpy(zero_copy_only=False)[order]
    left, right = order[is_probe], order[~is_probe]
    probe_side = entries.take(left)
    build_side = entries.take(right)
    scan = join.filter.scan(probe_side, groups[left], build_side, groups[right], limit)
    return _build_scan_results(
        probe_side.take(scan.probes),
        build_side.take(scan.partners),
        1,
        probe_side.take(scan.is_cut),
        True,
    )


def _build_scan_results(
    later: Entries, earlier: Entries, n_shared, carryover: Entries, is_pending
) -> Columns:
    pairs = np.broadcast_arrays(*later, 0, earlier.doc_id, earlier.line, n_shared)
    entries = np.broadcast_arrays(*carryover, is_pending, 0, 0, 0)
    return [np.concatenate(column, dtype=np.int64) for column in zip(pairs, entries)]
