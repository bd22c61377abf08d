"""Near-duplicate detection with MinHash LSH, verified by exact Jaccard similarity.

1. Compute each document's signature: the minima of many universal hash functions over its shingles.
   Documents with identical shingle sets are collapsed to one representative.
2. Bucket documents by LSH band and compare signatures within each bucket. All members of an
   oversized bucket are linked without comparison. The connected components of these links are the
   candidate clusters.
3. Re-read only the candidates' texts and split oversized clusters with :mod:`crowds`. Compare the
   full shingle sets within each cluster. The connected components of those links are the result.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm import corpus
from offerlens.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    hash_columns,
    sizes_to_offsets,
    concat_ranges,
    sorted_distinct,
    segment_sums,
)
from offerlens.llm.components import connected_components
from offerlens.llm.crowds import split_oversized_groups
from offerlens.llm.linking import link_groups, link_small_groups
from offerlens.llm.tasks import Columns, map_batches, releasing_shuffles
from offerlens.llm.text import TextBatch, window_hashes
from offerlens.operators.skew import join_dimension
from offerlens.sources.scratch import Workspace, store

_SIGNATURES_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, signature binary, bands array<bigint>"
_MAX_STD_DEVIATIONS = 5.5
_CACHE_SIZED_BATCH = 2**18


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false-negative rate for a pair exactly at the threshold is about three
    in a million.

    Attributes:
        threshold: Minimum Jaccard similarity for two documents to be linked.
        shingle_words: Words per shingle.
        n_bands: Bands per signature.
        band_size: MinHash values per band.
        block_size: Maximum size of a group that is compared in a single task. Affects how the
            work is distributed, not the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 5
    seed: int = 42
    block_size: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def n_hashes(self) -> int:
        """The length of a signature."""
        return self.n_bands * self.band_size

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a ratio of integers."""
        return Fraction(self.threshold).limit_denominator(10_000)


def find_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each ``doc_id``.

    Text is split on ASCII whitespace, with A to Z lowercased. Shingles are compared by 64-bit hash.
    A text with too few words counts as one shingle. A null text or one without words has no
    shingles and is never linked. A component's id is its smallest ``doc_id``, which is the one kept.

    Rows are deduplicated by id, keeping the longest text. Rows with a null id are excluded, and
    other columns are ignored.
    """
    return _find_components(
        corpus.deduplicate_by_id(corpus.select_texts_with_id(docs)), settings
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one document per group of near-duplicates, preserving all columns.

    At most one row is kept per id. Rows with a null id or without words are never treated as
    near-duplicates.
    """
    docs = corpus.deduplicate_by_id(docs)
    components = _find_components(corpus.select_texts_with_id(docs), settings)
    return corpus.join_on_doc_id(
        docs, components.where(~F.col("kept")).select("doc_id"), "left_anti"
    )


def _find_components(texts: DataFrame, settings: MinHashConfig) -> DataFrame:
    spark = texts.sparkSession
    with releasing_shuffles(spark), Workspace(spark, "near-dedup") as workspace:
        compute_signatures = partial(_compute_signatures, settings)
        signatures = map_batches(
            corpus.ensure_min_partitions(texts),
            compute_signatures,
            _SIGNATURES_SCHEMA,
            _CACHE_SIZED_BATCH,
        )
        signatures = workspace.store(signatures)
        has_words = F.col("n_shingles") > 0
        flagged = corpus.mark_exact_duplicates(
            signatures.where(has_words), ["digest"], {"doc_id": "original"}, workspace
        )
        clusters = _candidate_clusters(
            flagged.where(~F.col("is_copy")), settings, workspace
        )
        shingle_sets = map_batches(
            corpus.join_on_doc_id(texts, clusters, "inner"),
            partial(_build_shingle_payloads, settings),
            "group bigint, doc_id bigint, payload binary",
        )
        shingle_sets = split_oversized_groups(
            workspace.store(shingle_sets),
            settings.exact_threshold,
            settings.block_size,
            workspace,
        )
        comparison = partial(_compare_sets, settings.exact_threshold)
        verified_links = link_groups(
            shingle_sets, comparison, settings.block_size, workspace
        )
        components = connected_components(verified_links, workspace).withColumnRenamed(
            "doc_id", "original"
        )
        members = flagged.select(
            "doc_id", "n_shingles", F.coalesce("original", "doc_id").alias("original")
        ).union(signatures.where(~has_words).select("doc_id", "n_shingles", "doc_id"))
        component_id = F.coalesce("component_id", "original")
        result = join_dimension(members, components, ["original"]).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == F.col("doc_id")).alias("kept"),
        )
        return store(result, "near-duplicates")


def _candidate_clusters(
    signatures: DataFrame, settings: MinHashConfig, workspace: Workspace
) -> DataFrame:
    """Return the cluster (``group``) of each candidate ``doc_id``.

    A candidate shares an LSH bucket with a similar signature or falls in an oversized bucket.
    """
    doc_bands = signatures.select("doc_id", F.explode("bands").alias("group"))
    buckets = doc_bands.groupBy("group").agg(
        F.count("*").alias("size"),
        F.min("doc_id").alias("first"),
        F.bit_xor(F.xxhash64("doc_id")).alias("membership"),
    )
    # Very similar documents collide in most bands, so deduplicate buckets with the same members.
    candidate_buckets = (
        buckets.where(F.col("size") > 1)
        .groupBy("size", "first", "membership")
        .agg(F.min("group").alias("group"))
        .select(
            "group", "first", (F.col("size") > settings.block_size).alias("is_crowded")
        )
    )
    assignments = join_dimension(
        doc_bands, workspace.store(candidate_buckets), ["group"]
    ).dropna(subset="first")
    assignments = workspace.store(assignments)
    payloads = signatures.select("doc_id", F.col("signature").alias("payload"))
    members = assignments.where(~F.col("is_crowded")).join(payloads, "doc_id")
    links = link_small_groups(members, partial(_compare_signatures, settings))
    links = links.union(assignments.where("is_crowded").select("doc_id", "first"))
    clusters = connected_components(links, workspace).withColumnRenamed(
        "component_id", "group"
    )
    roots = (
        clusters.select("group")
        .distinct()
        .select(F.col("group").alias("doc_id"), "group")
    )
    return workspace.store(clusters.unionByName(roots))


def _shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    texts = TextBatch(column, lower=True)
    words = texts.words()
    word_hashes = texts.hashes(words)
    shingle_hashes, _, offsets = window_hashes(word_hashes, words.offsets, width)
    shingle_sets = [
        sorted_distinct(shingles)
        for shingles in np.split(shingle_hashes, offsets[1:-1])
    ]
    n_words = np.diff(words.offsets)
    for i in np.flatnonzero((n_words > 0) & (n_words < width)):
        shingle_sets[i] = hash_columns(
            word_hashes[words.offsets[i] : words.offsets[i + 1], None]
        )
    return shingle_sets


def _compute_signatures(settings: MinHashConfig, batch: pa.RecordBatch) -> Columns:
    shingle_sets = _shingle_sets(batch["text"], settings.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    all_shingles = np.concatenate(shingle_sets)
    non_empty = np.flatnonzero(sizes)
    starts = sizes_to_offsets(sizes)[non_empty]
    # Multiply-shift hashing: the upper half of the product with a random odd number.
    multipliers = np.random.default_rng(settings.seed).integers(
        0, 2**64, settings.n_hashes, np.uint64
    )
    products = np.empty_like(all_shingles)
    minhashes = np.zeros((settings.n_hashes, len(shingle_sets)), np.uint64)
    minhashes[:, non_empty] = [
        np.minimum.reduceat(np.multiply(all_shingles, multiplier, out=products), starts)
        for multiplier in multipliers | np.uint64(1)
    ]
    minhashes >>= 32
    bands = minhashes.reshape(settings.band_size, settings.n_bands, len(shingle_sets))
    band_hashes = (
        hash_columns(bands).view(np.int64) + np.arange(settings.n_bands)[:, None]
    )
    row_offsets = np.arange(len(shingle_sets) + 1)
    return (
        batch["doc_id"],
        sizes,
        [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        to_binary_array(
            minhashes.T.astype(np.uint8).ravel(), row_offsets * settings.n_hashes
        ),
        to_list_array(band_hashes.T.ravel(), row_offsets * settings.n_bands),
    )


def _build_shingle_payloads(settings: MinHashConfig, batch: pa.RecordBatch) -> Columns:
    shingle_sets = _shingle_sets(batch["text"], settings.shingle_words)
    return (
        batch["group"],
        batch["doc_id"],
        [shingles.tobytes() for shingles in shingle_sets],
    )


def _compare_signatures(settings: MinHashConfig, payloads: pa.Array):
    """Return a predicate for pairs whose similarity may reach the threshold.

    Signatures store one byte of each MinHash value.
    """
    signatures = from_binary_array(payloads)[0].reshape(
        len(payloads), settings.n_hashes
    )
    expected_matches = settings.n_hashes * settings.threshold
    min_matches = expected_matches - _MAX_STD_DEVIATIONS * math.sqrt(
        expected_matches * (1 - settings.threshold)
    )

    def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
        return (signatures[candidates] == signatures[query]).sum(axis=1) >= min_matches

    return is_similar


def _compare_sets(least: Fraction, payloads: pa.Array):
    """Return a predicate for Jaccard similarity >= ``least``, using exact integer arithmetic."""
    shingles, offsets = from_binary_array(payloads, np.uint64)
    codes, distinct_shingles = pd.factorize(shingles)
    sizes = np.diff(offsets)

    def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
        in_query = np.zeros(len(distinct_shingles), bool)
        in_query[codes[offsets[query] : offsets[query + 1]]] = True
        candidate_codes = codes[concat_ranges(offsets[candidates], sizes[candidates])]
        overlap = segment_sums(
            in_query[candidate_codes], sizes_to_offsets(sizes[candidates])
        )
        return (
            overlap * least.denominator
            >= (sizes[query] + sizes[candidates] - overlap) * least.numerator
        )

    return is_similar
