"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), without pruning.

Each text is split on ASCII whitespace, ASCII-lowercased and terminated with an end token. The
history before the first word is padded with start tokens. The highest order uses raw counts, and
lower orders use continuation counts (the number of distinct tokens preceding an n-gram). Unigrams
are interpolated with a uniform distribution over the vocabulary plus one unknown token.

Spark counts every n-gram, and its tasks write the sorted hash arrays. Scoring tasks memory-map
those files, so the model is never collected or broadcast, and scoring requires no shuffle.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import lru_cache, partial
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from offerlens.llm import corpus
from offerlens.llm.array_files import is_mounted
from offerlens.llm.arrays import hash_columns, concat_ranges, segment_sums
from offerlens.llm.hash_arrays import HashTable, MappedTable
from offerlens.llm.ngram_counts import RECORDS_PER_BUCKET, Counts, write_table
from offerlens.llm.parcels import Buckets
from offerlens.llm.tasks import Columns, releasing_shuffles, row_function
from offerlens.llm.text import TextBatch
from offerlens.session import get_num_tasks
from offerlens.sources import filesystem
from offerlens.sources.scratch import Workspace

_START, _UNKNOWN, _FIRST_KNOWN = range(3)
_END_HASH = 0
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_SCORING_BATCH_BYTES = 2**22
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"


@dataclass(frozen=True)
class NgramLevel:
    """The counts and discounts for one n-gram order.

    Attributes:
        table: Each n-gram's count. Below the highest order, it also holds four history statistics:
            the total count of the n-gram's continuations and the number in each discount class.
        discounts: The amounts subtracted from counts of 1, 2, and 3 or more.
    """

    table: HashTable
    discounts: tuple[float, float, float]


@dataclass(frozen=True)
class KneserNey:
    """A fitted Kneser-Ney model backed by array files.

    Attributes:
        arrays: Path prefix of the vocabulary and n-gram array folders.
        vocabulary: Table of token counts, which also assigns token ids.
        levels: The n-gram levels, from lowest to highest order.
        overall: The four history statistics for the empty history.
    """

    arrays: str
    vocabulary: HashTable
    n_tokens: int
    n_types: int
    levels: tuple[NgramLevel, ...] = ()
    overall: tuple[int, ...] = ()

    @classmethod
    def fit(cls, docs: DataFrame, folder: str, order: int = 3) -> "KneserNey":
        """Fit on the ``text`` of all rows, including duplicates, and save to a new folder.

        Null or empty text yields only the end token. Empty input produces an empty vocabulary.
        """
        if order < 1:
            raise ValueError("the order must be at least 1")
        spark = docs.sparkSession
        arrays = filesystem.qualify_path(
            spark, filesystem.join(folder, f"arrays-{uuid4().hex}")
        )
        texts = corpus.ensure_min_partitions(docs.select(corpus.text_column()))
        with releasing_shuffles(spark), Workspace(spark, "n-grams") as workspace:
            word_counts = Counts.of(
                texts, _token_counts, 1, Buckets(get_num_tasks(spark)), workspace
            )
            vocabulary = write_table(
                [word_counts], f"{arrays}-words", "words", exact=True
            )
            model = cls(arrays, vocabulary, word_counts.total, word_counts.n_distinct)
            _distribute_model_files(spark, f"{arrays}-words")
            buckets = Buckets.holding(spark, word_counts.total, RECORDS_PER_BUCKET)
            ngrams = Counts.of(
                texts, partial(_extract_ngrams, model, order), order, buckets, workspace
            )
            model = _write_levels(model, ngrams)
        model_json = json.dumps(asdict(model)).encode()
        filesystem.write_bytes(spark, filesystem.join(folder, "model.json"), model_json)
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KneserNey":
        """Load a saved model, even if its folder has moved."""

        def decode_object(fields: dict):
            if "files" in fields:
                files = {int(bucket): name for bucket, name in fields["files"].items()}
                return HashTable(**fields | {"files": files})
            return NgramLevel(**fields) if "discounts" in fields else fields

        model_json = spark.read.text(filesystem.join(folder, "model.json")).first()[0]
        model = cls(**json.loads(model_json, object_hook=decode_object))
        arrays = filesystem.join(folder, os.path.basename(model.arrays))
        return replace(model, arrays=filesystem.qualify_path(spark, arrays))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the log10 probability of the text) and per-token ``perplexity``.

        Also adds ``n_tokens``, ``n_known`` and ``base_score``, a unigram baseline with add-one
        smoothing. Every row is scored independently, including duplicates and rows with a null id.
        Null or empty text yields only the end token.
        """
        spark = docs.sparkSession
        for part in ("words", "levels"):
            _distribute_model_files(spark, f"{self.arrays}-{part}")
        score_udf = row_function(
            spark, partial(_score_batch, self), _SCORES_SCHEMA, _SCORING_BATCH_BYTES
        )
        return corpus.expand_struct(
            corpus.ensure_min_partitions(docs), score_udf(corpus.text_column())
        )


def estimate_discounts(count_freqs: tuple[int, ...]) -> tuple[float, float, float]:
    """Estimate the three discounts from the counts of counts for frequencies one to four.

    Falls back to 0.5, 1 and 1.5 when sparse data makes any estimate undefined or non-positive.
    """
    if not all(count_freqs):
        return _FALLBACK_DISCOUNTS
    scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    discounts = tuple(
        k - (k + 1) * scale * count_freqs[k] / count_freqs[k - 1] for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _write_levels(
    model: KneserNey, ngrams: Counts, *history_stats: Counts
) -> KneserNey:
    """Recursively write the tables for this n-gram order and all lower orders, lowest first."""
    if ngrams.width > 1:
        with Workspace(ngrams.parcels.sparkSession, "n-grams") as workspace:
            histories = ngrams.shortened(_history_records, 4, workspace)
            model = _write_levels(
                model, ngrams.shortened(_suffix_records, 1, workspace), histories
            )
    else:
        n1, n2, *_ = ngrams.spectrum
        n3_plus = ngrams.n_distinct - n1 - n2
        model = replace(model, overall=(ngrams.total, n1, n2, n3_plus))
    table = write_table(
        [ngrams, *history_stats], f"{model.arrays}-levels", f"order{ngrams.width}"
    )
    return replace(
        model,
        levels=(*model.levels, NgramLevel(table, estimate_discounts(ngrams.spectrum))),
    )


def _suffix_records(ngrams: np.ndarray) -> np.ndarray:
    return np.vstack([ngrams[1:-1], np.ones_like(ngrams[-1])])


def _history_records(ngrams: np.ndarray) -> np.ndarray:
    counts = ngrams[-1]
    return np.vstack([ngrams[:-2], counts, counts == 1, counts == 2, counts > 2])


def _distribute_model_files(spark: SparkSession, folder: str) -> None:
    """Copy model files to each executor if they are remote and so cannot be memory-mapped."""
    if not is_mounted(folder) and filesystem.exists(spark, folder):
        spark.sparkContext.addFile(folder, recursive=True)


@lru_cache(maxsize=1)
def _mapped_tables(arrays: str) -> dict[str, MappedTable]:
    """Return the per-worker cache that keeps the last used model memory-mapped across tasks."""
    return {}


def _open_table(model: KneserNey, part: str, table: HashTable) -> MappedTable:
    tables = _mapped_tables(model.arrays)
    folder = f"{model.arrays}-{part}"
    if table.name not in tables:
        local_path = (
            folder if is_mounted(folder) else SparkFiles.get(os.path.basename(folder))
        )
        tables[table.name] = MappedTable(local_path, table)
    return tables[table.name]


def _tokenize(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique token hashes, each token's index into them, and per-text token offsets."""
    texts = TextBatch(column, lower=True)
    words = texts.words()
    codes, unique_hashes = pd.factorize(
        np.insert(texts.hashes(words), words.offsets[1:], _END_HASH)
    )
    return unique_hashes, codes, words.offsets + np.arange(len(words.offsets))


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        unique_hashes, codes, _ = _tokenize(batch[0])
        yield np.stack([unique_hashes.view(np.int64), np.bincount(codes)])


def _ngram_ids(ids: np.ndarray, offsets: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the token ids of the n-gram ending at each token, from left to right."""
    positions = concat_ranges(0, np.diff(offsets))
    return [
        np.where(positions >= lag, np.roll(ids, lag), _START)
        for lag in reversed(range(order))
    ]


def _extract_ngrams(
    model: KneserNey, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    vocabulary = _open_table(model, "words", model.vocabulary)
    for batch in batches:
        unique_hashes, codes, offsets = _tokenize(batch[0])
        ids = (vocabulary.numbers(hash_columns([unique_hashes])) + _FIRST_KNOWN)[codes]
        yield np.stack([*_ngram_ids(ids, offsets, order), np.ones_like(ids)])


def _score_batch(model: KneserNey, column: pa.Array) -> Columns:
    unique_hashes, codes, offsets = _tokenize(column)
    vocabulary = _open_table(model, "words", model.vocabulary)
    lookup_keys = hash_columns([unique_hashes])
    ids = vocabulary.numbers(lookup_keys) + _FIRST_KNOWN
    (counts,), value_indices = vocabulary.look_up(lookup_keys)
    base_scores = np.log10((counts + 1) / (model.n_tokens + model.n_types + 1))[
        value_indices
    ]
    scores = segment_sums(
        np.log10(_token_probabilities(model, ids, codes, offsets)), offsets, float
    )
    n_tokens = np.diff(offsets)
    n_known = segment_sums((ids != _UNKNOWN)[codes], offsets)
    return (
        n_tokens,
        n_known,
        segment_sums(base_scores[codes], offsets, float),
        scores,
        10 ** (-scores / n_tokens),
    )


def _token_probabilities(
    model: KneserNey, ids: np.ndarray, codes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute the probability of each token in ``ids[codes]``, interpolating from unigrams up.

    The n-gram ending at one token is the history of the next, so each level needs only one lookup.
    """
    ngrams = _ngram_ids(ids[codes], offsets, len(model.levels))
    probs = 1 / (model.n_types + 1)
    history_stats = np.array(model.overall)[:, None]
    history_indices = 0
    for order, level in enumerate(model.levels, start=1):
        hashes = hash_columns(ngrams[-order:] if order > 1 else [ids])
        start_hash = hash_columns(np.full((order, 1), _START))
        values, value_indices = _open_table(model, "levels", level.table).look_up(
            np.append(hashes, start_hash)
        )
        ngram_indices = value_indices[:-1] if order > 1 else value_indices[codes]
        discounted = (
            values[0] - np.array([0, *level.discounts])[np.minimum(values[0], 3)]
        )
        count_weight, backoff_weight = _weights(level, history_stats)
        probs = (
            discounted[ngram_indices] * count_weight[history_indices]
            + probs * backoff_weight[history_indices]
        )
        history_stats = values[1:]
        history_indices = np.roll(ngram_indices, 1)
        history_indices[offsets[:-1]] = value_indices[-1]
    return probs


def _weights(
    level: NgramLevel, history_stats: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each history's weights for the discounted count and the lower-order probability."""
    total, *n_discounted = history_stats
    count_weight = 1 / np.maximum(total, 1)
    discount_mass = sum(
        discount * n for discount, n in zip(level.discounts, n_discounted)
    )
    return count_weight, np.where(total > 0, discount_mass * count_weight, 1)
