"""Document quality filtering with two base rules and a decision list learned from labelled data."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.draws import random_bits
from offerlens.llm import corpus
from offerlens.llm.arrays import (
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from offerlens.llm.decision_list import SequentialCovering, DecisionList
from offerlens.llm.tasks import Columns, row_function
from offerlens.llm.text import WHITESPACE, TextBatch, byte_class, window_hashes
from offerlens.sources.scratch import checkpoint

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
_WINDOW_WORDS = 5
_CHUNK_WORDS = 100
_CONTINUATION_BYTES = range(0x80, 0xC0)
# Byte classes to count. word_chars skips UTF-8 continuation bytes to count each character once.
_CHARACTER_COUNTS = {
    "word_chars": byte_class(set(range(256)) - {*WHITESPACE, *_CONTINUATION_BYTES}),
    "n_symbols": byte_class(b"#*$%&|<>"),
    "n_capitals": byte_class(string.ascii_uppercase.encode()),
    "n_digits": byte_class(string.digits.encode()),
    "n_punctuation": byte_class(string.punctuation.encode()),
}
COUNT_COLUMNS = (
    "n_words",
    "n_fresh_words",
    "n_short_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_COUNTS,
)
# Features available to rules in addition to n_words, as (numerator, denominator).
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "fresh_word_share": ("n_fresh_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    learner: SequentialCovering = SequentialCovering(),
    seed: int = 42,
) -> DecisionList:
    """Learn rules that reject documents whose ``quality`` in ``labels`` is 0.

    Samples at most ``max_examples`` labelled documents and collects only their features. Null
    labels and ids are ignored, and the lowest label per id is used. Documents that fail the base
    rules are excluded from training. No rules are learned unless both classes are present.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") == 0).alias("is_bad")).dropna()
    )
    sample_key = random_bits("quality example", seed, "doc_id")
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = checkpoint(
        matched_labels.orderBy(sample_key, "doc_id").limit(max_examples)
    )
    texts = corpus.deduplicate_by_id(corpus.select_texts_with_id(docs))
    train_docs = corpus.join_on_doc_id(
        corpus.ensure_min_partitions(texts), sampled_labels, "inner"
    )
    train_docs = train_docs.withColumn("counts", _counts_column(docs)).where(
        ~_fails_base_rules(F.col("counts"))
    )
    train_rows = train_docs.select(
        sample_key.alias("draw"), "is_bad", _statistics(F.col("counts")).alias("all")
    )
    examples = train_rows.toArrow().sort_by("draw")
    feature_struct = examples["all"].combine_chunks()
    features = {
        field.name: feature_struct.field(field.name).to_numpy()
        for field in feature_struct.type
    }
    return learner.fit(features, examples["is_bad"].to_numpy())


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add :data:`COUNT_COLUMNS`, ``base_failed``, the first matching ``rule`` and ``kept``.

    Words are split on ASCII whitespace. Only non-blank lines are counted, and a duplicate line
    equals an earlier one. Repeat words belong to a 5-gram that occurs more than once in the text.
    Fresh words are the distinct words per 100-word chunk, so their share does not fall with length.
    ``base_failed`` means fewer than 10 words or over 20% repeat words, so null texts fail.
    Each row is evaluated independently, including duplicate rows and rows with a null id.
    """
    with_counts, result, counts_name = _apply_quality_rules(docs, rules)
    return corpus.expand_struct(with_counts, result).drop(counts_name)


def filter_by_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged and without a shuffle."""
    with_counts, result, counts_name = _apply_quality_rules(docs, rules)
    return with_counts.where(result["kept"]).drop(counts_name)


def _apply_quality_rules(
    docs: DataFrame, rules: DecisionList
) -> tuple[DataFrame, Column, str]:
    """Return ``docs`` with a counts struct, the result expression and the counts column name."""
    counts_name = corpus.temp_column_name()
    counts = F.col(counts_name)
    rule = rules.first_match(_statistics(counts))
    result = F.struct(
        *(counts[name].alias(name) for name in COUNT_COLUMNS),
        _fails_base_rules(counts).alias("base_failed"),
        rule.alias("rule"),
        (~_fails_base_rules(counts) & rule.isNull()).alias("kept"),
    )
    return (
        corpus.ensure_min_partitions(docs).withColumn(
            counts_name, _counts_column(docs)
        ),
        result,
        counts_name,
    )


def _fails_base_rules(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def _statistics(counts: Column) -> Column:
    ratios = (
        (counts[numerator] / F.greatest(counts[denominator], F.lit(1))).alias(name)
        for name, (numerator, denominator) in _RATIOS.items()
    )
    return F.struct(counts["n_words"].cast("double").alias("n_words"), *ratios)


def _counts_column(docs: DataFrame) -> Column:
    schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    return row_function(docs.sparkSession, _count_batch, schema)(corpus.text_column())


def _count_batch(column: pa.Array) -> Columns:
    texts = TextBatch(column)
    words, lines = texts.words(), texts.lines()
    word_hashes = texts.hashes(words)
    has_words = np.diff(np.searchsorted(words.starts, lines.ends), prepend=0) > 0
    is_distinct_line, _ = _occurrence_masks(texts.hashes(lines), lines.offsets)
    chunk_starts = np.flatnonzero(
        concat_ranges(0, np.diff(words.offsets)) % _CHUNK_WORDS == 0
    )
    is_distinct_word, _ = _occurrence_masks(
        word_hashes, np.append(chunk_starts, len(word_hashes))
    )
    windows, window_starts, window_offsets = window_hashes(
        word_hashes, words.offsets, _WINDOW_WORDS
    )
    _, is_repeated = _occurrence_masks(windows, window_offsets)
    in_repeated_window = np.zeros(len(word_hashes), bool)
    in_repeated_window[window_starts[is_repeated, None] + np.arange(_WINDOW_WORDS)] = (
        True
    )
    return (
        np.diff(words.offsets),
        segment_sums(is_distinct_word, words.offsets),
        segment_sums(words.ends - words.starts <= 3, words.offsets),
        segment_sums(in_repeated_window, words.offsets),
        segment_sums(has_words, lines.offsets),
        segment_sums(has_words & ~is_distinct_line, lines.offsets),
        *map(texts.count, _CHARACTER_COUNTS.values()),
    )


def _occurrence_masks(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks selecting, per segment, one occurrence of each hash and all repeated hashes."""
    keys = hashes + mix64(parent_indices(offsets))
    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    is_representative, is_repeated = np.zeros((2, len(keys)), bool)
    is_representative[order[runs[:-1]]] = True
    is_repeated[order] = np.repeat(np.diff(runs) > 1, np.diff(runs))
    return is_representative, is_repeated
