"""Test quality metrics against a Python reference and learned rules against held-out labels."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from offerlens.llm import quality
from offerlens.llm.decision_list import Condition, SequentialCovering, DecisionList
from offerlens.llm.queries import read_table
from tests.helpers import make_df, collect_tuples
from tests.llm.corpora import TextGenerator, documents, split_words


def reference_quality_metrics(text):
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_distinct_in_blocks = len(
        {(position // 100, word) for position, word in enumerate(words)}
    )
    word_stats = len(words), n_distinct_in_blocks, sum(map(len, words))
    return (
        *word_stats,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
        not failed,
    )


def test_quality_metrics_match_reference(spark):
    generator = TextGenerator(9)
    corpus = [
        generator.prose(n) + "a# <b> c d e\n" * (n % 4) for n in (*range(60), 50_000)
    ]
    corpus += [" ".join(map(str, [*range(45), *range(5)][start:])) for start in (0, 1)]
    texts = generator.numbered(corpus)
    columns = (
        "n_words n_fresh_words word_chars n_symbols n_dup_lines n_repeat_words".split()
    )
    quality_df = quality.evaluate_quality(documents(spark, texts), DecisionList(()))
    actual_df = quality_df.select("doc_id", *columns, "base_failed", "kept")
    assert sorted(collect_tuples(actual_df)) == [
        (n, *reference_quality_metrics(texts[n])) for n in sorted(texts)
    ]


def test_recovers_known_conjunctions_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 9000))))
    true_labels = ((features["a"] > 0.7) & (features["b"] <= 0.4)) | (
        features["c"] > 0.9
    )
    noisy_labels = true_labels ^ (rng.random(9000) < 0.03)
    model = SequentialCovering().fit(
        {name: x[:6000] for name, x in features.items()}, noisy_labels[:6000]
    )
    rule_features = [
        {condition.statistic for condition in rule} for rule in model.rules
    ]
    assert (
        any({"a", "b"} <= names for names in rule_features) and len(rule_features) <= 4
    )

    rows = list(zip(*(x[6000:].tolist() for x in (*features.values(), true_labels))))
    holdout_df = make_df(
        spark, rows, "a double, b double, c double, d double, is_bad boolean"
    )
    is_rejected = model.first_match(F.struct(*"abcd")).isNotNull()
    assert holdout_df.where(is_rejected == F.col("is_bad")).count() > 0.99 * len(rows)


def test_first_match_returns_name_of_first_matching_rule(spark):
    lower_bound = Condition("x", ">", 2)
    upper_bound = Condition("x", "<=", 3)
    rule = DecisionList(((lower_bound, upper_bound), (lower_bound,))).first_match(
        F.struct(F.col("id").alias("x"))
    )
    assert collect_tuples(spark.range(2, 5).select(rule)) == [
        (None,),
        ("x > 2 and x <= 3",),
        ("x > 2",),
    ]


def test_single_class_or_empty_labels_produce_no_rules():
    for is_bad in (np.zeros(9, bool), np.ones(9, bool), np.zeros(0, bool)):
        assert (
            SequentialCovering().fit({"x": np.arange(len(is_bad))}, is_bad).rules == ()
        )


def test_learned_rules_generalize_to_held_out_labels(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_train = F.col("doc_id") % 2 == 0
    rules = quality.learn_rules(docs, labels.where(is_train))
    assert rules == quality.learn_rules(docs.repartition(9), labels.where(is_train))
    holdout = (
        quality.evaluate_quality(docs, rules)
        .join(labels.where(~is_train), "doc_id")
        .toPandas()
    )
    assert holdout[holdout.quality == 1].kept.mean() > 0.95
    assert holdout[holdout.quality == 0].kept.mean() < 0.1

    # Build a synthetic book from the distinct lines of good documents, shuffling each line's words.
    good_texts = holdout[(holdout.quality == 1) & holdout.kept].text
    lines = sorted({line for text in good_texts for line in text.split("\n")})
    rng = np.random.default_rng(1)
    book = "\n".join(" ".join(rng.permutation(line.split())) for line in lines)
    assert quality.filter_by_quality(documents(spark, {0: book}), rules).count() == 1
