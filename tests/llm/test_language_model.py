"""Tests for the Kneser-Ney model against a pure-Python reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from offerlens.llm import queries
from offerlens.llm.array_files import is_mounted
from offerlens.llm.language_model import KneserNey, estimate_discounts
from offerlens.llm.ngram_counts import sum_by_tuple
from tests.helpers import assert_same_rows
from tests.llm.corpora import TextGenerator, documents, split_words

START, END = " start", " end"


def ngrams(text, order):
    tokens = [START] * (order - 1) + split_words(text) + [END]
    return [tuple(tokens[n : n + order]) for n in range(len(tokens) - order + 1)]


def fit_reference_model(texts, order):
    counts = Counter(ngram for text in texts for ngram in ngrams(text, order))
    discounted_counts = {}
    context_totals = Counter()
    backoff_mass = defaultdict(float)
    for _ in range(order):
        counts_of_counts = Counter(counts.values())
        discounts = estimate_discounts(tuple(counts_of_counts[n] for n in (1, 2, 3, 4)))
        for ngram, count in counts.items():
            discounted_counts[ngram] = count - discounts[min(count, 3) - 1]
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += count - discounted_counts[ngram]
        n_types, counts = len(counts), Counter(ngram[1:] for ngram in counts)

    def ngram_prob(ngram):
        backoff_prob = ngram_prob(ngram[1:]) if len(ngram) > 1 else 1 / (n_types + 1)
        total = context_totals[ngram[:-1]]
        return (
            (discounted_counts.get(ngram, 0) + backoff_mass[ngram[:-1]] * backoff_prob)
            / total
            if total
            else backoff_prob
        )

    return ngram_prob


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts((100, 50, 20, 10)) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts((5, 0, 1, 1))
        == estimate_discounts((9, 1, 50, 1))
        == (0.5, 1, 1.5)
    )


def test_sum_by_tuple_is_exact_for_large_ids():
    records = np.array([[2**40, 1, 2**40], [2**41, 5, 2**41], [7, 2**42, 7], [1, 2, 3]])
    assert sum_by_tuple(records, 3).T.tolist() == [
        [1, 5, 2**42, 2],
        [2**40, 2**41, 7, 4],
    ]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    generator = TextGenerator(14, n_distinct=300)
    texts = generator.numbered(
        [generator.prose(n) for n in (*range(120), 20_000)] + ["a b c d"] * 9
    )
    train_texts = {doc_id: text for doc_id, text in texts.items() if doc_id % 4}
    KneserNey.fit(documents(spark, train_texts), f"{tmp_path}/model", order)
    scored_df = KneserNey.load(spark, f"{tmp_path}/model").score(
        documents(spark, texts)
    )

    ngram_prob = fit_reference_model(train_texts.values(), order)
    counts = Counter(
        token for text in train_texts.values() for (token,) in ngrams(text, 1)
    )
    for context in (ngram[:-1] for ngram in ngrams("a b c unseen", order)):
        assert sum(
            ngram_prob((*context, token)) for token in [*counts, "unseen"]
        ) == pytest.approx(1)
    expected = []
    for doc_id, text in texts.items():
        token_counts = [counts[token] for (token,) in ngrams(text, 1)]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        score = sum(math.log10(ngram_prob(ngram)) for ngram in ngrams(text, order))
        expected.append(
            (
                doc_id,
                len(token_counts),
                len(token_counts) - token_counts.count(0),
                base_score,
                score,
            )
        )
    assert_same_rows(scored_df.drop("text", "perplexity"), expected)


def test_model_on_hadoop_filesystem_matches_local_scores(spark, tmp_path):
    generator = TextGenerator(18, n_distinct=300)
    docs = documents(spark, generator.numbered([generator.prose(n) for n in range(40)]))
    local_model = KneserNey.fit(docs, f"{tmp_path}/model", order=2)
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.store.link./models", tmp_path.as_uri())
    remote_model = KneserNey.load(spark, "viewfs://store/models/model")
    assert not is_mounted(remote_model.arrays)
    for _ in range(2):
        assert_same_rows(remote_model.score(docs), local_model.score(docs))


def test_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    scores = queries.language_model_scores(spark, data_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 7 == 2 for n in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores[~scores.held_out].n_tokens.sum()}
    held_out = scores[scores.held_out]
    assert held_out.score.sum() > held_out.base_score.sum()
