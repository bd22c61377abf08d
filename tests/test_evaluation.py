"""Test ranks, metrics, histograms and gains curves for precomputed scores against pandas."""

import numpy as np
import pandas as pd
import pytest

from offerlens.modeling import evaluation
from offerlens.operators import ranking
from tests.helpers import assert_same_rows, make_df, collect_tuples

SCORE_SCHEMA = "transaction_id bigint, split string, target double, prediction double"


@pytest.fixture(scope="module")
def scores():
    rng = np.random.default_rng(5)
    target = rng.integers(0, 61, 900) / 10
    noisy_predictions = np.floor(target + rng.normal(size=900))
    return pd.DataFrame(
        {
            "transaction_id": rng.permutation(900),
            "split": rng.choice(["train", "test"], 900),
            "target": np.where(rng.random(900) < 0.05, np.nan, target),
            "prediction": np.where(rng.random(900) < 0.4, 3, noisy_predictions),
        }
    )


def make_scores_df(spark, scores):
    return make_df(
        spark, scores.replace({np.nan: None}).to_dict("records"), SCORE_SCHEMA
    )


def test_ties_get_average_rank(spark):
    df = make_df(spark, list(enumerate([9, 7, 7, 1, None])), "id int, score int")
    ranked_df = ranking.add_population_ranks(df, {"score": "share"})
    assert [rank for *_, rank in sorted(collect_tuples(ranked_df))] == [
        0.25,
        0.625,
        0.625,
        1.0,
        None,
    ]


def test_metrics_with_heavy_ties(strained_spark, scores):
    report = evaluation.metrics_report(
        make_scores_df(strained_spark, scores)
    ).toPandas()
    for split, rows in scores.dropna().groupby("split"):
        mse = ((rows.target - rows.prediction) ** 2).mean()
        spearman = rows.target.rank().corr(rows.prediction.rank())
        expected = [mse**0.5, 1 - mse / rows.target.var(ddof=0), spearman]
        assert list(report[split]) == pytest.approx(expected)


def test_undefined_metrics_are_null(spark):
    constant_df = make_df(
        spark, [(n, "train", 0.1, 1.1) for n in range(7)], SCORE_SCHEMA
    )
    assert_same_rows(
        evaluation.metrics_report(constant_df),
        [("rmse", 1.0, None), ("r2", None, None), ("spearman_correlation", None, None)],
    )


def test_prediction_histogram(spark, scores):
    histogram = evaluation.prediction_histogram(
        make_scores_df(spark, scores)
    ).toPandas()
    for split, rows in scores.dropna().groupby("split"):
        bins = histogram[histogram.split == split].sort_values("bin")
        low, high = rows.target.min(), rows.target.max()
        assert np.allclose(bins.lower_edge, np.linspace(low, high, 31)[:-1])
        for counts, values in [
            (bins.n_actual, rows.target),
            (bins.n_predicted, rows.prediction),
        ]:
            bin_index = np.clip(
                np.floor(30 * (values - low) / (high - low)), 0, 29
            ).astype(int)
            assert list(counts) == list(np.bincount(bin_index, minlength=30))


def test_residual_histogram_counts_match_bin_edges(spark, scores):
    bins = sorted(
        collect_tuples(evaluation.residual_histogram(make_scores_df(spark, scores)))
    )
    test_scores = scores[scores.split == "test"].dropna()
    residuals = test_scores.target - test_scores.prediction
    _, lower, upper, counts, totals = zip(*bins)
    assert (lower[0], upper[-1], lower[1:]) == (
        residuals.min(),
        residuals.max(),
        upper[:-1],
    )
    assert list(counts) == list(np.histogram(residuals, [*lower, upper[-1]])[0])
    assert set(totals) == {len(residuals)}


def test_histograms_handle_single_value_and_empty_split(spark):
    single_row_df = make_df(spark, [(1, "train", 5.0, 9.0)], SCORE_SCHEMA)
    bins = sorted(collect_tuples(evaluation.prediction_histogram(single_row_df)))
    assert bins == [("train", n, 5.0, int(n == 0), int(n == 0)) for n in range(30)]
    assert evaluation.residual_histogram(single_row_df).isEmpty()
