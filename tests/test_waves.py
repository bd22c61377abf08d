"""Test the wave job and the models trained on randomized waves."""

import numpy as np
import pytest

from offerlens import cli
from offerlens.plans import wave_job
from offerlens.queries import waves, waves_sql
from offerlens.sources.stages import read_stage
from tests.helpers import assert_same_rows, run_sql


def spearman(x, y):
    return x.rank().corr(y.rank())


def test_job_overwrites_table_and_quarantines_invalid_assignments(
    spark, awkward_dir, tmp_path
):
    for spend_window in ("1", "4"):
        cli.main(["waves", awkward_dir, str(tmp_path), "--spend-window", spend_window])
    outcomes = read_stage(spark, tmp_path / wave_job.OUTCOMES_TABLE)
    assert_same_rows(outcomes, run_sql(waves_sql.WAVE_OUTCOMES, awkward_dir))
    rejected_sql = f"""SELECT *, if(account_id IS NULL, 'no account', 'draws disagree')
                 FROM wave_assignments
                 ANTI JOIN ({waves_sql.WAVE_OUTCOMES}) USING (account_id, wave)"""
    quarantine = read_stage(spark, tmp_path / wave_job.REJECTED_ASSIGNMENTS_TABLE)
    assert_same_rows(quarantine, run_sql(rejected_sql, awkward_dir))


def test_predicted_uplift_is_calibrated_and_ranks_offers(spark, data_dir):
    predictions = waves.fit_uplift_model(spark, data_dir).toPandas()
    by_account = predictions.groupby("account_id")
    assert len(predictions) == by_account.ngroups * predictions.offer_id.nunique()
    assert np.isfinite(predictions.predicted_uplift).all()
    assert (by_account.spend_without_offer.nunique() == 1).all()

    account_mean_uplift = by_account.predicted_uplift.transform("mean")
    predictions["is_better"] = predictions.predicted_uplift > account_mean_uplift
    outcomes = run_sql(waves_sql.WAVE_OUTCOMES, data_dir).to_pandas()
    treated = dict(list(outcomes.merge(predictions).groupby("split")))
    baseline_spend = by_account.spend_without_offer.first().reset_index()
    holdout = dict(
        list(outcomes[~outcomes.is_offer].merge(baseline_spend).groupby("split"))
    )
    observed_effect = treated["train"].spend.mean() - holdout["train"].spend.mean()
    assert treated["train"].predicted_uplift.mean() == pytest.approx(
        observed_effect, rel=0.3
    )
    assert spearman(holdout["test"].spend, holdout["test"].spend_without_offer) >= 0.15
    mean_spend = treated["test"].groupby("is_better").spend.mean()
    assert mean_spend[True] >= 1.1 * mean_spend[False]


def test_named_features_model_ranks_unseen_customers(spark, data_dir):
    splits = dict(
        list(waves.fit_named_features(spark, data_dir).toPandas().groupby("split"))
    )
    train, test = splits["train"], splits["test"]
    assert ((train.spend - train.prediction) ** 2).mean() < train.spend.var(ddof=0)
    assert spearman(test.spend, test.prediction) >= 0.25
