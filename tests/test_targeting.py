"""Test propensity, uplift and offer allocation against held-out data and brute-force baselines."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from offerlens import Campaign
from offerlens.modeling import targeting, uplift
from offerlens.modeling.learners import forest_classifier
from offerlens.modeling.model import TrainingSet
from offerlens.queries import models, models_sql
from offerlens.reports import lift
from offerlens.schema import PURCHASE, RAW_LOG, RAW_PROFILE, RECEIVED
from offerlens.sources.scratch import checkpoint
from tests.helpers import assert_same_rows, make_df, run_sql, collect_tuples

OPTION_SCHEMA = "segment int, offer_id string, reward bigint, gain double"


def roc_auc(y_true: pd.Series, y_score: pd.Series) -> float:
    n_pos, n_neg = y_true.sum(), (~y_true).sum()
    return (y_score.rank()[y_true].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.fixture(scope="module")
def campaign(spark, awkward_dir):
    return Campaign.from_tables(spark, awkward_dir)


@pytest.fixture(scope="module")
def planted_wave(spark, campaign):
    """A synthetic randomized wave: no effect on high spenders, +4 per unit of reward otherwise."""
    rng, rows = random.Random(4), []
    rewards = {"week": 10, "short": 2, None: 0}
    for n in range(4000):
        credit_limit = rng.choice([0.0, 5000.0, 9000.5])
        offer_id = rng.choice(list(rewards))
        spend = (
            100 if credit_limit > 9000 else 10 + 4 * rewards[offer_id]
        ) + rng.gauss(0, 1)
        split = "train" if n % 2 else "test"
        rows.append(
            (
                str(n),
                offer_id,
                offer_id is not None,
                spend,
                split,
                30,
                credit_limit,
                100,
            )
        )
    schema = (
        "account_id string, offer_id string, is_offer boolean, target double, split string, "
        "age bigint, credit_card_limit double, account_age int"
    )
    return checkpoint(
        make_df(spark, rows, schema).join(campaign.offers, "offer_id", "left")
    )


@pytest.fixture(scope="module")
def uplift_model(planted_wave):
    return uplift.UpliftModel.fit(planted_wave)


def test_completion_propensity_is_calibrated_and_predictive(spark, data_dir):
    scored = models.completion_propensity(spark, data_dir).toPandas()
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert scored.probability.between(0, 1).all()
    assert train.probability.mean() == pytest.approx(train.completed.mean(), abs=0.03)
    assert roc_auc(test.completed, test.probability) > 0.62


def test_expected_spend_is_calibrated_and_predictive(spark, data_dir):
    preds = models.expected_spend_model(spark, data_dir).toPandas()
    train = preds[preds.split == "train"]
    test = preds[preds.split == "test"]
    assert np.allclose(
        preds.expected_spend, preds.purchase_probability * preds.spend_if_purchase
    )
    assert train.expected_spend.mean() == pytest.approx(train.target.mean(), rel=0.1)
    assert roc_auc(test.purchased, test.purchase_probability) > 0.62
    assert test.expected_spend.rank().corr(test.target.rank()) > 0.3


def test_classifier_handles_single_class(spark):
    df = spark.range(30).withColumns({"x": F.col("id") % 3, "happened": F.lit(False)})
    model = TrainingSet.prepare(df, ["x"], "happened", ["id"]).fit(forest_classifier())
    assert {row.prediction for row in model.score(df).collect()} == {0.0}


def test_first_wave_includes_accounts_with_at_most_one_offer(campaign, awkward_dir):
    wave = uplift.first_wave(
        campaign.events, campaign.profiles, campaign.catalog, campaign.experiment
    )
    actual = wave.select("account_id", "is_offer", "offer_id", "target")
    assert_same_rows(actual, run_sql(models_sql.FIRST_WAVE, awkward_dir))


def test_first_wave_recovers_known_effect_from_raw_log(spark, campaign):
    rng = random.Random(5)
    log = []
    day_four_events = []
    for n in range(3000):
        is_treated = rng.random() < 0.6
        spend = rng.choice([0, 10, 30]) + 8 * is_treated
        log += [
            (n, RECEIVED, day, {"offer id": "week"})
            for day in [0.0] * is_treated + [12.0]
        ]
        log += [(n, PURCHASE, 2.0, {"amount": float(spend)})] * (spend > 0)
        day_four_events += [(n, RECEIVED, 4.0, {"offer id": "short"})] * (spend >= 30)

    def compute_lifts(n_profiles, events):
        profiles = make_df(
            spark, [{"id": str(n)} for n in range(n_profiles)], RAW_PROFILE
        )
        rows = [(event_id, str(n), *rest) for event_id, (n, *rest) in enumerate(events)]
        synthetic = Campaign(
            campaign.raw_offers, profiles, make_df(spark, rows, RAW_LOG)
        )
        inputs = (
            synthetic.events,
            synthetic.profiles,
            synthetic.catalog,
            synthetic.experiment,
        )
        return lift.compute_offer_spend_lift(uplift.first_wave(*inputs)).collect()

    (baseline,) = compute_lifts(3000, log)
    assert (
        baseline.lift == pytest.approx(8, abs=3 * baseline.std_error)
        and baseline.std_error < 0.5
    )
    assert_same_rows(compute_lifts(4000, log + day_four_events), [baseline])


def test_randomized_wave_lift_matches_true_effect(planted_wave):
    lifts = {
        row.offer_id: row
        for row in lift.compute_offer_spend_lift(planted_wave).collect()
    }
    assert set(lifts) == {"week", "short"}
    for offer_id, true_effect in [("week", 40 * 2 / 3), ("short", 8 * 2 / 3)]:
        assert lifts[offer_id].lift == pytest.approx(
            true_effect, abs=3 * lifts[offer_id].std_error
        )


def test_uplift_curves_isolate_incremental_spend(planted_wave, campaign, uplift_model):
    curves = targeting.policy_uplift_curves(
        planted_wave, campaign.offers, uplift_model
    ).toPandas()
    uplift_at_30_pct = curves[curves.pct_pop == 0.3].set_index("policy").uplift
    assert uplift_at_30_pct["uplift"] == pytest.approx(24, abs=3)
    assert uplift_at_30_pct["usual_spend"] == pytest.approx(0, abs=1)
    test = planted_wave.where(F.col("split") == "test").toPandas()
    means = test.groupby("is_offer").target.mean()
    full_population = curves[curves.pct_pop == 1]
    assert len(curves) == 40
    assert np.allclose(
        full_population.extra_spend, (means[True] - means[False]) * len(test)
    )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_best_offers_match_brute_force_scoring(
    request, session, awkward_dir, uplift_model
):
    campaign = Campaign.from_tables(request.getfixturevalue(session), awkward_dir)
    model = uplift_model.with_offer
    profiles = campaign.profiles
    scored_pairs = model.score(profiles.crossJoin(campaign.offers)).toPandas()
    ranked_pairs = scored_pairs.sort_values(
        ["prediction", "offer_id"], ascending=[False, True]
    )
    no_offer_df = profiles.join(campaign.offers, F.lit(False), "left")
    baselines = dict(
        collect_tuples(model.score(no_offer_df).select("account_id", "prediction"))
    )
    expected = [
        (r.account_id, r.offer_id, r.prediction, baseline, r.prediction - baseline)
        for r in ranked_pairs.drop_duplicates("account_id").itertuples()
        for baseline in [baselines[r.account_id]]
    ]
    assert_same_rows(targeting.best_offers(profiles, campaign.offers, model), expected)


def test_budget_is_allocated_to_responsive_accounts(campaign, uplift_model):
    allocation = targeting.allocate_offers(
        campaign.profiles, campaign.offers, uplift_model, 100
    )
    result = allocation.join(campaign.profiles, "account_id").toPandas()
    assert len(result) == result.account_id.nunique() == campaign.profiles.count()
    assert 90 < result.reward.sum() <= 100
    assert result[result.credit_card_limit > 9000].reward.sum() == 0


def test_campaign_budgets_are_allocated_independently(
    spark, campaign, uplift_model, tmp_path
):
    uplift_model.save(tmp_path / "model")
    inputs = (
        campaign.profiles,
        campaign.offers,
        uplift.UpliftModel.load(tmp_path / "model"),
    )
    budgets = [(1, 100.0), (2, 350.5), (3, None), (4, -1.0)]
    budgets_df = make_df(spark, budgets, "campaign_id bigint, budget double")
    expected = [
        (campaign_id, *row)
        for campaign_id, budget in budgets[:2]
        for row in targeting.allocate_offers(*inputs[:2], uplift_model, budget)
        .dropna()
        .collect()
    ]
    assert_same_rows(targeting.allocate_campaigns(*inputs, budgets_df), expected)


@pytest.mark.parametrize("budget", [0, 75, 10_000])
def test_allocation_optimality_gap_is_bounded_by_max_gain(strained_spark, budget):
    rng = random.Random(budget)
    options = [
        (segment, f"offer {n}", reward, rng.uniform(-4, 4 + reward))
        for segment in range(8)
        for n, reward in enumerate([0, 1, 2, 2, 3, 5, 8])
    ]
    accounts = {f"account {n}": rng.randrange(9) for n in range(60)}
    best_by_cost = {0: 0.0}
    for segment in accounts.values():
        prev_states = list(best_by_cost.items())
        for _, _, reward, gain in (
            option for option in options if option[0] == segment
        ):
            for cost, total in prev_states:
                best_by_cost[cost + reward] = max(
                    best_by_cost.get(cost + reward, 0), total + gain
                )

    allocation = targeting.allocate(
        make_df(
            strained_spark, list(accounts.items()), "account_id string, segment int"
        ),
        make_df(strained_spark, options, OPTION_SCHEMA),
        budget,
    ).collect()

    def get_optimal_gain(max_cost):
        return max(total for cost, total in best_by_cost.items() if cost <= max_cost)

    spent = sum(r.reward for r in allocation)
    gained = sum(r.predicted_uplift for r in allocation)
    assert sorted(row.account_id for row in allocation) == sorted(accounts)
    assert all(
        (accounts[row[0]], *row[1:]) in options for row in allocation if row.offer_id
    )
    assert spent <= budget and gained == pytest.approx(get_optimal_gain(spent))
    assert gained >= get_optimal_gain(budget) - max(gain for *_, gain in options)
