"""Test sketches, resampling and weighting against exact computations on the full dataset."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from offerlens.queries import baselines, cohorts, cohorts_sql, preparation_sql, reports
from offerlens.reports import exposure, lift
from offerlens.schema import CUSTOMER_FEATURES, RECEIVED, TIME
from tests.helpers import make_df, run_sql, collect_tuples

ARM_SCHEMA = (
    "account_id string, is_offer boolean, offer_type string, target double, age bigint, "
    "credit_card_limit double, account_age int"
)


def assert_near_position(values, estimate, expected_rank, tolerance):
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    assert min_rank <= max_rank
    assert min_rank - tolerance <= expected_rank <= max_rank + tolerance


def test_reach_is_exact_for_small_groups(spark, awkward_dir):
    expected_sql = f"""SELECT offer_id, event, count(*), count(DISTINCT account_id)
                   FROM ({preparation_sql.CLEAN_EVENTS})
                   WHERE event IN ('offer received', 'offer viewed', 'offer completed')
                     AND account_id IS NOT NULL AND offer_id IS NOT NULL GROUP BY ALL"""
    reach = reports.approx_offer_reach(spark, awkward_dir)
    assert sorted(collect_tuples(reach)) == sorted(
        collect_tuples(run_sql(expected_sql, awkward_dir))
    )


def test_large_group_reach_is_within_tolerance_and_ignores_duplicates(spark):
    events = spark.range(300_000).select(
        F.col("id").cast("string").alias("account_id"),
        F.lit("X").alias("offer_id"),
        F.lit(RECEIVED).alias("event"),
    )
    reach = exposure.estimate_offer_reach(events).first().approx_accounts
    reach_with_duplicates = (
        exposure.estimate_offer_reach(events.union(events).repartition(3))
        .first()
        .approx_accounts
    )
    assert reach == reach_with_duplicates == pytest.approx(300_000, rel=0.03)


def test_purchase_quantiles(spark, data_dir):
    events = run_sql(preparation_sql.CLEAN_EVENTS, data_dir).to_pandas()
    purchases = events[events.event == "transaction"].dropna(
        subset=[TIME, "transaction_amount"]
    )
    amounts_by_day = dict(
        list(purchases.groupby(np.floor(purchases[TIME])).transaction_amount)
    )
    rows = collect_tuples(reports.approx_purchase_quantiles(spark, data_dir))
    assert {day: n for day, n, *_ in rows} == {
        day: len(amounts) for day, amounts in amounts_by_day.items()
    }
    for day, n, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert_near_position(
                amounts_by_day[day], estimate, quantile * n, 0.002 * n + 1
            )


def test_gains_deciles(spark, data_dir):
    table = run_sql(cohorts_sql.TRAINING_TABLE, data_dir).to_pandas()
    rows = table[table.is_offer & table.credit_card_limit.notna()]
    deciles = sorted(collect_tuples(baselines.approx_gains_deciles(spark, data_dir)))
    assert [decile for decile, *_ in deciles] == list(range(1, 11))
    assert deciles[-1][1] == rows.credit_card_limit.min()
    for decile, cutoff, *metrics in deciles:
        n = len(rows)
        selected = rows[rows.credit_card_limit >= cutoff]
        assert_near_position(
            -rows.credit_card_limit, -cutoff, n * decile / 10, 0.005 * n + 1
        )
        assert metrics == pytest.approx(
            [len(selected), selected.target.sum(), rows.target.sum()]
        )


def test_bootstrap_matches_cluster_robust_standard_error(spark, data_dir):
    table = run_sql(cohorts_sql.TRAINING_TABLE_WITH_ZEROS, data_dir).to_pandas()
    controls = table[~table.is_offer]
    rows = cohorts.bootstrap_spend_lift(spark, data_dir).collect()
    assert {row.offer_type for row in rows} == set(table[table.is_offer].offer_type)

    def compute_account_influence(arm):
        return (
            ((arm.target - arm.target.mean()) / len(arm)).groupby(arm.account_id).sum()
        )

    for row in rows:
        treated = table[table.is_offer & table.offer_type.isin([row.offer_type])]
        assert row.n_treated == len(treated)
        assert row.lift == pytest.approx(treated.target.mean() - controls.target.mean())
        if treated.account_id.nunique() >= 100:
            robust_se = np.linalg.norm(
                compute_account_influence(treated).sub(
                    compute_account_influence(controls), fill_value=0
                )
            )
            assert row.std_error == pytest.approx(robust_se, rel=0.25)
            assert robust_se < row.lift - row.ci_low < 3 * robust_se
            assert robust_se < row.ci_high - row.lift < 3 * robust_se


def test_lift_is_null_without_controls(spark):
    table = make_df(spark, [("A", True, None, 5.0)], ARM_SCHEMA)
    assert collect_tuples(lift.bootstrap_spend_lift(table)) == [
        (None, 1, None, None, None, None)
    ]


def test_raking_matches_row_level_reference(spark, awkward_dir):
    table = run_sql(cohorts_sql.TRAINING_TABLE_WITH_ZEROS, awkward_dir).to_pandas()
    for feature in CUSTOMER_FEATURES:
        values = table[feature]
        table[feature] = np.where(
            values.isna(), 2, values < values[table.is_offer].mean()
        )
    treated = table[table.is_offer]
    controls = table[~table.is_offer].assign(weight=1.0)
    for feature in CUSTOMER_FEATURES * 20:
        target_marginal = controls[feature].map(
            treated[feature].value_counts(normalize=True)
        )
        current_marginal = (
            controls.groupby(feature).weight.transform("sum") / controls.weight.sum()
        )
        controls["weight"] *= target_marginal / current_marginal
    expected = dict(zip(controls.account_id, controls.weight / controls.weight.mean()))
    assert dict(
        collect_tuples(cohorts.rake_control_weights(spark, awkward_dir))
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("ages", "expected"),
    [
        ({"treated": 30, "alike": 40, "unlike": None}, {"alike": 2.0, "unlike": 0.0}),
        ({"treated": 30, "unlike": 20}, {"unlike": None}),
        ({"alone": 20}, {"alone": None}),
    ],
)
def test_raking_with_controls_outside_common_support(spark, ages, expected):
    rows = [(name, name == "treated", None, 0.0, age) for name, age in ages.items()]
    assert (
        dict(
            collect_tuples(lift.rake_control_weights(make_df(spark, rows, ARM_SCHEMA)))
        )
        == expected
    )
