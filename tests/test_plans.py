"""Test that physical plans scale: few shuffles, pruned scans, no Python UDFs or Cartesian products."""

import re

import pytest

from offerlens import Campaign
from offerlens.queries import cohorts, lifecycle, reports
from tests.helpers import get_physical_plan, get_shuffle_keys


def test_lifecycle_and_treated_cohort_use_single_shuffle(spark, data_dir):
    campaign = Campaign.from_tables(spark, data_dir)
    assert get_shuffle_keys(get_physical_plan(campaign.lifecycle)) == ["account_id"]
    assert get_shuffle_keys(get_physical_plan(campaign.treated())) == ["account_id"]


def test_matching_pushes_down_event_filter_and_prunes_columns(spark, data_dir):
    plan = get_physical_plan(Campaign.from_tables(spark, data_dir).lifecycle)
    assert "In(event, [offer completed,offer received,offer viewed])" in plan
    assert not re.search(r"ReadSchema: .*(amount|reward|load_day|channels)", plan)


def test_control_cutoff_is_pushed_down(spark, data_dir):
    assert "LessThan(time_since_test_start,5.0)" in get_physical_plan(
        cohorts.control_cohort(spark, data_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        cohorts.feature_table,
        cohorts.outcome_window_sensitivity,
        lifecycle.purchase_attribution,
        reports.active_offers_daily,
        reports.gap_survival,
        reports.lifecycle_funnel,
    ],
)
def test_plan_has_no_python_udf_cartesian_product_or_global_window(
    spark, data_dir, query
):
    plan = get_physical_plan(query(spark, data_dir))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    )
