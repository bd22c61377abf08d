"""Test edge cases of individual cleaning steps."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from offerlens import Experiment
from offerlens.functions import money, statistics
from offerlens.operators import cleaning
from tests.helpers import make_df, collect_tuples


def test_channel_flags(spark):
    channel_lists = [None, [], ["web", "web", "Mobile"], ["social", None]]
    offers = make_df(
        spark, [(channels,) for channels in channel_lists], "channels array<string>"
    )
    assert collect_tuples(cleaning.channel_flags(offers)) == [
        (None, None, None, None),
        (0, 0, 0, 0),
        (1, 0, 0, 0),
        (None, None, None, 1),
    ]


def test_account_age_requires_valid_yyyymmdd_date(spark):
    proleptic_age_days = (date(2019, 1, 1) - date(1582, 10, 10)).days
    expected_ages = {"20170212": 688, "20190102": -1, "15821010": proleptic_age_days}
    invalid_dates = [
        "20170229",
        "2017021",
        "201702120",
        " 20170212",
        "20170212\n",
        "00000101",
        None,
    ]
    expected_ages |= dict.fromkeys(invalid_dates)
    profiles = make_df(
        spark,
        [(text, text) for text in expected_ages],
        "text string, registered_on string",
    )
    assert (
        dict(collect_tuples(cleaning.add_account_age(profiles, Experiment().as_of)))
        == expected_ages
    )


def test_coerce_types_preserves_precision(spark):
    texts = ["9007199254740993", "12.0", "nan", "None", "1e30", None]
    df = make_df(spark, [(text, text) for text in texts], "id string, time string")
    ids, times = zip(
        *collect_tuples(cleaning.coerce_types(df, ids=["id"], numbers=["time"]))
    )
    assert ids == (9007199254740993, 12, None, None, None, None)
    assert times[1:] == (12.0, None, None, 1e30, None)


def test_fractional_ids_are_coerced_to_null(spark):
    df = make_df(
        spark, [("12.7", 12.5), ("-3.000", -3.0)], "text string, number double"
    )
    assert collect_tuples(cleaning.coerce_types(df, ["text", "number"], [])) == [
        (None, None),
        (-3, -3),
    ]


def test_money_aggregates_are_exact(spark):
    amounts = {
        "dimes": [0.1] * 10,
        "nothing": [None],
        "giant": [1e25, 5.0],
        "dime": [0.1],
    }
    rows = [(name, amount) for name, values in amounts.items() for amount in values]
    groups = make_df(spark, rows, "name string, amount double").groupBy("name")
    results = groups.agg(
        F.array(money.total(F.col("amount")), money.mean(F.col("amount")))
    )
    assert dict(collect_tuples(results)) == {
        "dimes": [1.0, 0.1],
        "nothing": [None, None],
        "giant": [1e25, pytest.approx(5e24)],
        "dime": [0.1, 0.1],
    }


def test_constant_column_has_zero_variance_and_null_standard_error_and_r2(spark):
    df = spark.range(1000, numPartitions=7).select(
        "id", (F.sqrt("id") * 0 + math.pi).alias("c")
    )
    x, constant = F.col("id"), F.col("c")
    results = df.agg(
        statistics.sample_variance(constant),
        statistics.welch_standard_error(x, constant),
        statistics.r2(constant, x),
    )
    assert collect_tuples(results) == [(0.0, None, None)]


@pytest.mark.parametrize(
    "rule", [{"horizon": -1}, {"spend_window": -1}, {"train_percent": 101}]
)
def test_experiment_rejects_invalid_config(rule):
    with pytest.raises(ValueError):
        Experiment(**rule)
