"""Test matching, overlaps, cohorts and labels against a worked example and a reference implementation."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from offerlens import Campaign, Experiment, schema
from offerlens.operators import cohorts, matching, overlaps
from offerlens.operators.windows import SLICED_WINDOWS
from offerlens.reports.quality import find_orphan_events
from tests import awkward_campaign
from tests.helpers import assert_same_rows, make_df, collect_tuples

EVENT_TYPES = {
    "R": schema.RECEIVED,
    "V": schema.VIEWED,
    "C": schema.COMPLETED,
    "T": schema.PURCHASE,
}

# Offer X lasts 7 days, Y lasts 3 and Z is not in the catalog. Event IDs are assigned in order from 1.
EXAMPLE_TIMELINES = {
    "A": "R X@0, V X@1, T 12@2, C X@2, T 8@6, T 99@6.25",
    "B": "R X@0, R X@3, V X@3, V X@7, V X@8",
    "C": "T 5@1, T 7@4, T 100@4.5, R Y@5, V Y@8.25",
    "D": "R Y@0, V Y@0, R X@3, C X@4, R Y@5, V Y@5, T 3@6",
    "E": "R X@0, C X@1, V X@2, T 4@3",
    "F": "R Y@0, R X@1, C X@1, R X@24, V X@25, R Z@10",
    "G": "T 9@4.5",
}


def make_campaign(spark, log, durations, experiment=Experiment()):
    offers = [
        {"id": offer_id, "duration": duration} for offer_id, duration in durations
    ]
    return Campaign(
        make_df(spark, offers, schema.RAW_OFFER),
        make_df(spark, [], schema.RAW_PROFILE),
        make_df(spark, log, schema.RAW_LOG),
        experiment,
    )


def make_example_campaign(spark, timelines=EXAMPLE_TIMELINES, **experiment_params):
    log = []
    for account, timeline in timelines.items():
        for event_code, value, time in re.findall(r"(\w) (\S+)@([\d.]+)", timeline):
            payload = (
                {"amount": float(value)} if event_code == "T" else {"offer id": value}
            )
            log.append(
                (
                    len(log) + 1,
                    account,
                    EVENT_TYPES[event_code],
                    float(time),
                    payload,
                    0,
                )
            )
    return make_campaign(
        spark, log, [("X", 7.0), ("Y", 3.0)], Experiment(**experiment_params)
    )


def overlap(a, b):
    end_times = [
        r[schema.COMPLETED][1] if r[schema.COMPLETED] else r["ended_at"] for r in (a, b)
    ]
    same_account = a["account"] == b["account"]
    return (
        same_account
        and None not in end_times
        and a["at"] < end_times[1]
        and b["at"] < end_times[0]
    )


def reference_lifecycle(campaign):
    """Match each view and completion to the latest eligible receipt by brute force."""
    durations = dict(collect_tuples(campaign.offers.select("offer_id", "duration")))
    columns = [schema.TIME, "transaction_id", "account_id", "offer_id", "event"]
    log = sorted(collect_tuples(campaign.events.select(*columns).dropna()))
    receipts = [
        {"at": time, "id": event_id, "account": account, "offer": offer}
        | {"ended_at": None if durations[offer] is None else time + durations[offer]}
        | {schema.VIEWED: None, schema.COMPLETED: None}
        for time, event_id, account, offer, event_type in log
        if event_type == schema.RECEIVED and offer in durations
    ]
    for time, event_id, account, offer, event_type in log:
        candidates = [
            r
            for r in receipts
            if (r["account"], r["offer"], r.get(event_type, "no response"))
            == (account, offer, None)
            and r["ended_at"] is not None
            and r["at"] <= time <= r["ended_at"]
        ]
        if candidates:
            max(candidates, key=lambda r: (r["at"], r["id"]))[event_type] = (
                event_id,
                time,
            )
    return receipts


def assert_lifecycle_matches_reference(campaign):
    receipts = reference_lifecycle(campaign)
    expected = [
        (
            *(r[field] for field in ("account", "id", "offer", "at", "ended_at")),
            *(r[schema.VIEWED] or (None, None)),
            *(r[schema.COMPLETED] or (None, None)),
            sum(overlap(r, other) for other in receipts if other is not r),
        )
        for r in receipts
    ]
    assert_same_rows(campaign.lifecycle, expected)


def test_example_lifecycle_and_gaps(spark):
    expected = [
        ("A", 1, "X", 0, 7, 2, 1, 4, 2, 0, 2, 27),
        ("B", 7, "X", 0, 7, 10, 7, None, None, 1, 7, -4),
        ("B", 8, "X", 3, 10, 9, 3, None, None, 1, 10, 19),
        ("C", 15, "Y", 5, 8, None, None, None, None, 0, 8, 21),
        ("D", 17, "Y", 0, 3, 18, 0, None, None, 0, 3, 26),
        ("D", 19, "X", 3, 10, None, None, 20, 4, 0, 4, 1),
        ("D", 21, "Y", 5, 8, 22, 5, None, None, 0, 8, 21),
        ("E", 24, "X", 0, 7, 26, 2, 25, 1, 0, 1, 28),
        ("F", 28, "Y", 0, 3, None, None, None, None, 1, 3, 26),
        ("F", 29, "X", 1, 8, None, None, 30, 1, 1, 1, 24),
        ("F", 31, "X", 24, 31, 32, 25, None, None, 0, 29, 0),
    ]
    assert (
        sorted(
            collect_tuples(make_example_campaign(spark).gaps().drop("next_viewed_at"))
        )
        == expected
    )


def test_example_cohorts_labels_and_split(spark):
    campaign = make_example_campaign(spark)
    cohort = dict(
        collect_tuples(campaign.cohort().select("transaction_id", "is_offer"))
    )
    assert cohort == dict.fromkeys([1, 17, 21, 24], True) | dict.fromkeys(
        [12, 13, 14, 34], False
    )
    training_df = campaign.training_table().select("transaction_id", "target", "split")
    train_rows = [(12, 12), (13, 12), (14, 12), (17, 3), (24, 4)]
    assert sorted(collect_tuples(training_df)) == [
        (1, 20, "test"),
        *((*row, "train") for row in train_rows),
    ]


def test_example_orphan_events(spark):
    campaign = make_example_campaign(spark)
    orphans_df = find_orphan_events(campaign.events, campaign.matches)
    assert sorted(row.transaction_id for row in orphans_df.collect()) == [11, 16]


def test_split_buckets(spark):
    accounts_df = make_df(
        spark, [(account,) for account in EXAMPLE_TIMELINES], "account_id string"
    )
    buckets = dict(
        collect_tuples(accounts_df.withColumn("bucket", cohorts.split_bucket()))
    )
    assert buckets == {"A": 94, "B": 49, "C": 11, "D": 22, "E": 57, "F": 20, "G": 36}


def test_labels_use_experiment_params(spark):
    labels_df = make_example_campaign(
        spark, spend_window=5.0, quiet_gap=27.0, control_cutoff=2.0
    ).labels()
    assert dict(collect_tuples(labels_df.select("transaction_id", "target"))) == {
        1: 119,
        12: 112,
        24: 4,
    }


def test_spend_preserves_precision_with_extreme_amounts(spark):
    timelines = {
        "half a cent": "T 1.005@1",
        "refund": "T -0.125@1",
        "after a giant": "T 1e300@0, R Y@0, V Y@0, T 0.1@3, T 0.2@7",
        "giant": "T 1e30@1",
    }
    labels_df = (
        make_example_campaign(spark, timelines).labels().select("account_id", "target")
    )
    assert dict(collect_tuples(labels_df)) == dict(
        zip(timelines, [1.01, -0.13, 0.3, 1e30])
    )


def test_hot_control_account_has_same_label_on_all_rows(strained_spark):
    purchases = ", ".join(f"T 0.1@{n / 40}" for n in range(300))
    campaign = make_example_campaign(
        strained_spark, {"guest": purchases, "other": "T 2@1"}
    )
    label_counts = Counter(
        collect_tuples(campaign.labels().select("account_id", "target"))
    )
    assert campaign.hot_accounts and label_counts == {
        ("guest", 16.1): 200,
        ("other", 2.0): 1,
    }


EVENT_SEQUENCES = st.lists(
    st.tuples(st.sampled_from("RRVVC"), st.sampled_from("XXY"), st.integers(0, 8)),
    min_size=4,
    max_size=25,
)


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(EVENT_SEQUENCES, min_size=40, max_size=40), st.integers(0, 4))
def test_dense_timelines_match_reference(spark, timelines, duration):
    events = [
        (str(n), *event) for n, timeline in enumerate(timelines) for event in timeline
    ]
    log = [
        (
            event_id,
            account,
            EVENT_TYPES[event_code],
            float(time),
            {"offer id": offer},
            0,
        )
        for event_id, (account, event_code, offer, time) in enumerate(events)
    ]
    assert_lifecycle_matches_reference(
        make_campaign(spark, log, [("X", 3.0), ("Y", float(duration))])
    )


def make_negative_duration_campaign(spark):
    offers = awkward_campaign.OFFERS + awkward_campaign.NEGATIVE_DURATION_OFFERS
    log = awkward_campaign.events([offer[0] for offer in offers], seed=11)
    return make_campaign(spark, log, [(offer[0], offer[3]) for offer in offers])


def test_hot_account_and_negative_durations_match_reference(strained_spark):
    campaign = make_negative_duration_campaign(strained_spark)
    assert campaign.hot_accounts and campaign.catalog.has_negative_duration
    assert_lifecycle_matches_reference(campaign)


def test_sliced_matching_and_overlaps_match_reference(strained_spark):
    rng = random.Random(9)
    log = [
        (
            n,
            "guest",
            EVENT_TYPES[rng.choice("RRVVC")],
            float(rng.randrange(12)),
            {"offer id": "X"},
            0,
        )
        for n in range(400)
    ]
    campaign = make_campaign(strained_spark, log, [("X", 2.0)])
    matches_df = matching.match_receipts(campaign.timeline, SLICED_WINDOWS)
    campaign.lifecycle = overlaps.count_overlaps(matches_df, SLICED_WINDOWS)
    assert_lifecycle_matches_reference(campaign)


def test_offer_pairs_with_negative_durations(spark):
    campaign = make_negative_duration_campaign(spark)
    pairs = [
        (tuple(sorted([a["offer"], b["offer"]])), a["account"])
        for a, b in combinations(reference_lifecycle(campaign), 2)
        if overlap(a, b)
    ]
    pair_counts, account_counts = (
        Counter(pair for pair, _ in rows) for rows in (pairs, set(pairs))
    )
    actual = overlaps.offer_pair_overlap(
        campaign.matches, campaign.hot_accounts, any_reversed=True
    )
    assert_same_rows(
        actual, [(*pair, n, account_counts[pair]) for pair, n in pair_counts.items()]
    )


def test_duplicate_offer_id_raises(spark):
    with pytest.raises(ValueError, match="'X' more than once"):
        make_campaign(spark, [], [("X", 1.0), ("X", 1.0)]).gaps()


def test_empty_campaign_has_empty_training_table(spark):
    assert make_campaign(spark, [], []).training_table().isEmpty()


def test_ids_preserve_64_bit_precision(spark):
    max_id, payload = 2**63 - 1, {"offer id": "X"}
    log = [
        (max_id, "A", schema.RECEIVED, 0.0, payload, 0),
        (max_id - 1, "A", schema.VIEWED, 0.0, payload, 0),
    ]
    lifecycle_df = make_campaign(spark, log, [("X", 1.0)]).lifecycle
    assert collect_tuples(
        lifecycle_df.select("transaction_id", "view_transaction_id")
    ) == [(max_id, max_id - 1)]
