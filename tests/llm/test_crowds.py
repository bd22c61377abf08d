"""Tests that splitting oversized groups keeps similar pairs together and prunes near misses."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from offerlens.llm.crowds import split_oversized_groups
from offerlens.sources.scratch import Workspace
from tests.helpers import make_df, collect_tuples

TEMPLATE = set(range(100))


def split(spark, shingle_sets, threshold):
    """Split one group of shingle sets and return (group, typicality) per retained document."""
    rows = [
        (0, n, np.array(sorted(shingles), np.int64).tobytes())
        for n, shingles in enumerate(shingle_sets)
    ]
    group_df = make_df(spark, rows, "group bigint, doc_id bigint, payload binary")
    with Workspace(spark, "test") as workspace:
        split_df = split_oversized_groups(group_df, threshold, 5, workspace).select(
            "doc_id", "group", "typicality"
        )
        return {
            doc_id: (group, typicality)
            for doc_id, group, typicality in collect_tuples(split_df)
        }


def make_variant(variant_id, n_replaced):
    """Return the template with `n_replaced` shingles replaced by ones unique to this variant."""
    removed = random.Random(variant_id).sample(sorted(TEMPLATE), n_replaced)
    return TEMPLATE - set(removed) | {1000 * variant_id + n for n in range(n_replaced)}


def test_prunes_near_misses_and_groups_similar_outliers_separately(spark):
    # Jaccard similarity to the template is 0.852 with 8 of 100 shingles replaced, 0.835 with 9.
    near_misses = [make_variant(variant_id, 9) for variant_id in range(1, 201)]
    matches = [make_variant(variant_id, 8) for variant_id in range(201, 251)]
    similar_outliers = [make_variant(300, 30), make_variant(300, 30) | {-1}]
    actual = split(
        spark, [*near_misses, *matches, TEMPLATE, *similar_outliers], Fraction(85, 100)
    )
    groups = {
        frozenset(n for n in actual if actual[n][0] == group)
        for group, _ in actual.values()
    }
    assert groups == {frozenset(range(200, 251)), frozenset({251, 252})}
    assert max(actual, key=lambda doc_id: actual[doc_id][1]) == 250


@pytest.mark.parametrize(
    ("session", "threshold"),
    [("spark", Fraction(1, 2)), ("strained_spark", Fraction(4, 5))],
)
def test_similar_sets_stay_in_same_group(request, session, threshold):
    rng, sets = random.Random(4), []
    for cluster in range(60):
        pool = [
            *range(3),
            *range(100 * cluster + 3, 100 * cluster + rng.randrange(8, 14)),
        ]
        sets += [
            set(rng.sample(pool, rng.randrange(4, len(pool) + 1))) for _ in range(5)
        ]
    actual = split(request.getfixturevalue(session), sets, threshold)
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    }
    assert threshold in similarities.values()
    assert all(
        actual[a][0] == actual[b][0]
        for (a, b), s in similarities.items()
        if s >= threshold
    )
