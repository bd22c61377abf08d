"""Test that each query with a reference SQL statement returns the same rows and types as the SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.helpers import assert_same_rows, run_sql

TOPICS = "preparation lifecycle cohorts reports baselines streams models waves".split()
QUERIES_WITH_SQL = {
    name.lower(): (getattr(query_module, name.lower()), statement)
    for topic in TOPICS
    for query_module in [import_module(f"offerlens.queries.{topic}")]
    for name, statement in vars(import_module(f"offerlens.queries.{topic}_sql")).items()
    if name.isupper() and callable(getattr(query_module, name.lower(), None))
}

# Together, these queries cover every operator with a separate code path for large data.
ROUTED = [
    "training_table",
    "completion_audit",
    "offer_pair_overlap",
    "purchase_attribution",
    "ordered_timeline",
    "expiry_events",
    "sorted_catalog",
    "stream_offer_lifecycle",
    "receipt_history_features",
    "wave_delivery_audit",
]

CASES = [
    *(("strained", name) for name in ROUTED),
    *((data, name) for data in ("supplied", "awkward") for name in QUERIES_WITH_SQL),
]


@pytest.fixture(scope="module")
def outcomes(request, spark, strained_spark, data_dir, awkward_dir):
    """Run the selected cases concurrently, mapping each to a future of (result, input directory)."""
    setups = {
        "supplied": (spark, data_dir),
        "awkward": (spark, awkward_dir),
        "strained": (strained_spark, awkward_dir),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]

    def run_query(data: str, name: str):
        return QUERIES_WITH_SQL[name][0](*setups[data]).toArrow(), setups[data][1]

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["data"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_matches_reference_sql(outcomes, data, name):
    actual, input_dir = outcomes[data, name].result()
    expected = run_sql(QUERIES_WITH_SQL[name][1], input_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
