"""Tests for word hashing, record packing and bucketing, hash tables and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlens.llm.arrays import mix64
from offerlens.llm.components import connected_components
from offerlens.llm.hash_arrays import HashTable, MappedTable, write_shard
from offerlens.llm.parcels import PACKED_RECORDS_SCHEMA, Buckets, pack, unpack
from offerlens.llm.tasks import map_batches
from offerlens.llm.text import TextBatch
from offerlens.sources.scratch import Workspace
from tests.helpers import make_df, collect_tuples
from tests.llm.corpora import split_words


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAb\x00é😀 \n\t", max_size=60) | st.text("ab"), min_size=2
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    batch = TextBatch(pa.array(texts, pa.string())[1:], lower=True)
    actual = batch.words()
    expected = [split_words(text) for text in texts[1:]]
    assert list(np.diff(actual.offsets)) == list(map(len, expected))
    words = sum(expected, [])
    hashes = batch.hashes(actual).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300), st.just(0))
    )
)
def test_pack_unpack_round_trip(rows):
    records = np.array(rows, np.int64).reshape(-1, 3).T
    assert np.array_equal(unpack(pack(records)), records)


@pytest.mark.parametrize("fan_out", [3, 1024])
def test_single_and_multi_stage_shuffles_route_records_to_correct_bucket(
    spark, fan_out
):
    buckets = Buckets(20, fan_out)

    def partition_batch(batch):
        ids = batch["id"].to_numpy()
        return buckets.parcels(np.stack([ids, -ids]), ids.view(np.uint64))

    def summarize_bucket(bucket, parts):
        ids, negated = np.hstack(list(parts))
        yield [bucket], [sorted(ids.tolist())], [bool((ids == -negated).all())]

    packed_df = map_batches(spark.range(500), partition_batch, PACKED_RECORDS_SCHEMA)
    actual = buckets.gather(
        packed_df, summarize_bucket, "bucket int, ids array<int>, intact boolean"
    )
    assert sorted(collect_tuples(actual)) == [
        (n, list(range(n, 500, 20)), True) for n in range(20)
    ]


@pytest.mark.parametrize("exact", [True, False])
@pytest.mark.parametrize("size", [1, 50_000])
def test_hash_table_lookup_of_present_and_missing_keys(tmp_path, exact, size):
    hashes = mix64(np.arange(1, 2 * size + 1))
    values = np.stack([np.arange(size) % 300 + 1, np.arange(size) % 2])
    shard_name = write_shard(str(tmp_path), "table", hashes[:size], values, exact)
    table = MappedTable(str(tmp_path), HashTable("table", 1, 2, {0: shard_name}))
    indices = table.numbers(hashes)
    actual = np.take(*table.look_up(hashes), axis=1)
    assert sorted(indices[:size]) == list(range(size)) and (indices[size:] == -1).all()
    assert np.array_equal(actual, np.hstack([values, 0 * values]))


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_connected_components_of_path_and_star_graphs(request, session):
    spark = request.getfixturevalue(session)
    chain = random.Random(1).sample(range(-5, 19), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((n, 900) for n in range(100, 400)),
        (50, 50),
        (100, 900),
    ]
    with Workspace(spark, "test") as workspace:
        actual = collect_tuples(
            connected_components(make_df(spark, edges, "a bigint, b bigint"), workspace)
        )
    expected = [(n, -5) for n in range(-4, 19)] + [
        (n, 100) for n in (*range(101, 400), 900)
    ]
    assert sorted(actual) == expected
