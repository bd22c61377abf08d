"""Test that token IDs round-trip losslessly through Simple-8b encoding and token files."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offerlens.llm import simple8b
from offerlens.llm.pieces import tokenizer_file
from offerlens.llm.queries import BYTE_TOKENIZER
from offerlens.llm.token_files import (
    WordCachingEncoder,
    read_token_files,
    write_token_files,
)
from tests.helpers import collect_tuples
from tests.llm.corpora import TextGenerator, documents

RUNS = st.lists(
    st.tuples(st.integers(0, 63), st.integers(-2, 0), st.integers(1, 300)), max_size=8
)
FRAGMENTS = [*"ab'sl1.,é×梦 \n\t\r 　\x85\x1f", "  ", "'ll", "<|endoftext|>", " the"]


@settings(deadline=None)
@given(
    RUNS, st.sampled_from([1, 7, 1024]), st.sampled_from([1, 8, 15, 16, 60]), st.data()
)
def test_simple8b_round_trips_any_slice(runs, block_size, escape_bits, data):
    values = [
        max(2**bits + delta - 1, 0)
        for bits, delta, run_length in runs
        for _ in range(run_length)
    ]
    ids = np.array(values, np.int64)
    packed = simple8b.concatenate([simple8b.encode(ids, block_size, escape_bits)] * 2)
    expected = np.tile(ids, 2)
    start, end = sorted(data.draw(st.integers(0, len(expected))) for _ in range(2))
    assert np.array_equal(simple8b.decode(packed), expected)
    assert np.array_equal(simple8b.decode(packed, start, end), expected[start:end])


def test_selectors_maximize_ids_per_word():
    ids = np.array([0] * 240 + [2] * 30 + [50_000, 9, 9, 20_000])
    packed = simple8b.encode(ids)
    assert list(simple8b.SLOTS[packed.words >> 60]) == [240, 30, 4]
    assert packed.words[2] == 12 << 60 | 20_001 << 45 | 10 << 30 | 10 << 15
    assert list(packed.escapes) == [50_000]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text(encoding="utf-8")
    return WordCachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_caching_encoder_matches_reference_tokenizer(encoders, texts):
    caching_encoder, tokenizer = encoders
    ids, offsets = caching_encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_token_files_store_corpus_in_doc_id_order(strained_spark, tmp_path):
    generator = TextGenerator(10)
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER)
    output_dir = f"{tmp_path}/token files"
    texts = generator.numbered([generator.prose(n) for n in (*range(200), 100_000)])
    docs = documents(strained_spark, texts)
    assert write_token_files(docs, output_dir, tokenizer_path, end_id=2).count() > 1
    Path(output_dir, "shards", "lost-attempt.s8b").write_text("made up: half a file")

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    start = 0
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, ids, zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert (
        sorted(collect_tuples(read_token_files(strained_spark, output_dir))) == expected
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, tokenizer_path, end_id=2)
