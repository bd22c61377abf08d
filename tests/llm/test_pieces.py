"""Tests for BPE-dropout against SentencePiece and a naive reference implementation."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from offerlens.llm.arrays import GOLDEN_GAMMA, mix64
from offerlens.llm.merge_dropout import PieceModel
from offerlens.llm.pieces import decode_pieces, encode_pieces, tokenizer_file
from offerlens.llm.queries import PIECE_MODEL
from tests.helpers import collect_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, documents

TEXTS = [
    TextGenerator(5).prose(300),
    "the" * 60,
    " " * 150 + "a  b",
    *filter(None, EDGE_CASE_TEXTS[:8]),
]


@pytest.fixture(scope="module")
def model():
    return PieceModel(Path(tokenizer_file(PIECE_MODEL)).read_bytes())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))


def encode(model, texts, dropout):
    ids, offsets = model.encode(texts, 1000 * np.arange(len(texts)), dropout)
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def reference_bpe_encode(processor, text, key, dropout):
    symbols = list(enumerate(f" {text}".replace(" ", "▁")))
    skipped_merges = set()
    while True:
        candidates = [
            (-processor.get_score(piece_id), pos, n, piece_id)
            for n, ((pos, left), (_, right)) in enumerate(zip(symbols, symbols[1:]))
            if (piece_id := processor.piece_to_id(left + right))
            and (pos, piece_id) not in skipped_merges
        ]
        if not candidates:
            return [processor.piece_to_id(symbol) for _, symbol in symbols]
        _, pos, n, piece_id = min(candidates)
        if (
            mix64(np.array([piece_id], np.uint64) * GOLDEN_GAMMA + (key + pos))[0]
            < dropout * 2**64
        ):
            skipped_merges.add((pos, piece_id))
        else:
            symbols[n : n + 2] = [(pos, processor.id_to_piece(piece_id))]


def test_encoding_without_dropout_matches_sentencepiece(model, library):
    texts = [
        text.replace("▁", "")
        for text in [*TEXTS, TextGenerator(6).prose(20_000), "x" * 5000]
    ]
    assert encode(model, texts, 0) == library.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_encoding_with_dropout_matches_reference(model, library, dropout):
    texts = [" ".join(TextGenerator(7).words(40)), "thetion" * 15, " " * 70 + "a   b"]
    expected = [
        reference_bpe_encode(library, text, 1000 * n, dropout)
        for n, text in enumerate(texts)
    ]
    assert encode(model, texts, dropout) == expected


@settings(deadline=None)
@given(
    st.lists(st.text() | st.sampled_from(TEXTS), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_encode_decode_round_trip(model, library, texts, dropout):
    assert model.decode(*model.encode(texts, np.arange(len(texts)), dropout)) == texts
    assert [library.decode(ids) for ids in encode(model, texts, dropout) if ids] == [
        text for text in texts if text
    ]


def test_dropout_depends_on_seed_and_not_on_partitioning(spark):
    generator = TextGenerator(8)
    model_path = tokenizer_file(PIECE_MODEL)
    texts = generator.numbered([generator.prose(200)] * 20 + [generator.prose(100_000)])
    docs = documents(spark, texts)
    encoded_df = encode_pieces(docs, model_path).select("doc_id", "ids", "round_trip")
    baseline = sorted(collect_tuples(encoded_df))
    assert baseline == sorted(
        collect_tuples(encode_pieces(docs.repartition(11), model_path).drop("text"))
    )
    assert baseline != sorted(
        collect_tuples(encode_pieces(docs, model_path, seed=1).drop("text"))
    )
    assert len({tuple(ids) for _, ids, _ in baseline}) == len(texts) - 1
    assert all(round_trip for *_, round_trip in baseline)
    decoded = dict(
        collect_tuples(decode_pieces(encoded_df, model_path).select("doc_id", "text"))
    )
    assert decoded == {doc_id: text or "" for doc_id, text in texts.items()}
