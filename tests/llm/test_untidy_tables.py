"""Test how operators handle null IDs, duplicate rows, column name conflicts and empty input."""

import pytest

from offerlens.llm import quality
from offerlens.llm.decontamination import drop_contaminated
from offerlens.llm.language_model import KneserNey
from offerlens.llm.pieces import encode_pieces, tokenizer_file
from offerlens.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from offerlens.llm.token_files import read_token_files, write_token_files
from offerlens.sources.scratch import make_scratch_path
from tests.helpers import make_df
from tests.llm.corpora import TextGenerator, make_docs_with_conflicting_columns

TEXT = " ".join(TextGenerator(15).words(60))
ROWS = [
    (1, TEXT),
    (1, TEXT),
    (1, "shorter"),
    (2, TEXT),
    (None, TEXT),
    (None, None),
    (3, None),
]
DEDUPLICATED_ROWS = [(1, TEXT), (None, TEXT), (None, None), (3, None)]


def apply_quality_rules(docs):
    labels = [(1, 1), (1, 0), (2, None), (None, 0)]
    labels_df = make_df(docs.sparkSession, labels, "doc_id bigint, quality int")
    return quality.evaluate_quality(docs, quality.learn_rules(docs, labels_df))


def encode(docs):
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL))


def score(docs):
    return KneserNey.fit(
        docs, make_scratch_path(docs.sparkSession, "test"), order=2
    ).score(docs)


def decontaminate(docs):
    return drop_contaminated(
        docs, make_df(docs.sparkSession, [], "item_id bigint, text string")
    )


@pytest.mark.parametrize(("rows", "expected"), [(ROWS, [1, 2, 3]), ([], [])])
def test_token_files_deduplicate_by_doc_id(spark, tmp_path, rows, expected):
    docs = make_docs_with_conflicting_columns(spark, rows)
    write_token_files(docs, str(tmp_path), tokenizer_file(BYTE_TOKENIZER), 2)
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == expected
    assert not stored_rows or (stored_rows[0].ids, stored_rows[2].ids) == (
        stored_rows[1].ids,
        [2],
    )
