"""Tests for phrase and proximity search against a full scan, and decontamination against SQL."""

import random

import pytest

from offerlens.llm import queries, queries_sql
from offerlens.llm.positional_index import PositionalIndex
from tests.helpers import assert_same_rows, make_df, run_sql
from tests.llm.corpora import TextGenerator, documents


def scan(words, phrase, slop):
    for start in range(len(words)):
        remaining = list(phrase)
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            remaining = remaining[word == remaining[0] :]
            if not remaining:
                yield from [(start, end)] * (words[start] == phrase[0])
                break


@pytest.mark.parametrize("slop", [0, 2])
def test_search_finds_all_matches_within_document_boundaries(spark, tmp_path, slop):
    rng = random.Random(12)
    texts = {
        n: rng.choices("abcde", [9, 5, 3, 1, 1], k=rng.randrange(40)) for n in range(90)
    }
    phrases = {str(n): rng.choices("abcdef", k=1 + n % 5) for n in range(50)}
    docs = documents(spark, {n: ", ".join(words).upper() for n, words in texts.items()})
    PositionalIndex.build(docs, f"{tmp_path}/index", segment_bytes=300)
    rows = [(phrase_id, " ".join(words)) for phrase_id, words in phrases.items()] + [
        ("x", "?"),
        ("y", None),
    ]
    actual = PositionalIndex.load(spark, f"{tmp_path}/index").search(
        make_df(spark, rows, "phrase_id string, text string"),
        slop=slop,
        block_bytes=200,
    )
    expected = [
        (doc_id, phrase_id, *span)
        for doc_id, words in texts.items()
        for phrase_id, phrase in phrases.items()
        for span in scan(words, phrase, slop)
    ]
    assert_same_rows(actual, expected)


def test_decontamination_matches_sql_on_injected_passages(spark, tmp_path):
    generator = TextGenerator(13)
    items = [" ".join(generator.words(n)) for n in (3, 12, 13, 14, 40, 60)]
    items += [
        "again " * 20,
        "?",
        None,
        items[4],
        "one two",
        items[5][100:] + " " + items[4][:150],
    ]
    texts = [f"{'pad ' * n}{items[2]}" for n in (246, 247, 248)] + [
        generator.prose(30_000) + items[5]
    ]
    for _ in range(120):
        item = generator.draw.choice(items[:6])
        passage = generator.draw.choice(
            [item, item.upper(), item.replace(" ", "--\n"), item[9:120]]
        )
        texts.append(
            f"{generator.prose(generator.draw.randrange(400))}{passage} {generator.prose(5)}"
        )
    documents(spark, generator.numbered(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark = [*enumerate(items), (4, items[4]), (None, "line line")]
    make_df(spark, benchmark, "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    expected = run_sql(queries_sql.DECONTAMINATION, str(tmp_path))
    assert_same_rows(queries.decontamination(spark, str(tmp_path)), expected)
    assert set(expected["contaminated"].to_pylist()) == {True, False}
