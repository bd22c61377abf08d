"""Test substring deduplication against a single-pass, set-based reference implementation."""

import re

import pytest
from pyspark.sql import functions as F

from offerlens.llm.substring_dedup import UnitConfig, remove_repeated_units
from tests.llm.corpora import TextGenerator, documents, split_words


def find_repeated_words(texts, units, sort_key):
    separator = "\n" if units.kind == "line" else r"\n[ \t\v\f\r]*\n"
    seen, repeated_positions = set(), {}
    for doc_id in sorted(texts, key=sort_key):
        words, spans, start = split_words(texts[doc_id]), [], 0
        for unit in re.split(separator, texts[doc_id] or ""):
            end = start + len(split_words(unit))
            spans += [("whole", start, end)] * (end - start >= max(units.min_words, 1))
            start = end
        if width := units.passage_words:
            spans += [("passage", n, n + width) for n in range(len(words) - width + 1)]
        repeated_positions[doc_id] = set()
        for kind, start, end in spans:
            if (unit := (kind, *words[start:end])) in seen:
                repeated_positions[doc_id] |= set(range(start, end))
            seen.add(unit)
    return repeated_positions


@pytest.fixture(scope="module")
def texts():
    generator = TextGenerator(4)
    shared_passages = [
        " ".join(generator.words(n)) for n in (3, 19, 20, 49, 50, 51)
    ] + [generator.prose(120)]
    shared_passages.append(
        shared_passages[2]
        .upper()
        .replace("É", "é")
        .replace("Ñ", "ñ")
        .replace(" ", " \t")
    )
    corpus = [generator.prose(20_000)]
    for _ in range(150):
        parts = [
            generator.prose(30),
            *generator.draw.choices(shared_passages, k=2),
            generator.prose(9),
        ]
        separator = generator.draw.choice([" ", "\n", "\n \n"])
        corpus.append(
            separator.join(generator.draw.sample(parts, generator.draw.randint(1, 4)))
        )
    return generator.numbered(corpus)


@pytest.mark.parametrize(
    ("session", "units", "ranked"),
    [
        ("spark", UnitConfig(), False),
        ("spark", UnitConfig("line", 1, None), True),
        ("strained_spark", UnitConfig("paragraph", 3, 60), True),
    ],
)
def test_dedup_keeps_only_first_occurrence(request, texts, session, units, ranked):
    docs = documents(request.getfixturevalue(session), texts)
    rank = F.nullif(F.pmod("doc_id", F.lit(3)), F.lit(0)) if ranked else None
    expected = find_repeated_words(
        texts, units, lambda doc_id: (ranked and (doc_id % 3 or 3), doc_id)
    )
    rows = remove_repeated_units(docs, units, rank).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text, removed_positions = texts[row.doc_id], expected[row.doc_id]
        expected_words = [
            word
            for n, word in enumerate(split_words(text, False))
            if n not in removed_positions
        ]
        assert (split_words(row.text, False), row.n_removed_words) == (
            expected_words,
            len(removed_positions),
        )
        for start, end in reversed(row.removed):
            text = text[:start] + text[end:]
        assert row.text == text
        assert row.n_removed_chars == sum(end - start for start, end in row.removed)
