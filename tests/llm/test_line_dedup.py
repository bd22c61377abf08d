"""Tests for line deduplication against a brute-force all-pairs comparison."""

from fractions import Fraction

import numpy as np
import pytest

from offerlens.llm.line_dedup import (
    LineJoinConfig,
    find_similar_lines,
    remove_similar_lines,
)
from offerlens.llm.prefix_filter import Entries
from tests.helpers import collect_tuples
from tests.llm.corpora import TextGenerator, documents, split_words


def find_earlier_matches(texts, threshold):
    word_sets = {
        (doc_id, line_no): set(split_words(line))
        for doc_id, text in texts.items()
        for line_no, line in enumerate((text or "").split("\n"))
    }
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    return {
        key: {
            other_key
            for other_key, other_words in word_sets.items()
            if other_key < key
            and words
            and denominator * len(words & other_words)
            >= numerator * len(words | other_words)
        }
        for key, words in word_sets.items()
    }


@pytest.fixture(scope="module")
def texts():
    """Generate documents with lines of varying length and similarity near the threshold.

    Includes a large group of near-duplicates and lines sampled from a tiny vocabulary.
    """
    generator, lines = TextGenerator(3), [
        "a b c d",
        "a b c d e",
        "B  A d\tc",
        "f g h",
        "f g h i",
        "",
        " ",
    ]
    for n_words, n_copies in [
        (1, 3),
        (4, 6),
        (10, 9),
        (30, 150),
        (200, 12),
        (700, 8),
        (2500, 4),
    ]:
        original = generator.words(n_words)
        edit_counts = (
            generator.draw.randrange(n_words // 4 + 2) for _ in range(n_copies)
        )
        lines += [" ".join(generator.edited(original, n)) for n in edit_counts]
    lines += [
        " ".join(generator.words(generator.draw.randrange(1, 60))) for _ in range(150)
    ]
    lines += [
        " ".join(generator.draw.sample("klmnopqrstuv", 3 + n % 7)) for n in range(200)
    ]
    lines += ["All rights reserved."] * 100
    generator.draw.shuffle(lines)
    return generator.numbered(
        ["\n".join(lines[n : n + 5]) for n in range(0, len(lines), 5)]
    )


def test_removes_lines_similar_to_earlier_lines(spark, texts):
    matches = find_earlier_matches(texts, 0.8)
    expected = []
    for doc_id, text in sorted(texts.items()):
        lines = [] if text is None else text.split("\n")
        removed = [line_no for line_no in range(len(lines)) if matches[doc_id, line_no]]
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        expected.append(
            (doc_id, text and deduped_text, len(lines), len(removed), removed)
        )
    assert (
        sorted(collect_tuples(remove_similar_lines(documents(spark, texts))))
        == expected
    )


@pytest.mark.parametrize(
    "join", [LineJoinConfig(0.8, 20, 1), LineJoinConfig(0.6, first_candidates=1)]
)
def test_blocked_and_multi_round_joins_find_all_similar_lines(
    strained_spark, texts, join
):
    matches = find_earlier_matches(texts, join.threshold)
    actual = collect_tuples(find_similar_lines(documents(strained_spark, texts), join))
    assert sorted(row[:2] for row in actual) == sorted(filter(matches.get, matches))
    assert all(row[2:] in matches[row[:2]] for row in actual)


def test_prefix_filter_limits_candidates_per_duplicate():
    n = 20_000
    zeros = np.zeros(n, np.int64)
    entries = Entries(zeros, np.arange(n), zeros, zeros + 10, zeros, zeros, zeros)
    scan = LineJoinConfig().filter.scan(entries, zeros, entries, zeros, limit=2)
    assert len(scan.probes) == 2 * n - 3 and scan.is_cut.sum() == n - 3
