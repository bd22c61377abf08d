"""Tests for MinHash near-duplicate clustering against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations

import pytest

from offerlens.llm.near_dedup import MinHashConfig, find_near_duplicates
from tests.helpers import collect_tuples
from tests.llm.corpora import TextGenerator, documents, split_words


def cluster_by_brute_force(texts, threshold):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        } - {()}
    component = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= Fraction(
            str(threshold)
        ) * len(shingles[a] | shingles[b]):
            low, high = sorted((component[a], component[b]))
            component = {
                n: low if root == high else root for n, root in component.items()
            }
    return sorted(
        (n, len(shingles[n]), root, n == root) for n, root in component.items()
    )


@pytest.fixture(scope="module")
def texts():
    """Generate clusters of documents with similarity near the threshold.

    Includes a chain of successive edits, exact duplicates and documents that share a passage.
    """
    generator, word_lists = TextGenerator(2), []
    for cluster_size in (2, 2, 3, 5, 8, 70):
        original = generator.words(150)
        word_lists += [
            generator.edited(original, generator.draw.randrange(7))
            for _ in range(cluster_size)
        ]
    for _ in range(25):
        word_lists.append(generator.edited(word_lists[-1], 2))
    word_lists += [generator.words(60)] * 80
    passage = generator.words(100)
    word_lists += [
        passage + generator.words(generator.draw.randrange(5, 40)) for _ in range(50)
    ]
    unique_words = [f"w{n}" for n in range(104)]
    word_lists += [
        unique_words,
        unique_words[:89],
        unique_words[16:],
        unique_words[20:],
        generator.words(30_000),
    ]
    word_lists.append(generator.edited(word_lists[-1], 100))
    return generator.numbered([" ".join(words) for words in word_lists])


@pytest.mark.parametrize(
    ("session", "settings"),
    [
        ("spark", MinHashConfig(0.85)),
        ("strained_spark", MinHashConfig(0.8, block_size=12)),
    ],
)
def test_components_match_brute_force_clustering(request, texts, session, settings):
    actual = find_near_duplicates(
        documents(request.getfixturevalue(session), texts), settings
    )
    assert sorted(collect_tuples(actual)) == cluster_by_brute_force(
        texts, settings.threshold
    )
