"""Test secret scanning. All keys and passwords here are fake or randomly generated."""

import hashlib
import random

import numpy as np
import pytest

from offerlens.llm import queries, randomness
from tests.helpers import collect_tuples
from tests.llm.corpora import documents


def make_random_strings(encoding: str, length: int, n: int) -> list[str]:
    rng = random.Random(f"{encoding} {length}")
    return [
        "".join(rng.choices(randomness.ALPHABETS[encoding], k=length)) for _ in range(n)
    ]


@pytest.mark.parametrize(
    ("encoding", "length"), [("hex", 24), ("base32", 32), ("base64", 600)]
)
def test_p_values_of_random_strings_are_uniform(encoding, length):
    p_values = randomness.p_values(
        make_random_strings(encoding, length, 3000), [encoding] * 3000
    )
    for alpha in (0.01, 0.1, 0.5, 0.9):
        assert (p_values <= alpha).mean() == pytest.approx(alpha, abs=0.04)


def test_randomness_tests_detect_skewed_sorted_and_alternating_strings():
    skewed = "0f00ff0fff00" * 4
    ascending = "".join(sorted("0123456789abcdef" * 3))
    alternating = ""
    for low, high in zip("37051624" * 3, "c9eb8fad" * 3):
        alternating += low + high
    assert (
        randomness.p_values([skewed, ascending, alternating], ["hex"] * 3) < 0.002
    ).all()


def test_infers_narrowest_encoding():
    expected = {
        "0123": "decimal",
        "0a": "hex",
        "A7Z": "base32",
        "word": "base62",
        "a-B": "base64url",
    }
    assert {token: randomness.infer_encoding(token) for token in expected} == expected
    assert randomness.infer_encoding("a/b-c") is None
