"""Three statistical tests of whether strings were drawn uniformly at random from their alphabet.

- Uniformity: a chi-squared test of the symbol counts, split into two independent components:
  between character classes (digits, uppercase, lowercase and punctuation) and within them.
- Runs: how often the string switches between the lower and upper halves of the alphabet.
- Serial correlation: whether a symbol's value depends on the previous symbol.

Keys are too short for the tests' asymptotic distributions, so the scores are summed and ranked
against a null distribution simulated from seeded random strings of the same encoding and length.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cache
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

# The alphabets of common encodings, smallest first.
ALPHABETS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
_SYMBOLS = {encoding: frozenset(alphabet) for encoding, alphabet in ALPHABETS.items()}
_N_NULL_STRINGS = 2000
_MAX_SIMULATED_LENGTH = 128


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token, or None.

    Letter-only tokens are treated as base62, where ordinary words are easiest to tell from random.
    """
    if token.isascii() and token.isalpha():
        return "base62"
    return next(
        (name for name, symbols in _SYMBOLS.items() if symbols.issuperset(token)), None
    )


def capacity_bits(encoding: str, length: int) -> float:
    """Return the entropy in bits of a uniformly random string of this encoding and length."""
    return length * math.log2(len(ALPHABETS[encoding]))


def p_values(tokens: Sequence[str], encodings: Sequence[str]) -> np.ndarray:
    """Estimate, for each token, the probability that a random string scores at least as high."""
    groups = defaultdict(list)
    for position, (token, encoding) in enumerate(zip(tokens, encodings)):
        groups[encoding, len(token)].append(position)
    probabilities = np.empty(len(tokens))
    for (encoding, length), positions in groups.items():
        alphabet = ALPHABETS[encoding].encode()
        joined = "".join(tokens[position] for position in positions).encode()
        values = joined.translate(
            bytes.maketrans(alphabet, bytes(range(len(alphabet))))
        )
        scores = _scores(np.frombuffer(values, np.uint8).reshape(-1, length), encoding)
        null_scores = _null_scores(encoding, min(length, _MAX_SIMULATED_LENGTH))
        probabilities[positions] = 1 - np.searchsorted(null_scores, scores) / len(
            null_scores
        )
    return probabilities


@cache
def _null_scores(encoding: str, length: int) -> np.ndarray:
    alphabet_size = len(ALPHABETS[encoding])
    strings = np.random.default_rng([alphabet_size, length]).integers(
        alphabet_size, size=(_N_NULL_STRINGS, length)
    )
    return np.sort(_scores(strings, encoding))


def _scores(strings: np.ndarray, encoding: str) -> np.ndarray:
    """Sum the three test statistics for each row of symbol values. Higher means less random."""
    alphabet = ALPHABETS[encoding]
    centred = strings - (len(alphabet) - 1) / 2
    n_steps = strings.shape[1] - 1
    n_changes = np.diff(centred > 0, axis=1).sum(axis=1)
    runs_score = (2 * n_changes - n_steps) ** 2 / n_steps
    variance = (len(alphabet) ** 2 - 1) / 12
    serial_score = (
        (centred[:, 1:] * centred[:, :-1]).sum(axis=1) / variance
    ) ** 2 / n_steps
    return _nonuniformity(strings, alphabet) + runs_score + serial_score


def _nonuniformity(strings: np.ndarray, alphabet: str) -> np.ndarray:
    (n_strings, length), alphabet_size = strings.shape, len(alphabet)
    bins = strings + alphabet_size * np.arange(n_strings)[:, None]
    counts = np.bincount(bins.ravel(), minlength=alphabet_size * n_strings).reshape(
        n_strings, alphabet_size
    )
    char_classes = np.array(
        [s.isdigit() + 2 * s.isupper() + 3 * s.islower() for s in alphabet]
    )
    class_one_hot = (char_classes[:, None] == np.unique(char_classes)).astype(np.int64)

    def chi_squared(observed: np.ndarray, expected) -> np.ndarray:
        return ((observed - expected) ** 2 / expected).sum(axis=1)

    chi2_between = chi_squared(
        counts @ class_one_hot, length * class_one_hot.sum(axis=0) / alphabet_size
    )
    chi2_within = chi_squared(counts, length / alphabet_size) - chi2_between
    dof = alphabet_size - class_one_hot.shape[1]
    return chi2_between + np.maximum(chi2_within - dof, 0) ** 2 / (2 * dof)
