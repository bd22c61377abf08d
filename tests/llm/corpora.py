"""Small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import make_df

Texts = dict[int, str | None]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [
    "th",
    "er",
    "on",
    "an",
    "ré",
    "ñu",
    "st",
    "ing",
    "tion",
    "ble",
    "ou",
    "Ka",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n",
    "one",
    "One  two\tthree",
    "one two three",
    "É é x y 梦 😀 é \x00 \x1c ▁ <s> <|endoftext|>",
    "x" * 5000,
    "again " * 400,
    "line\r\nline\r\n\r\nline\n",
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "count",
    "row",
    "group",
    "line",
    "size",
    "rank",
    "kept",
    "ids",
    "score",
    "a.b",
]


def split_words(text: str | None, lower: bool = True) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_LOWER if lower else {}))


class TextGenerator:
    """Generates random text from a vocabulary with Zipf-like word frequencies."""

    def __init__(self, seed: int, n_distinct: int = 3000) -> None:
        self.draw = random.Random(seed)
        lengths = self.draw.choices([1, 2, 3, 4, 5], k=n_distinct)
        self.vocabulary = ["".join(self.draw.choices(_SYLLABLES, k=n)) for n in lengths]
        self._weights = [1 / (rank + 3) for rank in range(n_distinct)]

    def words(self, n: int) -> list[str]:
        return self.draw.choices(self.vocabulary, self._weights, k=n)

    def prose(self, n_words: int) -> str:
        separators = self.draw.choices(
            [" ", ", ", ". ", ".\n"], [30, 2, 3, 1], k=n_words
        )
        return "".join(word + sep for word, sep in zip(self.words(n_words), separators))

    def edited(self, words: list[str], n_edits: int) -> list[str]:
        words = list(words)
        for _ in range(n_edits):
            pos = self.draw.randrange(len(words) + 1)
            words[pos : pos + self.draw.randrange(2)] = self.words(
                self.draw.randrange(2)
            )
        return words

    def numbered(self, texts: list[str | None]) -> Texts:
        """Append the edge-case texts and assign random IDs, some negative and some very large."""
        texts = [*texts, *EDGE_CASE_TEXTS]
        ids = self.draw.sample(range(-20, 3 * len(texts)), len(texts))
        return {n + 2**60 * (n % 10 == 0): text for n, text in zip(ids, texts)}


def documents(spark: SparkSession, texts: Texts) -> DataFrame:
    return make_df(spark, list(texts.items()), "doc_id bigint, text string")


def make_docs_with_conflicting_columns(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with each conflicting column set to "mine"."""
    extra_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    padded_rows = [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in rows]
    return make_df(spark, padded_rows, f"doc_id bigint, text string, {extra_ddl}")
