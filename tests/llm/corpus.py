"""Helpers for building small synthetic corpora."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.literals import literal_dataframe

Rows = list[tuple[int | None, str | None]]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]], tasks: int = 3
) -> DataFrame:
    return literal_dataframe(spark, rows, "doc_id long, text string").coalesce(tasks)


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random words, some with an uppercase or non-ASCII letter."""
    return " ".join(
        f"{rng.choice('wWxé')}{rng.randrange(vocab_size)}" for _ in range(n_words)
    )


def edge_case_rows(rng: random.Random) -> Rows:
    """Return rows covering nulls, blanks, a very long text, a duplicate row, and one ID with two texts."""
    duplicate_text = random_text(rng, 60)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\n"),
        (None, None),
        (None, random_text(rng, 40)),
        (9004, random_text(rng, 60_000)),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, random_text(rng, 30)),
        (9006, random_text(rng, 30)),
        (-7, "\x00 😀 İ ẞ"),
    ]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
