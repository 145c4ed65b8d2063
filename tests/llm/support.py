"""Synthetic texts and pure-Python reference implementations for testing the operators."""

import random
import re
import string

from tests.support import create_df

SYLLABLES = ["ka", "lo", "mé", "ni", "ßu", "ta", "Ro", "vi", "zu", "語"]

# Null, empty and blank texts, whitespace that is not a word delimiter, and non-ASCII cased letters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "a",
    "a\xa0b c\x1cd\x00e \x85",
    "É é İ ΟΔΟΣ 😀 A a\r\n",
    "x" * 70,
]


def documents(spark, rows, num_partitions: int = 3):
    return create_df(spark, list(rows), "doc_id long, text string").repartition(
        num_partitions
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def sliding_windows(words: list, width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def generate_text(rng: random.Random, num_words: int, num_syllables: int = 4) -> str:
    """Generate random text from a vocabulary of ``10 ** num_syllables`` words."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=num_syllables)) for _ in range(num_words)
    )
