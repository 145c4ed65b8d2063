"""Per-text counts used by the quality rules."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pistelake.llm.documents import WHITE_SPACE
from pistelake.llm.words import Words, sizes_to_offsets

_PHRASE_WORDS = 3


class MeasuredTexts:
    """A batch of texts. ``texts[name]`` lazily computes and caches one of the ``MEASURES`` for every text."""

    def __init__(self, values: pa.Array, cache: dict[str, np.ndarray] | None = None):
        self.values = values
        self._known = cache or {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = np.asarray(MEASURES[name](self), np.int64)
        return self._known[name]

    def without(self, drop_mask: np.ndarray) -> "MeasuredTexts":
        """Return the texts not selected by ``drop_mask``, preserving their cached measures."""
        if not drop_mask.any():
            return self
        cache = {name: measure[~drop_mask] for name, measure in self._known.items()}
        return MeasuredTexts(self.values.filter(~drop_mask), cache)

    @cached_property
    def words(self) -> Words:
        """The words of each text, split on ASCII whitespace."""
        return Words.split(self.values)

    @cached_property
    def lines(self) -> Words:
        """The non-blank lines of each text, untrimmed."""
        lines = pc.split_pattern(self.values, "\n")
        has_word = (
            pc.binary_length(pc.ascii_ltrim(lines.values, WHITE_SPACE)).to_numpy() > 0
        )
        return Words(
            lines.values.filter(has_word),
            sizes_to_offsets(has_word)[lines.offsets.to_numpy()],
        )


def _sum_per_text(segments: Words, func: Callable, *args: str) -> np.ndarray:
    return segments.totals(func(segments.values, *args).to_numpy(zero_copy_only=False))


def _encode_per_text(parts: Words) -> np.ndarray:
    """Encode each distinct (text, value) pair as a unique integer below ``len(parts.values)``."""
    return pd.factorize(
        parts.owners * len(parts.values)
        + parts.values.dictionary_encode().indices.to_numpy()
    )[0]


def _count_repeated_lines(texts: MeasuredTexts) -> np.ndarray:
    """Count the lines that duplicate an earlier line in the same text."""
    return texts.lines.totals(pd.Index(_encode_per_text(texts.lines)).duplicated())


def _count_repeated_phrase_words(texts: MeasuredTexts) -> np.ndarray:
    """Count the words covered by a trigram that repeats within the same text, including its first occurrence."""
    words = texts.words
    starts = words.window_starts(_PHRASE_WORDS)
    word_ids = _encode_per_text(words)
    ngram_ids = word_ids[starts]
    for offset in range(1, _PHRASE_WORDS):
        ngram_ids = pd.factorize(ngram_ids * len(word_ids) + word_ids[starts + offset])[
            0
        ]
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    return words.totals(words.covered(starts, _PHRASE_WORDS))


MEASURES: dict[str, Callable[[MeasuredTexts], np.ndarray | pa.Array]] = {
    "n_words": lambda texts: texts.words.counts,
    "word_chars": lambda texts: _sum_per_text(texts.words, pc.utf8_length),
    "n_lettered_words": lambda texts: _sum_per_text(
        texts.words, pc.match_substring_regex, r"\pL"
    ),
    "n_upper_words": lambda texts: _sum_per_text(texts.words, pc.utf8_is_upper),
    "n_repeat_words": _count_repeated_phrase_words,
    "n_symbols": lambda texts: pc.count_substring_regex(texts.values, "[#*$%&|<>]"),
    "n_lines": lambda texts: texts.lines.counts,
    "n_dup_lines": _count_repeated_lines,
    "n_bullet_lines": lambda texts: _sum_per_text(
        texts.lines, pc.match_substring_regex, r"^\s*[-*•‣◦]\s"
    ),
    "n_ellipsis_lines": lambda texts: _sum_per_text(
        texts.lines, pc.match_substring_regex, r"(\.\.\.|…)\s*$"
    ),
}
