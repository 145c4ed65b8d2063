"""SentencePiece text segmentation using a single Viterbi pass over an Aho-Corasick automaton."""

import math
from collections import defaultdict
from collections.abc import Mapping
from itertools import pairwise

import ahocorasick

_PAIR_CACHE_SIZE = 1 << 19


class Segmenter:
    """Finds the highest-scoring sequence of pieces that a model can produce for a text.

    A unigram model can produce any sequence. In a BPE model (``merges=True``), scores only rank the merges, so
    maximising their sum without constraints would yield id sequences the model never saw. BPE produces a sequence if
    and only if every adjacent pair of pieces re-encodes to itself, so the search is restricted to those transitions.
    """

    def __init__(self, scores: Mapping[str, float], merges: bool):
        self._scores, self._merges = scores, merges
        self._verdicts = defaultdict(dict)
        self._n_verdicts = 0
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (piece, len(piece), score))
        self._automaton.make_automaton()

    def segment(self, text: str) -> list[str]:
        """Split ``text`` into pieces. Every character must itself be a piece in the vocabulary.

        The automaton scans the text once. At each position its output links enumerate all pieces that end there,
        longest first, and each match relaxes the best score for that position.
        """
        best_scores = [0.0] + [-math.inf] * len(text)
        last_pieces = [""] * (len(text) + 1)
        is_unigram = not self._merges
        pair_cache = self._verdicts
        for index, (piece, length, score) in self._automaton.iter(text):
            end = index + 1
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end]:
                previous = last_pieces[end - length]
                allowed = is_unigram or pair_cache[previous].get(piece)
                if allowed or (allowed is None and self._judge(previous, piece)):
                    best_scores[end], last_pieces[end] = path_score, piece

        pieces, end = [], len(text)
        while piece := last_pieces[end]:
            pieces.append(piece)
            end -= len(piece)
        if end:
            raise ValueError("the text has a character that is no piece")
        return pieces[::-1]

    def _judge(self, previous: str, piece: str) -> bool:
        """Check whether ``piece`` may follow ``previous`` and cache the result."""
        self._n_verdicts += 1
        if self._n_verdicts % _PAIR_CACHE_SIZE == 0:
            self._verdicts.clear()
        return self._verdicts[previous].setdefault(
            piece, self._survives_merging(previous, piece)
        )

    def _survives_merging(self, previous: str, piece: str) -> bool:
        """Check whether BPE merges (highest score first, leftmost on ties) rebuild both pieces from characters."""
        symbols = list(previous + piece)
        while scores := [
            self._scores.get(left + right, -math.inf)
            for left, right in pairwise(symbols)
        ]:
            merge_index = scores.index(max(scores))
            if scores[merge_index] == -math.inf:
                break
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return symbols == ([previous, piece] if previous else [piece])
