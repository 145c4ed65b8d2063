import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pistelake.llm.packing import pack_integers, unpack_integers
from pistelake.llm.words import Words, hash_strings, rolling_hashes
from tests.llm.support import sliding_windows, words_of

TEXTS = st.lists(st.text("ab\x00é😀\xa0 \t\n\x0b\x0c\r\x1c", max_size=40), max_size=6)


def have_same_equivalence_classes(actual, expected) -> bool:
    return (
        len(set(actual))
        == len(set(expected))
        == len(set(zip(actual, expected, strict=True)))
    )


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_words_and_windows_match_reference_on_sliced_batch(texts, width):
    words = Words.split(pa.array(["cut off", *texts])[1:])
    assert words.values.to_pylist() == [
        word for text in texts for word in words_of(text)
    ]
    assert list(words.counts) == [len(words_of(text)) for text in texts]
    assert have_same_equivalence_classes(
        words.windows(width)[1],
        [window for text in texts for window in sliding_windows(words_of(text), width)],
    )


def test_string_hashes_are_sensitive_to_padding_and_chunk_order():
    strings = [
        "",
        "\0",
        "a",
        "a\0",
        "\0a",
        "a" * 8,
        "a" * 9,
        "a" * 16,
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
    ] * 2
    assert have_same_equivalence_classes(hash_strings(pa.array(strings)), strings)


def test_rolling_hash_is_independent_of_preceding_values():
    values = np.random.default_rng(1).integers(0, 2**64, 50, np.uint64)
    assert list(rolling_hashes(values, 13)) == [
        rolling_hashes(values[n : n + 13], 13)[0] for n in range(38)
    ]


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-70, 70))))
def test_packed_integer_sequences_unpack_in_any_order(sequences):
    values = np.array(sum(sequences, []), np.int64)
    offsets = np.cumsum([0, *map(len, sequences)])
    assert list(
        unpack_integers(pa.chunked_array([pack_integers(values, offsets)[::-1]]))
    ) == sum(sequences[::-1], [])


def test_normalisation_lowercases_and_strips_punctuation():
    words = Words.normalised(pa.array(["“ÉTÉ”—it's\xa0No.1!!", "", "***"]))
    assert (words.values.to_pylist(), list(words.counts)) == (
        ["été", "it", "s", "no", "1"],
        [5, 0, 0],
    )
