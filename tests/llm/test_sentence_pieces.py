import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pistelake.llm.queries import document_tokens
from pistelake.llm.segmentation import Segmenter
from pistelake.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceModel,
    decode_tokens,
    encode_texts,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, create_df, read_rows

# Synthetic vocabulary in which segmentations of a short text tie only if they are permutations of the same pieces.
SCORES = {
    "▁": -3.1,
    "a": -2.03,
    "b": -2.507,
    "c": -4.0,
    "ab": -3.0011,
    "bc": -3.37,
    "▁a": -4.71,
    "abc": -7.53,
}


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def model(library):
    return PieceModel(library.serialized_model_proto())


def build_unigram_model() -> bytes:
    """Return the serialized protobuf of a unigram model with ``SCORES``, an unknown piece and no byte pieces."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in SCORES.items()
    ]
    return b"".join(
        encode_field(1, piece)
        for piece in [encode_field(1, b"<unk>") + b"\x18\x02", *pieces]
    )


def enumerate_segmentations(text):
    if not text:
        yield []
    for piece in filter(text.startswith, SCORES):
        yield from (
            [piece, *rest] for rest in enumerate_segmentations(text[len(piece) :])
        )


@given(st.text("▁abc", max_size=10))
def test_viterbi_finds_highest_scoring_segmentation(text):
    pieces = Segmenter(SCORES, merges=False).segment(text)
    assert "".join(pieces) == text
    assert sum(map(SCORES.get, pieces)) == pytest.approx(
        max(
            sum(map(SCORES.get, segmentation))
            for segmentation in enumerate_segmentations(text)
        )
    )


def test_unigram_token_ids_match_sentencepiece():
    rng = random.Random(1)
    model_proto = build_unigram_model()
    texts = ["".join(rng.choices("aabbc é", k=rng.randrange(15))) for _ in range(500)]
    unigram_model = PieceModel(model_proto)
    library = SentencePieceProcessor(model_proto=model_proto)
    assert (
        token_ids := unigram_model.encode(pa.array(texts))
    ).to_pylist() == library.encode(texts)
    assert unigram_model.decode(token_ids).to_pylist() == list(
        map(library.decode, library.encode(texts))
    )


@given(
    st.lists(
        st.text() | st.text("    \n.-=aeinrst0語😀▁", max_size=80),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=300)
def test_bpe_token_ids_match_sentencepiece(model, library, texts):
    token_ids = model.encode(pa.array(texts))
    assert token_ids.to_pylist() == library.encode(texts)
    assert model.decode(token_ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_edge_case_texts_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, "<s> <0x41> </s>", " " * 1_000, "ab" * 50_000]
    tokens_df = encode_texts(documents(spark, [*enumerate(texts), (-1, "a▁b")]))
    assert_same_rows(
        decode_tokens(tokens_df),
        [*((n, text or "") for n, text in enumerate(texts)), (-1, "a b")],
    )
    assert_same_rows(tokens_df.filter("NOT round_trip").select("doc_id"), [(-1,)])


def test_invalid_token_ids_decode_to_placeholders(spark, library):
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    token_ids = [
        None,
        [library.bos_id(), word_id, library.eos_id()],
        [word_id, None],
        [word_id, -1],
        [word_id, 10**6],
        [lead_byte_id],
    ]
    decoded_df = decode_tokens(
        create_df(spark, list(enumerate(token_ids)), "doc_id int, token_ids array<int>")
    )
    assert_same_rows(decoded_df, enumerate(["", "word", *["word ⁇ "] * 3, "�"]))


def test_sample_document_tokens_match_sentencepiece(spark, data_dir, library):
    tokens_by_doc_id = {
        row["doc_id"]: library.encode(row["text"])
        for row in read_rows(data_dir, "documents")
    }
    assert_same_rows(
        document_tokens(spark, data_dir),
        [
            (doc_id, len(tokens), tokens, True)
            for doc_id, tokens in tokens_by_doc_id.items()
        ],
    )
