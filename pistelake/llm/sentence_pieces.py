"""SentencePiece encoding and decoding between text and token ids."""

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pistelake.llm.documents import select_id_and_text
from pistelake.llm.segmentation import Segmenter
from pistelake.llm.words import to_list_array, sizes_to_offsets, buffers_to_strings
from pistelake.llm.workers import map_batches, prepare_workers

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 << 20

_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_CACHE_BYTES = 12 << 20
# Encoding uses more memory per input byte than the other kernels, so batches are processed in slices.
_SLICE_BYTES = 1 << 20
_PAIR_SLOT_BITS = 22


def encode_texts(docs: DataFrame, model_path: str | Path | None = None) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``token_ids`` and a ``round_trip`` decoding check.

    ``model_path`` points to a unigram or BPE model without user-defined symbols, and defaults to ``DEFAULT_MODEL`` in
    ``$TOKENIZER_DIR``. The ids match SentencePiece's own output, without BOS or EOS tokens. The round trip fails only
    where the model is lossy: normalisation, unknown characters without byte fallback, and a literal U+2581, which
    represents a space.

    Null or empty text has no tokens. Document ids may be null or duplicated, other columns are ignored, and empty
    input returns no rows.
    """
    load_model = _make_model_loader(docs.sparkSession, model_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model()
        for batch in _slice_batches(batches):
            token_ids = model.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": token_ids.value_lengths().cast(pa.int64()),
                "token_ids": token_ids,
                "round_trip": pc.equal(model.decode(token_ids), batch["text"]),
            }
            yield pa.record_batch(columns)
            pa.default_memory_pool().release_unused()
        model.forget_chunks()

    schema = "doc_id long, n_tokens long, token_ids array<int>, round_trip boolean"
    return select_id_and_text(docs).mapInArrow(encode_batches, schema)


def decode_tokens(tokens: DataFrame, model_path: str | Path | None = None) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    A null list is treated as empty. Control ids produce no text, null and unknown ids decode to the model's
    unknown-token marker, and invalid UTF-8 bytes decode to the replacement character. Other columns are ignored.
    """
    load_model = _make_model_loader(tokens.sparkSession, model_path)

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "text": load_model().decode(batch["token_ids"]),
        }

    inputs = tokens.select(
        F.col("doc_id").cast("long"),
        F.coalesce("token_ids", F.array()).alias("token_ids"),
    )
    return map_batches(inputs, decode_batch, "doc_id long, text string")


class PieceModel:
    """Batch encoder and decoder. The SentencePiece library is only used to parse the model and normalise text."""

    def __init__(self, content: bytes):
        sp = SentencePieceProcessor(model_proto=content)
        self._normalise = sp.normalize
        self._unknown = sp.unk_id()
        self._prefix = " " if sp.normalize("a").startswith(_SPACE) else ""
        self._ids = {}
        self._byte_ids = {}
        piece_bytes = []
        for token_id, piece in enumerate(map(sp.id_to_piece, range(len(sp)))):
            if sp.is_byte(token_id):
                piece_bytes.append(bytes([int(piece[1:-1], 16)]))
                self._byte_ids[piece_bytes[-1][0]] = token_id
            elif sp.is_control(token_id) or sp.is_unknown(token_id):
                piece_bytes.append(sp.decode([token_id]).encode())
            else:
                piece_bytes.append(piece.replace(_SPACE, " ").encode())
                self._ids[piece] = token_id
        self._spellings = pa.array(piece_bytes, pa.binary())
        self._segmenter = Segmenter(
            {piece: sp.get_score(i) for piece, i in self._ids.items()}, _merges(sp)
        )
        self.forget_chunks()

        self._is_piece = np.zeros(0x110000, bool)
        self._is_piece[[ord(piece) for piece in self._ids if len(piece) == 1]] = True
        pairs = np.array(
            [pair for piece in self._ids for pair in pairwise(map(ord, piece))],
            np.uint32,
        )
        self._within_piece = np.zeros(1 << _PAIR_SLOT_BITS, bool)
        self._within_piece[_pair_slots(*pairs.reshape(-1, 2).T)] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Each distinct chunk (roughly a word) is segmented only once."""
        chunks, chunk_offsets = self._chunks(
            [self._normalise(text) for text in texts.to_pylist()]
        )
        chunks = chunks.dictionary_encode()
        ids_by_chunk = self._ids_of_chunks(chunks.dictionary).take(chunks.indices)
        ids = ids_by_chunk.values.to_numpy()
        offsets = ids_by_chunk.offsets.to_numpy()[chunk_offsets]

        # Collapse consecutive unknown characters within a text into a single token.
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._unknown) | (ids[:-1] != self._unknown)
        keep_mask[offsets] = True
        return to_list_array(
            ids[keep_mask[:-1]], np.diff(sizes_to_offsets(keep_mask)[offsets])
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = token_ids.flatten().fill_null(self._unknown).to_numpy()
        piece_bytes = self._spellings.take(
            np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown)
        )
        joined = pc.binary_join(
            to_list_array(piece_bytes, token_ids.value_lengths().to_numpy()), b""
        ).to_pylist()
        return pa.array(
            [
                text.decode(errors="replace").removeprefix(self._prefix)
                for text in joined
            ],
            pa.string(),
        )

    def forget_chunks(self) -> None:
        """Clear the chunk cache so that it does not hold memory during the worker's later jobs."""
        self._remembered = pa.record_batch(
            [[], []], pa.schema({"chunk": pa.string(), "ids": pa.list_(pa.int32())})
        )
        pa.default_memory_pool().release_unused()

    def _ids_of_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of distinct chunks, using an LRU cache stored compactly as Arrow arrays."""
        positions = pc.index_in(self._remembered["chunk"], chunks)
        hits = positions.drop_null().to_numpy()
        misses = np.setdiff1d(np.arange(len(chunks)), hits, assume_unique=True)
        hit_ids = self._remembered["ids"].filter(positions.is_valid())
        miss_ids = pa.array(
            map(self._ids_of_chunk, chunks.take(misses).to_numpy(zero_copy_only=False)),
            hit_ids.type,
        )
        ids = pa.concat_arrays([hit_ids, miss_ids]).take(
            np.argsort(np.concatenate([hits, misses]))
        )

        recent_entries = pa.record_batch([chunks, ids], self._remembered.schema)
        cache = pa.concat_batches(
            [recent_entries, self._remembered.filter(positions.is_null())]
        )
        self._remembered = cache[: len(cache) * _CACHE_BYTES // max(cache.nbytes, 1)]
        return ids

    def _chunks(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Split texts between characters that are never adjacent in a piece. Return chunks and per-text offsets."""
        joined = "".join(texts)
        text_starts = sizes_to_offsets([len(text) for text in texts])
        chars = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        in_vocab = self._is_piece[chars]
        boundaries = np.ones(len(chars) + 1, bool)
        boundaries[1:-1] = ~(
            self._within_piece[_pair_slots(chars[:-1], chars[1:])]
            & in_vocab[:-1]
            & in_vocab[1:]
        )
        boundaries[text_starts] = True
        boundaries = np.flatnonzero(boundaries)
        utf8_bytes = np.frombuffer(joined.encode() + b" ", np.uint8)
        char_starts = np.flatnonzero(utf8_bytes & 0xC0 != 0x80)
        return buffers_to_strings(utf8_bytes, char_starts[boundaries]), np.searchsorted(
            boundaries, text_starts
        )

    def _ids_of_chunk(self, chunk: str) -> list[int]:
        if chunk[0] in self._ids:
            return [self._ids[piece] for piece in self._segmenter.segment(chunk)]
        return [self._byte_ids.get(byte, self._unknown) for byte in chunk.encode()]


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_slice = len(batch) * _SLICE_BYTES // max(batch.nbytes, 1) + 1
        yield from (
            batch[start : start + rows_per_slice]
            for start in range(0, len(batch), rows_per_slice)
        )


def _pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash pairs of code points. Collisions are harmless: they only result in fewer chunk boundaries."""
    return (first * 0x10001F + second) * 0x9E3779B1 >> 32 - _PAIR_SLOT_BITS


def _merges(sp: SentencePieceProcessor) -> bool:
    """Return whether this is a BPE model, which unlike a unigram model does not support n-best encoding."""
    try:
        sp.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return True
    return False


@lru_cache(1)
def _get_cached_model(content: bytes) -> PieceModel:
    """Load the model, caching it on the worker for reuse across tasks."""
    return PieceModel(content)


def _make_model_loader(
    spark: SparkSession, model_path: str | Path | None
) -> Callable[[], PieceModel]:
    path = Path(model_path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL)
    if path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer model")
    model_broadcast = prepare_workers(spark).sparkContext.broadcast(path.read_bytes())
    return lambda: _get_cached_model(model_broadcast.value)
