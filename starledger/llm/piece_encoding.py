"""Batched SentencePiece encoding and decoding of documents, without a shuffle.

The ``sentencepiece`` package is only used to parse the model file and normalise text. In each
batch, words missing from the worker's cache are concatenated and segmented by a ``PieceLattice``.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from starledger.llm.batches import iter_slices
from starledger.llm.corpus import coalesce_empty
from starledger.llm.piece_lattice import PieceLattice

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 32 << 20
WORD_CACHE_SIZE = 300_000
# A slice's lattice uses roughly 100x the memory of its uncached words.
SLICE_BYTES = 512 << 10

_SPACE_MARK = "▁"
_WORD = re.compile("▁*[^▁]+|▁+")


def read_model(name: str = DEFAULT_MODEL_FILE, model_dir: str | None = None) -> bytes:
    """Read a model file from ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(model_dir or os.environ["TOKENIZER_DIR"], name).read_bytes()


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """Tokenize ``text``, adding or replacing ``token_ids``, ``n_tokens`` and ``lossless``.

    ``lossless`` is true if the ids decode to exactly the input text. It is false if normalisation
    changes the text, or if the text contains a literal "▁", which SentencePiece treats as a
    space. Merges with equal scores are applied leftmost first. Null and empty texts produce no ids.
    Only ``text`` is read, so every row is encoded, including duplicates and rows with nulls.
    """

    def encode_batch(codec: PieceCodec, texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts.to_pylist())
        lossless = pc.equal(codec.decode(ids), texts)
        return pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

    schema = "ids array<int>, lossless boolean"
    result = _make_codec_udf(documents.sparkSession, model, encode_batch, schema)(
        coalesce_empty("text")
    )
    ids = F.col("token_ids.ids")
    lossless = F.col("token_ids.lossless")
    columns = {
        "token_ids": ids,
        "n_tokens": F.size(ids).cast("long"),
        "lossless": lossless,
    }
    return documents.withColumn("token_ids", result).withColumns(columns)


def decode_documents(encoded_df: DataFrame, model: bytes) -> DataFrame:
    """Decode ``token_ids``, adding or replacing ``text``.

    Null lists and control ids decode to an empty string. Null and unknown ids decode to the model's
    unknown-token string, and invalid UTF-8 bytes decode to U+FFFD.
    """
    decode_udf = _make_codec_udf(
        encoded_df.sparkSession, model, PieceCodec.decode, "string"
    )
    return encoded_df.withColumn("text", decode_udf("token_ids"))


def _make_codec_udf(
    spark: SparkSession,
    model: bytes,
    func: Callable[[PieceCodec, pa.Array], pa.Array],
    schema: str,
) -> Callable[[Column | str], Column]:
    _parse_model(model)
    # Workers reuse a broadcast across tasks, so the codec and its word cache are reused too.
    model_broadcast = spark.sparkContext.broadcast({"model": model})

    @F.arrow_udf(schema)
    def codec_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        state = model_broadcast.value
        if "codec" not in state:
            state["codec"] = PieceCodec(state["model"])
        for batch in batches:
            yield from (
                func(state["codec"], chunk) for chunk in iter_slices(batch, SLICE_BYTES)
            )

    return codec_udf


def _parse_model(model: bytes) -> sentencepiece_model_pb2.ModelProto:
    """Parse the model protobuf, rejecting oversized models and those without exact support."""
    if len(model) > MAX_MODEL_BYTES:
        raise ValueError(f"A model may have at most {MAX_MODEL_BYTES} bytes.")
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    trainer = proto.trainer_spec
    types = proto.SentencePiece
    if trainer.model_type not in (trainer.UNIGRAM, trainer.BPE):
        raise ValueError("Only unigram and BPE models are supported.")
    if any(piece.type in (types.USER_DEFINED, types.UNUSED) for piece in proto.pieces):
        raise ValueError("Models with user-defined or unused pieces are not supported.")
    return proto


class PieceCodec:
    """Per-worker SentencePiece encoder and decoder with a word cache."""

    def __init__(self, model: bytes) -> None:
        proto = _parse_model(model)
        processor = SentencePieceProcessor(model_proto=model)
        trainer = proto.trainer_spec
        types = proto.SentencePiece
        pieces = {}
        self._byte_ids = {}
        surfaces = [b""] * len(proto.pieces)
        for piece_id, entry in enumerate(proto.pieces):
            if entry.type == types.NORMAL:
                pieces[piece_id] = (entry.piece, entry.score)
                surfaces[piece_id] = entry.piece.replace(_SPACE_MARK, " ").encode()
            elif entry.type == types.BYTE:
                surfaces[piece_id] = bytes([int(entry.piece.strip("<>"), 16)])
                self._byte_ids[surfaces[piece_id][0]] = piece_id
        self._unknown = processor.unk_id()
        surfaces[self._unknown] = trainer.unk_surface.encode()
        self._surfaces = pa.array(surfaces)
        self._prefix = " " if proto.normalizer_spec.add_dummy_prefix else ""
        self._normalize = processor.normalize
        can_split_words = all(_WORD.fullmatch(text) for text, _ in pieces.values())
        self._split = (
            _WORD if can_split_words else re.compile(".+", re.DOTALL)
        ).findall
        self._lattice = PieceLattice(
            pieces, self._unknown, trainer.model_type == trainer.BPE
        )
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> pa.ListArray:
        word_lists = [self._split(self._normalize(text)) for text in texts]
        if len(self._known) > WORD_CACHE_SIZE:
            self._known.clear()
        if uncached := list(
            set(chain.from_iterable(word_lists)).difference(self._known)
        ):
            self._known.update(zip(uncached, self._packed_ids(uncached), strict=True))
        packed = [b"".join(map(self._known.__getitem__, words)) for words in word_lists]
        offsets = np.cumsum([0, *map(len, packed)]) // np.dtype(np.int32).itemsize
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids >= len(self._surfaces)), self._unknown, ids)
        offsets = np.r_[0, np.cumsum(token_ids.value_lengths().fill_null(0).to_numpy())]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        texts = (data.decode(errors="replace") for data in joined.to_pylist())
        return pa.array(
            [text.removeprefix(self._prefix) for text in texts], pa.string()
        )

    def _packed_ids(self, words: list[str]) -> list[bytes]:
        """Return each word's token ids as packed int32 bytes."""
        text = " ".join(words) + " "
        word_ends = np.cumsum([len(word) + 1 for word in words]) - 1
        ends, ids = self._lattice.best_paths(text, word_ends)
        offsets = np.r_[0, np.searchsorted(ends, word_ends) + 1]
        data = ids.tobytes()
        packed = [
            data[start:end]
            for start, end in pairwise((offsets * ids.itemsize).tolist())
        ]
        for word_idx in np.unique(
            np.searchsorted(word_ends, ends[ids == self._unknown])
        ).tolist():
            word_slice = slice(offsets[word_idx], offsets[word_idx + 1])
            path = zip(ends[word_slice].tolist(), ids[word_slice].tolist(), strict=True)
            packed[word_idx] = np.array(
                self._with_fallback(text, path), np.int32
            ).tobytes()
        return packed

    def _with_fallback(self, text: str, path: Iterator[tuple[int, int]]) -> list[int]:
        """Apply byte fallback if the model supports it, else collapse consecutive unknown ids."""
        ids: list[int] = []
        for end, piece_id in path:
            if piece_id == self._unknown and self._byte_ids:
                ids += [self._byte_ids[byte] for byte in text[end - 1].encode()]
            elif piece_id != self._unknown or ids[-1:] != [piece_id]:
                ids.append(piece_id)
        return ids
