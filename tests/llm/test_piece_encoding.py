from __future__ import annotations

import base64
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from starledger.llm import piece_lattice
from starledger.llm.piece_encoding import (
    PieceCodec,
    decode_documents,
    encode_documents,
    read_model,
)
from starledger.llm.piece_lattice import suffix_array
from starledger.operators.frames import create_local_table
from tests.llm.support import docs_with_edge_case_ids, corpus, prose
from tests.support import collect_sorted

FRAGMENTS = st.sampled_from(
    ["the", "in", "a", "s", "tion", " ", "   ", "=", "-", "é", "\n", "7"]
)
TEXTS = st.lists(
    st.one_of(st.text(), st.lists(FRAGMENTS, max_size=60).map("".join)), max_size=8
)


@pytest.fixture(scope="module")
def model():
    return read_model()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


@given(st.lists(st.sampled_from([1, 2, 60_000]), min_size=1, max_size=30))
def test_suffix_array_sorts_all_suffixes(symbols):
    order = suffix_array(np.array(symbols, np.uint16), len(symbols))
    assert order.tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


@settings(deadline=None)
@given(TEXTS)
def test_encode_and_decode_match_sentencepiece(codec, library, texts):
    ids = codec.encode(texts)
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_long_texts_without_spaces_need_few_relaxation_steps(
    codec, library, monkeypatch
):
    # Random Chinese characters and Base64-encoded random bytes.
    rng = random.Random(1)
    chinese = "".join(chr(rng.randrange(0x4E00, 0x5000)) for _ in range(100_000))
    texts = [chinese, base64.b64encode(rng.randbytes(75_000)).decode()]
    original_by_position = piece_lattice._by_position
    steps = []

    def spy_by_position(*lattice):
        steps.extend(original_by_position(*lattice))
        return steps

    monkeypatch.setattr(piece_lattice, "_by_position", spy_by_position)
    assert codec.encode(texts).to_pylist() == library.encode(texts)
    assert 0 < len(steps) < 100


def test_unigram_model_selects_highest_scoring_path(model):
    # Reuse the vocabulary without byte fallback, with synthetic scores that sum without rounding.
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    rng = random.Random(2)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    proto.trainer_spec.byte_fallback = False
    del proto.pieces[3:259]
    for piece in proto.pieces:
        piece.score = -rng.randrange(4096, 40_000) / 4096
    unigram = proto.SerializeToString()
    texts = [
        "internationalisation  of 🦄🦄 things\n",
        "",
        *(prose(seed, 8) for seed in range(20)),
    ]
    expected = SentencePieceProcessor(model_proto=unigram).encode(texts)
    assert PieceCodec(unigram).encode(texts).to_pylist() == expected


def test_document_encode_decode_round_trip(spark, model, library):
    texts = [
        None,
        "",
        " ",
        " <s>a\0\t<0x41> 日本語 🦄 ",
        "z" * 5000,
        prose(1, 3000) * 150,
        "a▁b",
    ]
    encoded_df = encode_documents(corpus(spark, texts), model).drop("text")
    rows = sorted(decode_documents(encoded_df, model).collect())
    assert [row.token_ids for row in rows] == [
        library.encode(text or "") for text in texts
    ]
    assert [row.n_tokens for row in rows] == [len(row.token_ids) for row in rows]
    assert [row.text for row in rows] == ["", *texts[1:-1], "a b"]
    assert [row.lossless for row in rows] == [True] * 6 + [False]


def test_decode_handles_null_control_and_invalid_token_ids(codec):
    token_ids = pa.array(
        [None, [1, 2], [None], [-5, 10**6], [3 + 0xFF]], pa.list_(pa.int32())
    )
    assert codec.decode(token_ids).to_pylist() == ["", "", "⁇ ", "⁇  ⁇ ", "�"]


def test_handles_null_and_duplicate_ids_extra_columns_and_empty_input(spark, model):
    encoded_df = encode_documents(docs_with_edge_case_ids(spark), model)
    expected = [(None, 2), (1, 1), (1, 2), (2, 2), (2, 2), (3, 0)]
    assert collect_sorted(encoded_df, "doc_id", "n_tokens") == expected
    assert collect_sorted(encode_documents(corpus(spark, []), model)) == []
    assert (
        collect_sorted(
            decode_documents(
                create_local_table(spark, [], "token_ids array<int>"), model
            )
        )
        == []
    )


def test_rejects_model_with_user_defined_pieces(spark, model):
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.pieces[-1].type = proto.SentencePiece.USER_DEFINED
    with pytest.raises(ValueError, match="user-defined"):
        encode_documents(corpus(spark, []), proto.SerializeToString())
