import random
import struct
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from emberwatch.llm import jobs
from emberwatch.llm.piece_model import PieceModel
from emberwatch.llm.sentence_pieces import PieceCodec, decode, encode
from emberwatch.llm.vocabularies import read_vocabulary, vocabulary_path
from emberwatch.operators.frames import create_small_dataframe
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    results,
    read_table_rows,
)
from tests.support import rows

TEXTS = st.lists(
    st.text() | st.text(" \n\r\t▁=-.;)aehnrst") | st.text("ab c"), max_size=8
)


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    return bytes([8 * field_number + 2, len(payload)]) + payload


def make_unigram_model(last_kind: int = 1) -> bytes:
    """Build a serialized synthetic Unigram model over two letters, without byte pieces."""
    rng = random.Random(10)
    stems = [
        "".join(letters) for size in (1, 2, 3) for letters in product("ab", repeat=size)
    ]
    piece_types = {
        "<unk>": 2,
        **dict.fromkeys([*stems, *("▁" + s for s in stems)], 1),
        "▁": last_kind,
    }
    return b"".join(
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, piece.encode())
            + struct.pack("<BfBB", 21, -rng.randint(1, 9), 24, piece_type),
        )
        for piece, piece_type in piece_types.items()
    )


@pytest.fixture(scope="module")
def model_path() -> str:
    return vocabulary_path(jobs.PIECE_MODEL_FILE)


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def codec_and_library(request, model_path):
    serialized = (
        read_vocabulary(model_path) if request.param == "bpe" else make_unigram_model()
    )
    return PieceCodec(serialized), SentencePieceProcessor(model_proto=serialized)


@settings(max_examples=300, deadline=None, database=None)
@given(texts=TEXTS)
def test_encode_and_decode_match_sentencepiece(codec_and_library, texts):
    codec, reference = codec_and_library
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        reference.decode(row) or "" for row in ids.to_pylist()
    ]


@settings(max_examples=100, deadline=None, database=None)
@given(parts=st.lists(TEXTS, min_size=1, max_size=4))
def test_encode_together_returns_token_ids_per_batch(codec_and_library, parts):
    codec, reference = codec_and_library
    actual = codec.encode_together([pa.array(texts, pa.string()) for texts in parts])
    assert [ids.to_pylist() for ids in actual] == [
        list(map(reference.encode, p)) for p in parts
    ]


@pytest.mark.parametrize("alphabet", ["a", " ", "etaoin"])
def test_long_word_encoding_matches_sentencepiece(model_path, alphabet):
    word = "".join(random.Random(12).choices(alphabet, k=300_000))
    ids = PieceCodec(read_vocabulary(model_path)).encode(pa.array([word]))
    assert ids.to_pylist() == [
        SentencePieceProcessor(model_file=model_path).encode(word)
    ]


def test_each_trie_node_is_scored_once(monkeypatch):
    model = PieceModel(make_unigram_model())
    scored_nodes = []
    original_extend = model._extend

    def spy_extend(forward: list, character: str) -> tuple:
        scored_nodes.append(f"{len(forward)}{character}")
        return original_extend(forward, character)

    monkeypatch.setattr(model, "_extend", spy_extend)
    list(model.segment(["▁a", "▁aab", "▁aba", "▁abb", "▁b"]))
    assert scored_nodes == ["1▁", "2a", "3a", "4b", "3b", "4a", "4b", "2b"]


def test_rejects_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(make_unigram_model(last_kind=4))


def test_round_trip_handles_edge_cases(spark, model_path):
    encoded_df = encode(
        make_documents(spark, [*make_edge_case_rows(), (1, "a▁b")]),
        model_path,
        verify=True,
    )
    expected = [
        (doc_id, text, None if text is None else True)
        for doc_id, text in make_edge_case_rows()
    ]
    actual = results(
        decode(encoded_df, model_path), "doc_id", "decoded_text", "round_trip"
    )
    assert actual == Counter([*expected, (1, "a b", False)])
    assert (
        decode(encode(make_documents(spark, []), model_path), model_path).collect()
        == []
    )


def test_decode_handles_special_and_invalid_ids(spark, model_path):
    token_id_lists = [[1, 272, 2], [272, None, -1, 10**6], [3 + 0xC3], [], None]
    decoded_df = decode(
        create_small_dataframe(spark, zip(token_id_lists), "token_ids array<int>"),
        model_path,
    )
    assert [r["decoded_text"] for r in rows(decoded_df)] == [
        "the",
        "the ⁇  ⁇  ⁇ ",
        "�",
        "",
        None,
    ]


def test_report_token_ids_match_sentencepiece(spark, sample_data, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    expected = {
        d["doc_id"]: reference.encode(d["text"])
        for d in read_table_rows(sample_data, "documents")
    }
    report = rows(jobs.encode_documents(spark, sample_data))
    assert {r["doc_id"]: r["token_ids"] for r in report} == expected
    assert all(r["round_trip"] and r["n_tokens"] == len(r["token_ids"]) for r in report)
