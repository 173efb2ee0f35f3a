"""Ids against those of the vocabulary's own encoder, and exact round trips."""

import os
from functools import cache

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from patrimonia.llm.piece_encoding import MODEL, decode_documents, decode_texts, encode_documents, encode_texts, read_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
TEXTS = st.lists(st.text(alphabet=" \n▁the andig'é漢\U0001f600\x00", max_size=40) | st.none(), max_size=5)


@cache
def pieces():
    return read_pieces(FILE)


@settings(max_examples=100, deadline=None)
@given(TEXTS)
def test_texts_come_back(texts):
    ids, bounds = encode_texts(pieces(), pa.array(texts, pa.string()))
    assert decode_texts(pieces(), ids, bounds).to_pylist() == [t or "" for t in texts]


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_ids_are_those_of_the_own_encoder(texts):
    texts = [(t or "").replace("▁", "_") for t in texts]
    texts += ["The landing  des   maisons\n    漢字", " x", "z" * 500 + "ation" * 90, " " * 200 + "a", "in 1234567 abcabc" * 9]
    ids, bounds = encode_texts(pieces(), pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == SentencePieceProcessor(model_file=FILE).encode(texts)


def test_documents(spark):
    rows = [(1, "The cat  sat\n"), (2, None), (3, ""), (4, "word " * 40_000), (5, "z" * 50_000), (1, "The cat  sat\n"), (None, "no id")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, piece_ids int")
    back = decode_documents(encode_documents(docs, FILE), FILE).collect()
    assert sorted((r.doc_id or 0, r.text) for r in back) == sorted((i or 0, t or "") for i, t in rows)
    assert decode_documents(encode_documents(docs.limit(0), FILE), FILE).collect() == []
