import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patrimonia.llm.packed_ids import pack, unpack
from patrimonia.llm.token_files import TOKENIZER, Encoder, encode, token_file_documents, write_token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@cache
def plain():
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    return tokenizer


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(5, 40), max_size=700), st.integers(0, 700), st.integers(0, 700))
def test_packed_ids_come_back(ids, start, end):
    ids = np.array(ids, np.uint32)
    data = pack(ids)
    assert (unpack(data) == ids).all() and len(unpack(data)) == len(ids)
    assert unpack(data, start, end).tolist() == ids[start:end].tolist()


def test_packing_is_small_when_few_ids_are_large():
    ids = np.tile(np.arange(128, dtype=np.uint32) % 16, 100)
    ids[::128] = 4_000_000_000
    assert len(pack(ids)) < len(ids)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=" \n\t  　ab'sé1.<|>\x00\x1c漢\U0001f600", max_size=30), max_size=4))
def test_piecewise_encoding_equals_whole_encoding(texts):
    tokenizer = plain()
    ids, lengths = encode(Encoder(tokenizer), pa.array(texts, pa.string()), 2)
    want = [[*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts]
    assert lengths.tolist() == [len(x) for x in want]
    assert ids.tolist() == [i for x in want for i in x]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | st.lists(st.sampled_from(["<|endoftext|>", " ", "  ", "a", "b c", "\n", "<|", "é"]), max_size=8).map("".join), max_size=5))
def test_control_strings_are_encoded_as_the_tokenizer_does(texts):
    tokenizer = Tokenizer.from_file(FILE)
    ids, lengths = encode(Encoder(tokenizer), pa.array(texts, pa.string()), 2)
    want = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    assert lengths.tolist() == [len(x) for x in want]
    assert ids.tolist() == [i for x in want for i in x]


def test_files_hold_every_document_in_order(spark, tmp_path):
    texts = [(9, "The end."), (3, None), (4, ""), (1, " two  words\n"), (7, "x" * 30_000), (8, "<|endoftext|> as text"), (5, "The end.")]
    write_token_files(spark.createDataFrame(texts, "doc_id long, text string").repartition(3), f"{tmp_path}/ids", FILE)
    got = sorted(tuple(r) for r in token_file_documents(spark, f"{tmp_path}/ids").collect())
    start, want = 0, []
    for doc_id, text in sorted(texts):
        ids = [*plain().encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


def test_empty_table_gives_no_rows(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/ids", FILE)
    assert token_file_documents(spark, f"{tmp_path}/ids").collect() == []


def test_foreign_bytes_are_refused():
    with pytest.raises(ValueError):
        unpack(b"not packed ids")
