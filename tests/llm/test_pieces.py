"""Encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import sentencepiece

from eventflow.llm.pieces import PieceModel, WordCache, default_model_file, encode_documents, round_trip_digests


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model_file())


@pytest.fixture(scope="module")
def cache():
    with open(default_model_file(), "rb") as file:
        return WordCache(PieceModel(file.read()))


def odd_texts():
    rng = random.Random(6)
    letters = list("aeinorstlcdumhgpbéèüßñó") + [" ", " ", "  ", "\n", "\t", "▁", ".", ",", "0", "17", "the", "ing", "tion",
                                                "<s>", "<0x0A>", "中", "文", "🙂", "́", "\x00", "ﬁ", "ا", "\r\n", "=="]
    texts = ["", " ", "   ", "a", " a", "a ", " a  b ", "▁", "x" * 30_000, " " * 3000, "no break" * 4000, "é" * 999]
    return texts + ["".join(rng.choices(letters, k=rng.randrange(1, 120))) for _ in range(3000)]


def test_ids_and_text_equal_the_library(library, cache):
    for text in odd_texts():
        ids = np.frombuffer(cache.encode(text), "<u4").tolist()
        assert ids == library.encode(text), text[:80]
        assert cache.model.decode(ids) == library.decode(ids), text[:80]


def test_decoding_any_ids(library, cache):
    rng = random.Random(7)
    for _ in range(500):
        ids = [rng.choice([rng.randrange(1, 300), rng.randrange(300, 32000)]) for _ in range(rng.randrange(1, 12))]
        assert cache.model.decode(ids) == library.decode(ids), ids


def test_documents(spark, make_documents, library):
    rows = [(1, None), (2, ""), (3, "Ein  Text\n"), (3, "Ein  Text\n"), (None, "x")]
    digest = lambda data: hashlib.sha256(data).hexdigest()
    expected = []
    for i, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        expected.append((i, len(ids), digest(np.array(ids, "<u4").tobytes()), digest(library.decode(ids).encode())))
    got = round_trip_digests(spark, make_documents(rows), default_model_file()).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    encoded = {r.doc_id: r.ids for r in encode_documents(spark, make_documents(rows), default_model_file()).collect()}
    assert encoded[3] == library.encode("Ein  Text\n", add_bos=True, add_eos=True) and encoded[2] == [1, 2]
    assert round_trip_digests(spark, make_documents([]), default_model_file()).count() == 0
