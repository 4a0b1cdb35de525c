"""Byte pairs against the tokenizers library, which reads each word as a whole."""

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterwise.llm import byte_pairs
from meterwise.llm.byte_pairs import Detokenizer, Transducer, encode_documents, round_trip, sufficient_lookahead
from tests.llm.documents import frame, rows

FILE = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def transducer():
    return Transducer(Path(FILE).read_text("utf-8"))


def odd_texts(rng):
    yield from ["", " \n", "ΑΣ İ ß ǅ", "á ́b  x y  ", "<|endoftext|>x<|STARTOFTEXT|> <|startoftext|>", "</w> a</w>b", "it's'S'll don't", "\x00\x1c\x85", "½²٣"]
    for letters in ("etaoinshr", "aehnt", "a", "a1"):
        for _ in range(20):  # words far longer than the window
            yield "".join(rng.choice(letters) for _ in range(rng.randint(300, 3000)))
    for _ in range(500):
        yield "".join(chr(rng.choice([32, rng.randint(1, 0x2FF), rng.randint(0x300, 0xD7FF), rng.randint(0xE000, 0x1FFFF)])) for _ in range(40))


@pytest.mark.parametrize("remembered", [50, 1_000_000])
def test_tokens_are_those_of_the_library(transducer, library, monkeypatch, remembered):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", remembered)
    for text in odd_texts(random.Random(1)):
        got = np.frombuffer(transducer.encode(text.encode()), "<u4").tolist()
        assert got == library.encode(text, add_special_tokens=False).ids, text[:50]


def test_lookahead_follows_chains_of_merges():
    # "c" takes "b" from "a", and "d" takes "c" from "b": whether a and b join depends on the d.
    assert sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")], "</w>") == 4
    assert sufficient_lookahead([("a", "b"), ("b", "c"), ("c", "d")], "</w>") == 2
    assert sufficient_lookahead([], "</w>") == 0


def test_decoding_keeps_unfinished_characters(transducer, monkeypatch):
    monkeypatch.setattr(byte_pairs, "TOKENS_AT_A_TIME", 1)
    text = "größe 😀 한국어 naïve"
    ids = np.frombuffer(transducer.encode(text.encode()), "<u4")
    readable = Detokenizer(Path(FILE).read_text("utf-8"), written=False)
    parts = list(readable.decode(ids))
    assert "".join(parts) == text + " "
    assert "" in parts[:-1] and "�" not in "".join(parts)


def test_documents(spark, library):
    data = rows() + [(9001, "endless" * 3000, "en", "a"), (None, "no id", "en", "a"), (9001, "endless" * 3000, "en", "a")]
    docs = frame(spark, data)
    expected = []
    for doc_id, text, *_ in data:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(map(tuple, round_trip(docs, FILE).collect()), key=str) == sorted(expected, key=str)
    assert sorted(len(r.ids) for r in encode_documents(docs, FILE).collect()) == sorted(e[1] for e in expected)
    assert round_trip(docs.limit(0), FILE).count() == 0
