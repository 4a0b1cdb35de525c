"""Passage dedup against a table of all windows."""

import hashlib
import random
import re

import pytest

from meterwise.llm import repeated_passages
from meterwise.llm.repeated_passages import without_repeated_passages
from tests.llm.documents import SCHEMA, frame, rows


def plain_dedup(data, window):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in data}
    first = {}
    for i in sorted(split):
        for k in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][k : k + window]), i)
    out = {}
    for i, words in split.items():
        gone = {k + j for k in range(len(words) - window + 1) if first[tuple(words[k : k + window])] < i for j in range(window)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out[i] = (len(words), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest())
    return out


@pytest.mark.parametrize("seed,window,busy", [(1, 50, 20_000), (2, 12, 20_000), (3, 20, 20_000), (1, 50, 5), (2, 12, 1), (3, 20, 3)])
def test_matches_all_windows(spark, monkeypatch, seed, window, busy):
    monkeypatch.setattr(repeated_passages, "BUSY_STRINGS", busy)
    data = rows(seed, 90)
    got = without_repeated_passages(frame(spark, data), window).collect()
    want = plain_dedup([(i, t) for i, t, _, _ in data], window)
    assert {r.doc_id: tuple(r[1:]) for r in got} == want
    assert sum(w[1] for w in want.values()) > 0 and len(got) == len(data)


def test_repeats_inside_a_document_stay_and_overlaps_go(spark):
    rng = random.Random(5)
    a, b = ([f"{c}{rng.randrange(10**6)}" for _ in range(60)] for c in "ab")
    data = [(9, " ".join(a + a)), (4, " ".join(a[:55] + b)), (7, " ".join(b[3:] + a[5:]))]
    got = without_repeated_passages(spark.createDataFrame([(i, t, *[None] * 9) for i, t in data], SCHEMA), 50).collect()
    assert {r.doc_id: tuple(r[1:]) for r in got} == plain_dedup(data, 50)


@pytest.mark.parametrize("busy", [20_000, 1])
def test_odd_tables(spark, monkeypatch, busy):
    monkeypatch.setattr(repeated_passages, "BUSY_STRINGS", busy)
    text = " ".join(map(str, range(80)))
    docs = spark.createDataFrame([(i, t, *[None] * 9) for i, t in [(None, text), (1, text), (1, text), (2, text), (3, None)]], SCHEMA)
    got = sorted(((r.doc_id, r.n_words, r.n_removed) for r in without_repeated_passages(docs, 50).collect()), key=str)
    assert got == [(1, 80, 0), (1, 80, 0), (2, 80, 80), (3, 0, 0), (None, 80, 0)]
    assert without_repeated_passages(docs.limit(0), 50).count() == 0
