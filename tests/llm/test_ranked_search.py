"""Ranked search against scoring every document for every item by itself."""

import math
import random
import re

import pytest

from meterwise.llm import ranked_search
from meterwise.llm.ranked_search import search, shared_parts
from tests.llm.documents import frame, rows

ITEMS = "item_id long, text string"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, top):
    worded = [(i, terms(t)) for i, t in docs if i is not None]
    n_docs, length = sum(bool(w) for _, w in worded), sum(len(w) for _, w in worded)
    out = []
    for item, text in items:
        scores = []
        for doc_id, words in worded:
            score, norm = 0, 10 + (90 * len(words) * n_docs) // length
            for term in set(terms(text)):
                df, tf = sum(term in w for _, w in worded), words.count(term)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * ((10**9 * tf) // (1000 * tf + 8 * norm))
            scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(s for s in scores if s[0])[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_matches_scoring_every_document(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(ranked_search, "VALUES_AT_A_TIME", 2000)
    rng = random.Random(5)
    data = rows(count=80)
    texts = [t for _, t, *_ in data if t]
    common = " ".join(rng.sample(texts[7].split(), 6))
    items = [(i, f"{common} {' '.join(rng.choice(texts).split()[:rng.randint(0, 9)])}") for i in range(12)]
    items += [(90, None), (91, ""), (92, "zzzz"), (93, "one ONE"), (93, "two")]
    got = search(frame(spark, data), spark.createDataFrame(items, ITEMS), 4)
    assert sorted(map(tuple, got.collect())) == plain_search([(i, t) for i, t, *_ in data], items, 4)


def test_parts_add_up_to_their_items():
    rng = random.Random(2)
    items = [set(rng.sample(range(12), rng.randint(0, 9))) for _ in range(30)]
    pairs, left = shared_parts(items, 12)
    whole = [{t} for t in range(12)]
    for one, other in pairs:
        assert not whole[one] & whole[other]
        whole.append(whole[one] | whole[other])
    assert [set().union(*(whole[p] for p in parts)) for parts in left] == items
    assert [sum(len(whole[p]) for p in parts) for parts in left] == [len(item) for item in items]
    assert sum(map(len, left)) + len(pairs) < sum(map(len, items))


def test_odd_tables(spark):
    docs = frame(spark, [(1, None, "en", "a"), (None, "crow", "en", "a"), (2, "crow", "en", "a"), (2, "crow", "en", "a")])
    items = spark.createDataFrame([(7, "Crow!")], ITEMS)
    assert [tuple(r)[:3] for r in search(docs, items).orderBy("rank").collect()] == [(7, 1, 2), (7, 2, 2)]
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
