"""Benchmark leaks against a search for every window."""

import hashlib
import random
import re

import pytest

from meterwise.llm import decontamination
from meterwise.llm.decontamination import decontaminated, leaks
from tests.llm.documents import SCHEMA, frame, rows


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_leaks(data, items, window):
    out = {}
    for doc_id, text in data:
        words, hit, found = plain_words(text), set(), set()
        for item, item_text in items:
            own = plain_words(item_text)
            size = min(window, len(own))
            for k in range(len(own) - size + 1 if own else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == own[k : k + size]:
                        hit |= set(range(at, at + size))
                        found.add(str(item))
        out[doc_id] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    return out


@pytest.mark.parametrize(("seed", "part_words"), [(1, 500_000), (2, 500_000), (3, 7), (4, 1), (5, 20)])
def test_matches_search_for_every_window(spark, monkeypatch, seed, part_words):
    monkeypatch.setattr(decontamination, "PART_WORDS", part_words)
    rng = random.Random(seed)
    few = ["A", "b", "é", "3", "d-e"]

    def some(n):
        return " ".join(rng.choice(few) for _ in range(n))

    data = [(i, some(rng.randint(0, 60))) for i in range(40)] + [(99, None)]
    items = [(i, some(rng.choice([0, 2, 3, 5, 6, 9, 30]))) for i in range(12)] + [(50, None), (51, data[3][1])]
    docs = spark.createDataFrame([(i, t, *[None] * 9) for i, t in data], SCHEMA)
    got = leaks(docs, spark.createDataFrame(items, "item_id long, text string"), 5).collect()
    assert {r.doc_id: tuple(r[1:]) for r in got} == plain_leaks(data, items, 5)


def test_leaked_spans_are_cut_and_clean_documents_stay(spark):
    data = rows()
    item = "Seven wise crows sat, on the old mill; counting every passing cart."
    planted = [(5001, f"Before. {item} After all, this text goes on for a good while with words of its own.", "en", "a"), (5002, item, "en", "a")]
    docs = frame(spark, data + planted)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = decontaminated(docs, benchmark)
    assert got.columns == docs.columns and got.dtypes == docs.dtypes
    texts = {r.doc_id: (r.text, r.n_chars) for r in got.collect()}
    kept = "Before. . After all, this text goes on for a good while with words of its own."
    assert texts.pop(5001) == (kept, len(kept))
    assert texts == {i: (t, None if t is None else len(t)) for i, t, _, _ in data}


def test_odd_tables(spark):
    docs = frame(spark, rows())
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert leaks(docs, nothing).where("contaminated").count() == 0
    assert leaks(docs.limit(0), nothing).count() == 0


def test_too_large_a_benchmark_is_refused(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BENCHMARK_BYTES", 10)
    with pytest.raises(ValueError, match="more than the 10"):
        leaks(frame(spark, rows()), spark.createDataFrame([(1, "more than ten bytes")], "item_id long, text string"))
