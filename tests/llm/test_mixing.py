"""Mixing: targets by hand, budgets against all subsets, and what the mix promises."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwise.llm.mixing import fill, mix, mixed_documents, source_targets
from tests.llm.documents import SCHEMA, frame, rows


def test_targets_stop_at_twice_the_source_and_the_excess_is_reshared():
    # 150 % of 600 words is 900: "a" would get 450 but has 100, so it gives 200 and "b" and null share 700 as 1 to 2.
    assert source_targets({None: 300, "b": 200, "a": 100}, 1.5, 2) == pytest.approx({"a": 200, "b": 700 / 3, None: 1400 / 3})
    assert source_targets({}, 1.5, 2) == {}
    assert source_targets({"a": 0}, 1.5, 2) == {"a": 0}


def test_fill_is_as_near_as_any_choice():
    rng = np.random.default_rng(1)
    worse = 0
    for _ in range(200):
        lengths = rng.choice(np.arange(1, 40), 4, replace=False)
        counts = rng.integers(0, 4, 4)
        budget = int(rng.integers(0, int(lengths @ counts) + 1))
        taken = fill(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        best = min(abs(int(np.dot(lengths, c)) - budget) for c in product(*(range(n + 1) for n in counts)))
        worse += abs(int(lengths @ taken) - budget) - best > 3
    assert worse < 40


def test_mix_meets_its_targets(spark):
    data = rows(count=200)
    docs = frame(spark, data)
    got = mix(docs).collect()
    size = {i: len((t or "").split()) for i, t, _, _ in data}
    assert sorted(r.doc_id for r in got) == sorted(size)
    taken = {}
    for r in got:
        assert r["size"] == size[r.doc_id] and r.taken in (0, r["size"], 2 * r["size"])
        taken.setdefault(r.source, [r.target, r.source_size, 0, 0])
        taken[r.source][2] += r.taken
        taken[r.source][3] += r["size"]
    for target, source_size, words, own in taken.values():
        assert own == source_size and words == pytest.approx(target, abs=5)
    assert sum(t[0] for t in taken.values()) == pytest.approx(1.5 * sum(size.values()))
    assert sorted(mix(docs.repartition(3)).collect(), key=str) == sorted(got, key=str)


def test_mixed_documents_repeat_as_taken(spark):
    docs = frame(spark, rows())
    mixed = mix(docs)
    out = mixed_documents(docs, mixed)
    assert out.schema == docs.schema
    assert out.count() == mixed.selectExpr("sum(copies)").first()[0]


def test_rows_without_or_with_the_same_doc_id_come_out_as_planned(spark):
    data = [(i, " ".join(f"w{k}" for k in range(n)), None, s) for i, n, s in [(None, 3, "a"), (None, 3, "a"), (None, 5, None), (1, 4, "a"), (1, 4, "b"), (1, 9, "b"), (2, 7, "b"), (2, 7, "b"), (3, 6, None)]]
    docs = frame(spark, data)
    mixed = mix(docs)
    planned = {(r.doc_id, r.source, r["size"]): r.n for r in mixed.groupBy("doc_id", "source", "size").agg(F.sum("copies").alias("n")).collect() if r.n}
    assert Counter((r.doc_id, r.source, len(r.text.split())) for r in mixed_documents(docs, mixed).collect()) == planned


def test_odd_tables(spark):
    assert mix(frame(spark, rows()).limit(0)).count() == 0
    docs = spark.createDataFrame([(i, t, None, s, *[None] * 7) for i, t, s in [(None, "a b", None), (1, "a b", "x"), (1, "a b", "x"), (2, None, "y")]], SCHEMA)
    assert mix(docs).count() == 4
