"""The filter audit against running every order of the filters over the documents."""

import random
import re
from collections import Counter
from itertools import permutations

from meterwise.llm.filter_audit import audit_filters, failing
from tests.llm.documents import frame, rows

LABELS = "doc_id long, quality int, toxic int"


def fails(data):
    """For each filter, the places of the rows that fail it."""
    out = {f: set() for f in "ABCDE"}
    for at, (doc_id, text) in enumerate(data):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        capitals = len(re.findall("[A-Z]", text))
        same = [i for i, t in data if (t or "") == text and i < doc_id]
        tests = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text), re.search(r"[#$%&*|]", text), same)
        for f, failed in zip("ABCDE", tests, strict=True):
            if failed:
                out[f].add(at)
    return out


def plain_audit(data, parts, labels):
    failed, out = fails(data), {}
    for part in set(parts):
        here = {at for at, p in enumerate(parts) if p == part}
        total, steps = Counter(), {}
        for order in permutations("ABCDE"):
            kept = set(here)
            for step, f in enumerate(order, 1):
                removed = kept & failed[f]
                redundant = (here & failed[f]) - kept
                alone = here & failed[f] - set().union(*(failed[g] for g in "ABCDE" if g != f))
                kept -= removed
                total[f] += len(removed)
                lost = [sum(labels.get(data[at][0], (0, 0))[k] == 1 for at in removed) for k in (0, 1)]
                steps["".join(order), step] = [len(kept), len(removed), len(redundant), len(alone), *lost]
        out |= {(part, *k): (*v, total[k[0][k[1] - 1]]) for k, v in steps.items()}
    return out


def test_matches_running_every_order(spark):
    rng = random.Random(3)
    extra = [(1000 + i, " ".join(rng.choice(["SHOUT", "calm", "100%", "a#b", str(k)]) for k in range(rng.choice([20, 150]))), rng.choice(["en", None]), "a") for i in range(40)]
    data = rows(count=90) + extra
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i, *_ in rng.sample(data, 80)}
    docs = frame(spark, data)
    got = audit_filters(docs.withColumnRenamed("lang", "part"), failing(docs), spark.createDataFrame([(i, *v) for i, v in labels.items()], LABELS))
    expected = plain_audit([(i, t) for i, t, *_ in data], [lang or "" for _, _, lang, _ in data], labels)
    assert {tuple(r[:3]): tuple(r[3:]) for r in got.collect()} == expected
    assert got.count() == 3 * 120 * 5


def test_odd_tables(spark):
    docs = frame(spark, [(1, None, None, "a"), (1, None, None, "a"), (None, "x", "en", "a")])
    labels = spark.createDataFrame([(1, 1, None), (1, 0, 1)], LABELS)
    got = audit_filters(docs.withColumnRenamed("lang", "part"), failing(docs), labels).where("filter_order = 'ABCDE'").orderBy("step").collect()
    # Both rows of document 1 are short, and that is all they fail: neither has a smaller doc_id than the other.
    assert [tuple(r[3:]) for r in got] == [(0, 2, 0, 2, 2, 2, 240), *[(0, 0, 0, 0, 0, 0, 0)] * 4]
    none = docs.limit(0)
    assert audit_filters(none.withColumnRenamed("lang", "part"), failing(none), labels.limit(0)).count() == 0
