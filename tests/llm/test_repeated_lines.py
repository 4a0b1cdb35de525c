"""Line dedup against comparing every place with all earlier ones."""

import random

import pytest

from meterwise.llm.repeated_lines import repeated_runs, without_repeated_lines
from tests.llm.documents import SCHEMA


def plain_dedup(data, min_words):
    lines = {i: [(k, x.strip(" ")) for k, x in enumerate((t or "").split("\n")) if x.strip(" ")] for i, t in data}
    places = [(i, k) for i in sorted(lines) for k in range(len(lines[i]))]
    gone = {i: set() for i in lines}

    def common(a, b):
        rest = zip(lines[a[0]][a[1] :], lines[b[0]][b[1] :], strict=False)
        return next((n for n, (x, y) in enumerate(rest) if x[1] != y[1]), min(len(lines[a[0]]) - a[1], len(lines[b[0]]) - b[1]))

    for at, (i, k) in enumerate(places):
        run = lines[i][k : k + max((common(p, (i, k)) for p in places[:at]), default=0)]
        if run and (sum(len(x.split()) for _, x in run) >= min_words or len(run) == len(lines[i])):
            gone[i] |= set(range(run[0][0], run[-1][0] + 1))
    return {i: t if not gone[i] else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone[i]) for i, t in data}


def documents(spark, data):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), *[None] * 6) for i, t in data], SCHEMA).repartition(4)


@pytest.mark.parametrize("seed,min_words", [(1, 4), (2, 9), (3, 1)])
def test_matches_comparing_all_places(spark, seed, min_words):
    rng = random.Random(seed)
    data = [(i, "\n".join(rng.choice(["a", "b ", " c c", "d d d", "", " ", f"own {rng.random()}"]) for _ in range(rng.randint(0, 25)))) for i in rng.sample(range(99), 25)]
    data += [(100, data[0][1]), (101, None), (102, ""), (103, "a\n" * 30), (104, f"x\n{data[1][1]}\n{data[2][1]}\ny")]
    docs = documents(spark, data)
    got = without_repeated_lines(docs, min_words)
    assert got.columns == docs.columns and got.dtypes == docs.dtypes
    rows = got.collect()
    assert {r.doc_id: r.text for r in rows} == plain_dedup(data, min_words)
    assert all(r.n_chars == len(r.text or "") for r in rows)


def test_runs_are_maximal(spark):
    docs = documents(spark, [(1, "a\nb\nc\nd\ne"), (2, "x\na\nb\n\nc\nd\ny")])
    assert [tuple(r) for r in repeated_runs(docs, 4).collect()] == [(2, 1, 5)]


def test_single_lines_and_short_copies_go(spark):
    long = " ".join(f"word{i}" for i in range(137))
    docs = documents(spark, [(1, f"top\n{long}\nend"), (2, f"own\n{long}\nmore"), (3, "two\nlines"), (4, "two\nlines"), (5, long)])
    assert {r.doc_id: r.text for r in without_repeated_lines(docs).collect()} == {1: f"top\n{long}\nend", 2: "own\nmore", 3: "two\nlines", 4: "", 5: ""}


def test_lines_that_many_texts_have_stay(spark):
    code = "def g(y):\n  if y > 2:\n    return 1\n  return 0"
    docs = documents(spark, [(1, "def f(x):\n  return 0"), (2, "x = 3\n    return 1\nend"), (3, "  if y > 2:\nstop"), (4, code)])
    assert {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}[4] == code


def test_odd_tables(spark):
    same = "a\nb\nc\nd"
    docs = documents(spark, [(None, same), (1, same), (1, same), (2, same)])
    assert sorted(((r.doc_id, r.text) for r in without_repeated_lines(docs).collect()), key=str) == [(1, same), (1, same), (2, ""), (None, same)]
    assert without_repeated_lines(docs.limit(0)).count() == 0
