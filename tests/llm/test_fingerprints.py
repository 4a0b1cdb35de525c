"""Fingerprints: edits by hand, anchors against their definition, and what likeness promises."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from meterwise.llm.fingerprints import anchors, fingerprint_documents, likeness, shared_passages, smallest_anchors, with_next_text, word_hashes
from tests.llm.documents import SCHEMA, frame, rows


def test_edits_and_likeness(spark):
    data = rows()
    got = {r.doc_id: r for r in fingerprint_documents(frame(spark, data)).collect()}
    texts = {i: t or "" for i, t, _, _ in data}
    ids = sorted(texts, reverse=True)
    assert sorted(got) == sorted(texts)
    by_text = {}
    for here, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text, third = texts[here], len(texts[here]) // 3
        edited = text[: len(text) - third] + texts[after][:third]
        r = got[here]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert by_text.setdefault(text, r.fingerprint) == r.fingerprint
        if edited == text:
            assert r.near_edited == 1
    long = [r for r in got.values() if r.n_chars > 300]
    assert sum(r.near_edited > 0.3 for r in long) > 0.9 * len(long)
    assert sum(r.near_edited > r.near_next for r in long) > 0.9 * len(long)


@pytest.mark.parametrize("length,inner", [(3, 1), (4, 2), (5, 1), (2, 2)])
def test_anchors_have_their_smallest_piece_at_an_edge(spark, length, inner):
    values = [(5 * k * k + 3 * k) % 101 for k in range(60)]
    df = spark.createDataFrame([(values,)], "h array<long>")
    found = df.select(anchors(F.col("h"), length, inner)).first()[0]
    hashes = F.array(*(F.xxhash64(*(F.lit(v).cast("long") for v in values[i : i + inner])) for i in range(len(values) - inner + 1)))
    pieces = values if inner == 1 else df.select(hashes).first()[0]
    windows = {i: pieces[i : i + length - inner + 1] for i in range(len(values) - length + 1)}
    assert len(found) == len(windows)
    assert [i for i, h in enumerate(found) if h is not None] == [i for i, w in windows.items() if min(w) in (w[0], w[-1])]


@pytest.mark.parametrize("parts", [1, 3, 50])
def test_every_document_meets_the_next_one(spark, parts):
    ids = [-7, 0, 3, 4, 9, 12, 80, 81, 82, 1000]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.next_text for r in with_next_text(docs, ["text"], parts).collect()}
    assert got == {i: str(j) for i, j in zip(ids, ids[-1:] + ids[:-1], strict=True)}


def test_a_passage_in_two_long_texts_is_found_in_its_places(spark):
    rng = random.Random(4)

    def words(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    passage, phrase = words(100), words(6)
    one, other = words(10_000), words(10_000)
    one[7000:7100], other[250:350] = passage, passage
    for text in (one, other):  # a phrase that both texts repeat, ever in another distance
        for at in range(400, 6000, 97 if text is one else 89):
            text[at : at + 6] = phrase
    docs = spark.createDataFrame([(1, " ".join(one)), (2, " ".join(other)), (3, None)], "doc_id long, text string")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 9)], "left_id long, right_id long")
    (found,) = shared_passages(docs, pairs).collect()
    assert (found.left_id, found.right_id, found.right_word - found.left_word) == (1, 2, 250 - 7000)
    assert 7000 <= found.left_word <= 7005 and 92 <= found.words <= 100


def test_likeness_estimates_the_share_of_common_anchors(spark):
    rng = random.Random(9)
    texts = []
    for i in range(40):
        own = [f"w{rng.randrange(10**6)}" for _ in range(900)]
        cut = rng.randrange(900)
        texts.append((i, " ".join(own), " ".join(own[:cut] + [f"x{rng.randrange(10**6)}" for _ in range(900 - cut)])))
    hashed = spark.createDataFrame(texts, "i int, a string, b string").select(word_hashes(F.col("a")).alias("a"), word_hashes(F.col("b")).alias("b"))
    rows = hashed.select(likeness(smallest_anchors(F.col("a")), smallest_anchors(F.col("b"))), anchors(F.col("a")), anchors(F.col("b"))).collect()
    errors = [estimate - len(set(a) & set(b) - {None}) / len(set(a) | set(b) - {None}) for estimate, a, b in rows]
    assert max(map(abs, errors)) < 0.25 and abs(sum(errors)) / len(errors) < 0.04


def test_odd_tables(spark):
    docs = spark.createDataFrame([(i, t, *[None] * 9) for i, t in [(None, "a"), (1, None), (2, "b b"), (2, "b b")]], SCHEMA)
    assert sorted(r.doc_id for r in fingerprint_documents(docs).collect()) == [1, 2, 2]
    assert fingerprint_documents(docs.limit(0)).count() == 0
