"""Near copies against all pairs of fingerprints."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from meterwise.llm import near_copies
from meterwise.llm.near_copies import components, linked, near_copy_groups, without_near_copies
from tests.llm.documents import SCHEMA, frame, rows


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(points, bits):
    """The smallest reachable member of each (id, fingerprint)."""
    group = {i: i for i, _ in points}
    changed = True
    while changed:
        changed = False
        for i, a in points:
            for j, b in points:
                if (a ^ b).bit_count() <= bits and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_groups_match_all_pairs(spark):
    data = rows()
    prints = [(i, plain_simhash(t)) for i, t, _, _ in data]
    got = near_copy_groups(frame(spark, data)).collect()
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints}
    assert {r.doc_id: r.component_id for r in got} == plain_groups(prints, 2)
    assert len(got) == len(data)


def test_links_are_whole_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SHARD_SIZE", 64)
    monkeypatch.setattr(near_copies, "BLOCK_SIZE", 16)
    rng = random.Random(3)
    points = [rng.getrandbits(64) for _ in range(700)]
    points += [p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for p in points[:200]]
    points += [points[0] ^ a ^ b for a in (1 << k for k in range(12)) for b in (1 << k for k in range(12, 30))]
    points = sorted(set(points))
    signed = np.array(points, np.uint64).view(np.int64).tolist()
    found = {r.node: r.root for r in components(linked(spark.createDataFrame([(p,) for p in signed], "bits long"), 2)).collect()}
    groups = plain_groups(list(zip(signed, points, strict=True)), 2)
    assert {p: found.get(p, p) for p in signed} == groups


def test_long_chain_is_one_component(spark):
    chain = spark.range(200).selectExpr("id as a", "id + 1 as b")
    assert {(r.node, r.root) for r in components(chain).collect()} == {(i, 0) for i in range(1, 201)}


def test_one_document_of_each_group_stays(spark):
    data = rows()
    docs = frame(spark, data)
    kept = without_near_copies(docs)
    assert kept.schema == docs.schema
    groups = plain_groups([(i, plain_simhash(t)) for i, t, _, _ in data], 2)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


@pytest.mark.parametrize("data", [[], [(None, None)], [(None, "a b c d"), (3, "a b c d"), (3, "a b c d")]])
def test_odd_tables(spark, data):
    docs = spark.createDataFrame([(i, t, *[None] * 9) for i, t in data], SCHEMA)
    got = near_copy_groups(docs).collect()
    assert len(got) == len(data)
    assert {r.component_id for r in got} <= {3, None}
    assert without_near_copies(docs).count() == len(data)
