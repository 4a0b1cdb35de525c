"""Near copies by SimHash: fingerprints that differ in a few bits are linked, and links make groups.

A fingerprint has a bit for each of the 64 bits of its shingles' hashes: the
majority of the shingles decides. Equal fingerprints are merged first, so a
large group of copies is one row from then on.

Linked pairs are found by vantage points. A vantage point splits the
fingerprints by their distance from it; because of the triangle inequality,
two fingerprints within ``max_bits`` of each other can lie on different
sides only if the nearer one is within ``max_bits`` of the boundary, so
those few go to both sides and no pair is lost. The upper levels of this
tree are laid out from a sample of fixed size and deal all fingerprints out
to shards; inside a shard the same split goes on down to small blocks, whose
members are compared directly. A shard reports each group it finds as links
to one member, never as all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterwise.llm.text import id_and_bytes, rows_of, saved

# Fingerprints that a shard is to hold, and that a block inside it may hold.
SHARD_SIZE, BLOCK_SIZE = 8192, 1024
# Sampled fingerprints for each shard when the tree is laid out, and at most in all.
SAMPLE_PER_SHARD, SAMPLE_SIZE = 32, 1 << 20


def simhash(text: bytes, words_per_shingle: int) -> int:
    """The fingerprint of a text as a signed 64-bit number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size)), strict=False))
    hashes = map(xxh64_intdigest, shingles, repeat(42))
    total, votes = len(words) - size + 1, np.zeros(64, np.int64)
    for start in range(0, total, 1 << 15):
        part = np.fromiter(hashes, np.uint64, min(1 << 15, total - start))
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a long) of every document."""
    schema = pa.schema([("doc_id", pa.int64()), ("bits", pa.int64())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in rows_of(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": ids, "bits": [simhash(t, words_per_shingle) for t in texts]}, schema)

    return id_and_bytes(docs).mapInArrow(sign, "doc_id long, bits long")


def split(points: np.ndarray, max_bits: int) -> tuple[np.uint64, int] | None:
    """A vantage point and the radius that halves ``points`` best, or None where no split makes both sides much smaller."""
    best, found = 0.7 * len(points), None
    for vantage in points[:: max(1, len(points) // 4)][:4]:
        away = np.bitwise_count(points ^ vantage)
        radius = int(np.median(away))
        for r in (radius, radius - 1):
            larger = max(np.count_nonzero(away <= r), np.count_nonzero(away > r - max_bits))
            if larger < best:
                best, found = larger, (vantage, r)
    return found


def sides(points: np.ndarray, vantage: np.uint64, radius: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of what goes inside the radius and outside it; what is close below the boundary goes to both."""
    away = np.bitwise_count(points ^ vantage).astype(np.int16)
    return away <= radius, away > radius - max_bits


def lay_out(sample: np.ndarray, depth: int, max_bits: int) -> tuple | None:
    """The upper levels of the tree: nested (vantage, radius, inner, outer), None for a shard."""
    if depth == 0 or len(sample) < SAMPLE_PER_SHARD or (cut := split(sample, max_bits)) is None:
        return None
    inner, outer = sides(sample, *cut, max_bits)
    return *cut, lay_out(sample[inner], depth - 1, max_bits), lay_out(sample[outer], depth - 1, max_bits)


def shards_of(points: np.ndarray, tree: tuple | None, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, its points); the shard's number spells the way down the tree."""
    todo = [(1, tree, points)]
    while todo:
        number, node, here = todo.pop()
        if node is None:
            yield number, here
        elif len(here):
            inner, outer = sides(here, node[0], node[1], max_bits)
            todo += [(2 * number, node[2], here[inner]), (2 * number + 1, node[3], here[outer])]


def links_in_block(points: np.ndarray, max_bits: int) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """(a member, the others of its group) for each group of linked ``points``."""
    if len(points) <= 4 * BLOCK_SIZE:
        near = [np.count_nonzero(np.bitwise_count(points ^ part[:, None]) <= max_bits, axis=1) for part in np.array_split(points, len(points) // 256 + 1)]
        points = points[np.concatenate(near) > 1]
    while len(points):
        root, border, points = points[0], points[:1], points[1:]
        while len(border) and len(points):
            part, border = border[:64], border[64:]
            near = np.zeros(len(points), bool)
            for one in part:
                near |= np.bitwise_count(points ^ one) <= max_bits
            if near.any():
                yield root, points[near]
                border, points = np.concatenate([border, points[near]]), points[~near]


def links_in_shard(points: np.ndarray, max_bits: int) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """As ``links_in_block``, for any number of points: splits go on until blocks are small or too dense to split."""
    todo = [points]
    while todo:
        here = todo.pop()
        if len(here) > BLOCK_SIZE and (cut := split(here, max_bits)) is not None:
            inner, outer = sides(here, *cut, max_bits)
            todo += [here[inner], here[outer]]
        else:
            yield from links_in_block(here, max_bits)


def linked(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``bits`` of ``distinct`` within ``max_bits`` of each other."""
    count = distinct.count()
    depth = max(0, int(np.ceil(np.log2(max(count, 1) / SHARD_SIZE))))
    wanted = min(SAMPLE_PER_SHARD << depth, SAMPLE_SIZE)
    share = min(1.0, 1.2 * wanted / max(count, 1))
    chosen = distinct.where(F.pmod(F.xxhash64("bits"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).limit(wanted)
    sample = np.array([r.bits for r in chosen.collect()] if depth else [], np.int64).view(np.uint64)
    tree = lay_out(sample, depth, max_bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, points in shards_of(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), tree, max_bits):
                yield pa.RecordBatch.from_pydict({"shard": np.full(len(points), number), "bits": points.view(np.int64)})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        found = list(links_in_shard(np.unique(shard["bits"].to_numpy()).view(np.uint64), max_bits))
        a = np.repeat(np.array([root for root, _ in found], np.uint64), [len(others) for _, others in found])
        b = np.concatenate([others for _, others in found]) if found else a
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = distinct.select("bits").mapInArrow(deal, "shard long, bits long")
    return dealt.groupBy("shard").applyInPandas(link, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected to (``root``), for nodes with links ``a``-``b``.

    Each pass ties the neighbours of every node to the smallest of them, first
    the larger neighbours, then the smaller ones, until nothing changes; the
    passes needed grow with the logarithm of the longest chain. A node with
    very many links is only ever grouped with partial minima or joined.
    """

    def tie(stars: DataFrame) -> DataFrame:
        return stars.groupBy("node").agg(F.min("other").alias("least"))

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())

    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    edges = saved(edges, "links")
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = both.join(tie(both), "node").where("other > node")
        tied = larger.select(F.col("other").alias("node"), F.least("least", "node").alias("other"))
        smaller = tied.join(tie(tied), "node").select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
        edges = saved(smaller.where("node <> other").distinct(), "links")
        before, now = now, state(edges)
    return edges.select("node", F.col("other").alias("root"))


def near_copy_groups(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The group of every document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest doc_id that can be reached over links, the
    document's own included. Null and empty texts have the fingerprint zero and
    are linked like any other. Repeated rows stay repeated; a null doc_id is in
    a group but never names it. Other columns are ignored. An empty table gives
    an empty result.
    """
    signed = saved(fingerprints(docs, words_per_shingle), "fingerprints")
    distinct = signed.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = components(linked(distinct, max_bits)).withColumnRenamed("node", "bits")
    rooted = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return signed.join(named.select("bits", "component_id"), "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_copies(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The document with the smallest doc_id of each group, with all its columns.

    Rows that repeat a kept doc_id stay with it. Rows without a doc_id cannot be
    told apart and stay.
    """
    groups = near_copy_groups(docs, words_per_shingle, max_bits)
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_copy_id"))
    return docs.join(gone, F.col("doc_id") == F.col("_copy_id"), "left_anti")
