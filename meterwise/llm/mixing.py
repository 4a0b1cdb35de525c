"""Mixing sources to target weights, exactly to the word where the documents allow it.

Documents are counted by their exact length, so a source is a small table of
lengths however many documents it has. Its target is filled with whole
copies of everything first, then with the same share of every length, and the
few words still missing are a bounded knapsack: dynamic programming finds the
number of documents of each length that fits them best. Which documents of a
length are taken is decided by a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.text import WORD_PATTERN, saved

# Weights of the sources in order, over and over.
WEIGHTS = (3, 1, 2)
# Documents of one length are ranked in so many parts, each by a task of its own.
PARTS = 256


def source_targets(sizes: dict[str | None, int], share: float, max_copies: float, weights: tuple[int, ...] = WEIGHTS) -> dict[str | None, float]:
    """The words each source is to give.

    Together they are ``share`` of all words, split by weight; no source gives
    more than ``max_copies`` times its own, and what it cannot give is split among
    the others by weight again. Sources stand in the order of their code points,
    the null one last.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_sources = share * sum(sizes.values()), names
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if unit * weight[s] > max_copies * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in open_sources}
        targets |= {s: float(max_copies * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def fill(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near ``budget`` as can be."""
    order = np.argsort(-lengths)
    total = int((lengths * counts).sum())
    taken = np.minimum(counts, (counts * (budget / total)).astype(np.int64)) if total else np.zeros_like(counts)
    left = budget - int((lengths * taken).sum())
    for i in order:  # the longest first, until less than one of them is missing
        more = min(int(counts[i] - taken[i]), left // int(lengths[i]))
        taken[i] += more
        left -= more * int(lengths[i])
    if left <= 0 or (taken == counts).all():
        return taken
    # If nothing fits the rest, one of the longest taken may be given back and its words filled anew.
    back = next(i for i in order if taken[i] > 0) if taken.any() else None
    room = left + (0 if back is None else int(lengths[back]))
    items = []
    for i in order[::-1]:
        size, free, pack = int(lengths[i]), int(counts[i] - taken[i]), 1
        while free > 0 and pack * size <= room:
            n = min(pack, free)
            items.append((i, n, n * size))
            free, pack = free - n, 2 * pack
    best = taken
    for give in (None, back):
        extra = 0 if give is None else int(lengths[give])
        goal = left + extra
        reached = np.zeros(goal + int(lengths.min()) + 1, bool)
        by = np.full(len(reached), -1, np.int64)
        reached[0] = True
        for k, (_, _, size) in enumerate(items):
            if size < len(reached):
                new = np.flatnonzero(reached[:-size] & ~reached[size:]) + size
                reached[new], by[new] = True, k
            if reached[goal]:
                break
        sums = np.flatnonzero(reached)
        at = int(sums[np.argmin(np.abs(sums - goal))])
        tried = taken.copy()
        if give is not None:
            tried[give] -= 1
        while at > 0:
            i, n, size = items[by[at]]
            tried[i] += n
            at -= size
        if abs(int((lengths * tried).sum()) - budget) < abs(int((lengths * best).sum()) - budget):
            best = tried
        if int((lengths * best).sum()) == budget:
            break
    return best


def words_in(text: str) -> Column:
    """The words of a text, 0 if null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix(docs: DataFrame, share: float = 1.5, max_copies: int = 2, seed: int = 42, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """How much of every document the mix takes.

    ``doc_id``, ``source``, ``size`` (words of the text, 0 if null),
    ``source_size``, ``target`` (words its source is to give), ``copies`` and
    ``taken`` (words taken, copies counted). No document is taken more than
    ``max_copies`` times. Null is a source like any other, the last in order.
    Which documents of a length are taken is decided by a seeded hash of doc_id, so
    reruns agree; rows that repeat a doc_id count as documents of their own.
    """
    sizes = saved(
        docs.select(
            F.col("doc_id"),
            F.col("source").cast("string").alias("source"),
            words_in("text").alias("size"),
            F.xxhash64("doc_id", F.lit(seed)).alias("draw"),
        ).withColumn("part", F.pmod(F.shiftrightunsigned("draw", 40), F.lit(PARTS)).cast("int")),
        "document_sizes",
    )
    parts = saved(sizes.groupBy("source", "size", "part").agg(F.count("*").alias("n")), "length_counts")
    totals = {r.source: int(r.words) for r in parts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    targets = source_targets(totals, share, max_copies, weights)

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        source = None if pd.isna(rows["source"].iloc[0]) else rows["source"].iloc[0]
        lengths, counts = rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
        whole = min(int(targets[source] // totals[source]), max_copies) if totals[source] else 0
        chosen = np.zeros_like(counts)
        real = lengths > 0
        if whole < max_copies and real.any():
            chosen[real] = fill(lengths[real], counts[real], round(targets[source]) - whole * totals[source])
        return pd.DataFrame({"source": rows["source"], "size": lengths, "source_size": totals[source], "target": targets[source], "whole": whole, "chosen": chosen})

    by_length = parts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    planned = by_length.groupBy("source").applyInPandas(plan, "source string, size long, source_size long, target double, whole int, chosen long")
    earlier = F.sum("n").over(Window.partitionBy("source", "size").orderBy("part")) - F.col("n")
    places = parts.withColumn("earlier", earlier).alias("p").join(
        planned.alias("q"), F.col("p.source").eqNullSafe(F.col("q.source")) & (F.col("p.size") == F.col("q.size"))
    ).select("p.source", "p.size", "p.part", "earlier", "source_size", "target", "whole", "chosen")
    in_part = Window.partitionBy("source", "size", "part").orderBy("draw", "doc_id")
    ranked = sizes.withColumn("rank", F.row_number().over(in_part)).alias("d").join(
        places.alias("p"),
        F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.size") == F.col("p.size")) & (F.col("d.part") == F.col("p.part")),
    )
    copies = F.col("whole") + (F.col("earlier") + F.col("rank") <= F.col("chosen")).cast("int")
    return ranked.select("doc_id", "d.source", "d.size", "source_size", "target", copies.alias("copies"), (copies * F.col("d.size")).alias("taken"))


def mixed_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents of a mix (a result of ``mix``), each as often as it is taken, with all their columns.

    Rows find their copies by doc_id, source and size, null like any other value.
    Rows alike in all three share theirs out evenly, in the order of a hash of the
    text, so as many words come out as were planned.
    """
    alike = mixed.groupBy(F.xxhash64("doc_id", "source", "size").alias("_alike")).agg(F.sum("copies").alias("_copies"), F.count("*").alias("_rows")).where("_copies > 0")
    keyed = docs.withColumn("_alike", F.xxhash64("doc_id", F.col("source").cast("string"), words_in("text")))
    place = F.row_number().over(Window.partitionBy("_alike").orderBy(F.xxhash64("text")))
    joined = keyed.join(alike, "_alike").withColumn("_place", place)
    copies = F.expr("int(_copies div _rows) + int(_place <= _copies % _rows)")
    return joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies))).select(*docs.columns)
