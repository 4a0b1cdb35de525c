"""Ranked lexical search for many questions at once.

A document's score for an item is a sum over the item's terms, and items have
many terms in common. So sets of terms that several items share are looked
for first: again and again the two parts that most items hold together become
one part. This gives a graph in which every part is the sum of two others. A
document's terms are weighed once, each part is added up once however many
items use it, and an item's score is the sum of the few parts it is left with.

Items are taken in blocks of bounded size. For each block the words of every
document are counted once, and what is kept are the counts of the block's terms.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.decontamination import normal_words
from meterwise.llm.text import id_and_bytes, rows_of, saved

# About how many bytes of item text make a block.
BLOCK_BYTES = 1 << 20
# Values of parts that a task holds at a time, and results from which it sorts out the best.
VALUES_AT_A_TIME, PENDING = 1 << 22, 1 << 20
# The score's constants, in thousandths: a term counts up to 1000 * 1000 * 1000 / 1000 times its weight, lengths count for 90%.
SCALE, LENGTH_SHARE = 10**9, 90


def shared_parts(items: list[set[int]], terms: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """The sums that items share.

    Parts below ``terms`` are the terms themselves; part ``terms + i`` is the sum of the two
    parts of the i-th pair. Also returns the parts that each item is left with.
    """
    held = [set(item) for item in items]
    users: dict[int, set[int]] = defaultdict(set)
    for at, item in enumerate(held):
        for part in item:
            users[part].add(at)
    together = Counter(chain.from_iterable(combinations(sorted(item), 2) for item in held))
    queue = [(-n, pair) for pair, n in together.items() if n > 1]
    heapq.heapify(queue)
    pairs = []
    while queue:
        n, (one, other) = heapq.heappop(queue)
        both = users[one] & users[other]
        if len(both) < 2:
            continue
        if len(both) < -n:  # some items have since put one of the two into another part
            heapq.heappush(queue, (-len(both), (one, other)))
            continue
        new = terms + len(pairs)
        pairs.append((one, other))
        beside = Counter()
        for at in both:
            held[at] -= {one, other}
            beside.update(held[at])
            held[at].add(new)
        users[one] -= both
        users[other] -= both
        users[new] = both
        for part, n in beside.items():
            if n > 1:
                heapq.heappush(queue, (-n, (part, new)))
    return pairs, [sorted(item) for item in held]


class SharedScores:
    """Scores of documents for all items of a block, by way of the parts that these share."""

    def __init__(self, items: list[set[int]], weights: np.ndarray):
        pairs, left = shared_parts(items, len(weights))
        self.weights, self.parts = weights, len(weights) + len(pairs)
        depth = [0] * self.parts
        steps: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for new, (one, other) in enumerate(pairs, len(weights)):
            depth[new] = 1 + max(depth[one], depth[other])
            steps[depth[new]].append((new, one, other))
        self.steps = [np.array(steps[d]).T for d in sorted(steps)]
        self.found = np.array([at for at, parts in enumerate(left) if parts], np.int64)
        self.left = np.array([*chain.from_iterable(left)], np.int64)
        self.starts = np.cumsum([0, *(len(parts) for parts in left if parts)])[:-1]

    def of(self, doc: np.ndarray, term: np.ndarray, tf: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Scores by item (those in ``found``) and document; ``doc``, ``term`` and ``tf`` list the terms of ``len(norms)`` documents."""
        values = np.zeros((self.parts, len(norms)), np.int64)
        values[term, doc] = self.weights[term] * (SCALE * tf // (1000 * tf + 8 * norms[doc]))
        for new, one, other in self.steps:
            values[new] = values[one] + values[other]
        return np.add.reduceat(values[self.left], self.starts, axis=0)


def best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """The ``top`` results of each item; equal scores by doc_id."""
    order = np.lexsort((doc, -score, item))
    item, doc, score = item[order], doc[order], score[order]
    starts = np.flatnonzero(np.diff(item, prepend=-1))
    keep = np.arange(len(item)) - np.repeat(starts, np.diff(np.append(starts, len(item)))) < top
    return item[keep], doc[keep], score[keep]


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number of terms ``n``, and how often (``tf``) each ``term`` of the vocabulary occurs, as arrays."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for ids, texts in rows_of(batches):
            sizes, terms, tfs = [], [], []
            for text in texts:
                words = normal_words(text)
                found = np.fromiter(map(known.get, words, repeat(-1)), np.int32, len(words))
                term, tf = np.unique(found[found >= 0], return_counts=True)
                sizes.append(len(words))
                terms.append(term)
                tfs.append(tf)
            lists = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(terms, lists), pa.array(tfs, lists)], ["doc_id", "n", "term", "tf"])

    return id_and_bytes(docs).where("doc_id is not null").mapInArrow(count, "doc_id long, n long, term array<int>, tf array<int>")


def weight(n_docs: int, df: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


def search_block(docs: DataFrame, texts: list[bytes], top: int) -> DataFrame:
    """The best documents for each of ``texts``: ``item`` (its place in the list), ``rank``, ``doc_id``, ``score``."""
    vocabulary: dict[bytes, int] = {}
    items = [{vocabulary.setdefault(w, len(vocabulary)) for w in normal_words(text)} for text in texts]
    counts = saved(term_counts(docs, vocabulary), "term_counts")
    whole = counts.where("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for r in counts.select(F.explode("term").alias("term")).groupBy("term").agg(F.count("*").alias("df")).collect():
        weights[r.term] = weight(whole.docs, r.df)
    shared = docs.sparkSession.sparkContext.broadcast(SharedScores(items, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = shared.value
        results = (np.zeros(0, np.int64),) * 3
        least = np.ones(len(items), np.int64)  # a result below this is not among the best
        size = max(1, VALUES_AT_A_TIME // max(scores.parts, len(scores.left), 1))
        for batch in batches if len(scores.found) else ():
            for part in (batch.slice(at, size) for at in range(0, batch.num_rows, size)):
                ids, n = (part.column(i).to_numpy() for i in (0, 1))
                term, tf = part.column(2), part.column(3)
                doc = np.repeat(np.arange(len(ids)), np.diff(term.offsets.to_numpy()))
                norms = 100 - LENGTH_SHARE + LENGTH_SHARE * n * whole.docs // max(whole.terms or 0, 1)
                found = scores.of(doc, term.flatten().to_numpy(), tf.flatten().to_numpy().astype(np.int64), norms)
                item, at = np.nonzero(found >= least[scores.found][:, None])
                new = (scores.found[item], ids[at], found[item, at])
                results = tuple(map(np.concatenate, zip(results, new, strict=True)))
                if len(results[0]) > PENDING or least.max() == 1:
                    results = best(*results, top)
                    full = np.flatnonzero(np.bincount(results[0], minlength=len(items)) == top)
                    lowest = np.full(len(items), np.iinfo(np.int64).max)
                    np.minimum.at(lowest, results[0], results[2])
                    least[full] = lowest[full]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in best(*results, top)], ["item", "doc_id", "score"])

    found = counts.where("size(term) > 0").mapInArrow(search, "item long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= top).select("item", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of ``docs`` for each item (``item_id``, ``text``): ``item_id``, ``rank``, ``doc_id``, ``score``.

    Scores are those of a BM25 ranking in whole numbers: rare terms weigh more, repeated ones
    add less and less, long documents need more. Terms are runs of ASCII letters and digits
    and of all other non-ASCII characters; only A to Z are lower-cased. Equal scores are ordered by doc_id, and
    documents without any of the terms are not listed.

    Null and empty texts have no terms, so such items have no results. Documents without doc_id are left out; rows that
    repeat a document or an item count as documents or items of their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    asked = items.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null")
    blocks = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_BYTES
    results = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item long, item_id {asked.schema['item_id'].dataType.simpleString()}")
        found = search_block(docs, [bytes(r.text) for r in rows], top)
        results.append(saved(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), "search_results"))
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out
