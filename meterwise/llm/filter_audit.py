"""Filter interaction audit: what each quality filter removes, wherever it stands in the order.

Every filter has a table of the ids that fail it. What survives a sequence of
filters depends on which ones ran, not on their order, so the survivors are
worked out once for each set: left-anti joins with the filters' tables leave a
row for every set of filters that a document survives. Left-semi joins of these
with the table of the next filter give what that one removes. All orders are
then read off these counts.

Most documents fail nothing and survive everything. They are counted once and
do not take part in the joins.
"""

from __future__ import annotations

import json
from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.text import WORD_PATTERN, saved

MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT, SYMBOLS = 100, 80, 10, "[#$%&*|]"


def failing(docs: DataFrame) -> DataFrame:
    """``doc_id`` and, for each filter, whether the document fails it.

    A: under 100 words. B: under 80% of the words are distinct. C: capitals A to Z are
    over 10% of the characters. D: one of ``# $ % & * |`` occurs. E: a document with a
    smaller doc_id has the same text. A null text is an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))
    counted = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    capitals = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    measured = docs.select(
        "doc_id", F.sha2(text, 256).alias("digest"), counted.alias("words"), capitals.alias("capitals"), F.char_length(text).alias("size"), text.rlike(SYMBOLS).alias("D")
    )
    judged = saved(
        measured.select(
            "doc_id",
            "digest",
            (F.col("words.all") < MIN_WORDS).alias("A"),
            (F.col("words.distinct") * 100 < F.col("words.all") * MIN_DISTINCT_PERCENT).alias("B"),
            (F.col("capitals").cast("long") * 100 > F.col("size").cast("long") * MAX_CAPITAL_PERCENT).alias("C"),
            "D",
        ),
        "filter_verdicts",
    )
    # The first document of each text is looked for by doc_id, so copies of one text do not meet in one task.
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.lit(False).alias("E"))
    return judged.drop("digest").join(firsts, "doc_id", "left").fillna(True, ["E"])


def audit_filters(docs: DataFrame, verdicts: DataFrame, labels: DataFrame) -> DataFrame:
    """Every order of the filters in ``verdicts``, step by step, for every part of the documents.

    ``docs`` has ``doc_id`` and ``part``, ``verdicts`` a ``doc_id`` and a boolean column for each
    filter, named by a letter. ``labels`` (``doc_id``, ``quality``, ``toxic``) may cover some of them.
    One row for each part, ``filter_order`` and ``step``: documents ``kept`` after the step and
    ``removed`` in it; ``redundant``: those that fail its filter but went before;
    ``unique_fails``: those that fail no other; ``good_lost`` and ``toxic_lost``: removed
    ones with that label; ``shapley``: removed by this filter, summed over all orders.

    A null part is the empty string. Rows without doc_id are left out. Rows that share a doc_id count
    one each and fail a filter together. Of several labels for a document the highest counts. No documents give no rows.
    """
    filters = [c for c in verdicts.columns if c != "doc_id"]
    counts = (F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = docs.where("doc_id is not null").select("doc_id", F.coalesce("part", F.lit("")).alias("part")).join(marks, "doc_id", "left")
    rows = saved(rows, "audited_documents")
    failures = saved(verdicts.select("doc_id", F.explode(F.array_compact(F.array(*(F.when(F.col(f), F.lit(f)) for f in filters)))).alias("filter")), "filter_failures")
    tables = {f: failures.where(F.col("filter") == f).select(F.col("doc_id").alias("failed")).distinct() for f in filters}

    # One row for each set of filters, as bits, that a document survives.
    alive = rows.join(failures.select("doc_id").distinct(), "doc_id", "left_semi").withColumn("ran", F.lit(0))
    for bit, f in enumerate(filters):
        alive = alive.withColumn("ran", F.explode(F.array(F.col("ran"), F.col("ran") + (1 << bit))))
        alive = alive.join(tables[f], (F.col("doc_id") == F.col("failed")) & (F.col("ran") >= 1 << bit), "left_anti")
    alive = saved(alive, "filter_survivors")
    removals = [
        alive.where(F.col("ran").bitwiseAND(1 << bit) == 0)
        .join(tables[f], F.col("doc_id") == F.col("failed"), "left_semi")
        .groupBy("part", F.lit(f).alias("filter"), F.col("ran").alias("before"))
        .agg(*counts)
        for bit, f in enumerate(filters)
    ]
    removed = saved(reduce(DataFrame.unionByName, removals), "filter_removals")
    return every_order(rows.groupBy("part").agg(F.count("*").alias("documents")), removed, filters)


def every_order(parts: DataFrame, removed: DataFrame, filters: list[str]) -> DataFrame:
    """All orders of ``filters`` from what each removes after each set of others: ``part``, ``filter``, ``before`` (bits) and counts."""
    bits = {f: 1 << k for k, f in enumerate(filters)}
    everything = (1 << len(filters)) - 1
    steps = [
        {"filter_order": "".join(order), "step": step, "filter": f, "before": sum(bits[g] for g in order[: step - 1])}
        for order in permutations(filters)
        for step, f in enumerate(order, 1)
    ]
    # In how many orders exactly these filters come before another one.
    orders = F.array(*(F.lit(factorial(s.bit_count()) * factorial(max(len(filters) - 1 - s.bit_count(), 0))) for s in range(everything + 1)))
    alone = reduce(lambda other, f: F.when(F.col("filter") == f, everything - bits[f]).otherwise(other), filters, F.lit(-1))
    per_filter = removed.groupBy("part", "filter").agg(
        F.sum(F.when(F.col("before") == 0, F.col("n"))).alias("fails"),
        F.sum(F.when(F.col("before") == alone, F.col("n"))).alias("unique_fails"),
        F.sum(F.col("n") * F.get(orders, F.col("before"))).alias("shapley"),
    )
    listed = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, filter string, before int>>")
    taken = parts.select("part", "documents", F.inline(listed)).join(removed, ["part", "filter", "before"], "left").join(per_filter, ["part", "filter"], "left")
    zero = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n", "good", "toxic", "fails", "unique_fails", "shapley")}
    so_far = F.sum(zero["n"]).over(Window.partitionBy("part", "filter_order").orderBy("step"))
    return taken.select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - so_far).alias("kept"),
        zero["n"].alias("removed"),
        (zero["fails"] - zero["n"]).alias("redundant"),
        zero["unique_fails"].alias("unique_fails"),
        zero["good"].alias("good_lost"),
        zero["toxic"].alias("toxic_lost"),
        zero["shapley"].alias("shapley"),
    )
