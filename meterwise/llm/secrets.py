"""Secret scans: credentials by their form, and random-looking strings by a character model.

Three forms count wherever they stand: a value assigned to a name such as
``password``, an access key id, and a long run of hex digits. Other long
strings are judged by two Markov models of characters, one of random strings
and one of ordinary identifiers, learnt from labelled samples: a string is
reported if its transitions are likelier in a random one.

Spans are places in code points, the end exclusive. They are found without
any code outside Spark: the texts between matches and the matches themselves
add up to the places.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.text import saved

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# The forms in the order in which equal places are listed. A value's length is checked on the match, as a short value still takes up its text.
FORMS = {"assign": ASSIGNED, "access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}"}
SHORTEST_VALUE = 12
# What the character model judges, and the mean log-likelihood ratio of a transition from which a string is a secret.
RANDOM, CANDIDATE, MIN_RATIO = "random", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}", 1.0
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
WIDTH = len(ALPHABET) + 1
# Sightings of a character from which its own successors count for more than the general frequencies.
RARE = 10
# Documents whose words serve as samples of ordinary strings, at about this many.
SAMPLE_DOCUMENTS = 500


def transitions(string: Column) -> Column:
    """The place of each pair of neighbouring characters in a table of all pairs; other characters share one place."""
    codes = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    return F.transform(F.array(codes), lambda k: F.zip_with(F.slice(k, 1, F.greatest(F.size(k) - 1, F.lit(0))), F.slice(k, 2, F.size(k)), lambda a, b: a * WIDTH + b))[0]


def learn_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs from samples (``string``, ``is_random``).

    Without samples of both kinds all ratios
    are 0, so nothing is reported. What comes back has a fixed size.
    """
    neighbours = F.regexp_extract_all("string", F.lit("(?s)(?=(..))"), F.lit(1))
    pairs = samples.where("string is not null").select("is_random", F.explode(neighbours).alias("two"))
    place = F.instr(F.lit(ALPHABET), F.substring("two", 1, 1)) * WIDTH + F.instr(F.lit(ALPHABET), F.substring("two", 2, 1))
    counts = pairs.groupBy(place.alias("pair")).agg(F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary")).collect()
    seen = {r.pair: (r.random, r.ordinary) for r in counts}
    if not all(sum(c[k] for c in seen.values()) for k in (0, 1)):
        return [0.0] * WIDTH**2
    places = range(WIDTH)
    after = [[sum(seen.get(a * WIDTH + b, (0, 0))[k] for b in places) for a in places] for k in (0, 1)]
    alone = [[sum(seen.get(a * WIDTH + b, (0, 0))[k] for a in places) + 1 for b in places] for k in (0, 1)]

    def likely(a: int, b: int, k: int) -> float:
        """How likely b is after a; where a is rare, how likely b is anywhere."""
        return (seen.get(a * WIDTH + b, (0, 0))[k] + RARE * alone[k][b] / sum(alone[k])) / (after[k][a] + RARE)

    return [math.log(likely(a, b, 0) / likely(a, b, 1)) for a in places for b in places]


def matches(kind: str, pattern: str) -> Column:
    """All leftmost matches in ``text`` in order, each with the number of characters before it since the last one."""
    parts = F.zip_with(
        F.split("text", pattern, -1),
        F.regexp_extract_all("text", F.lit(pattern), F.lit(0)),
        lambda between, match: F.struct(F.lit(kind).alias("kind"), F.char_length(between).alias("gap"), match.alias("match")),
    )
    none = F.slice(F.array(F.struct(F.lit("").alias("kind"), F.lit(0).alias("gap"), F.lit("").alias("match"))), 1, 0)
    return F.when(F.col("text").rlike(pattern), F.filter(parts, lambda p: p["match"].isNotNull())).otherwise(none)


def placed(docs: DataFrame, forms: dict[str, str]) -> DataFrame:
    """Matches of ``forms`` in all texts: ``doc_id``, ``kind``, ``match``, ``start``, ``end``."""
    found = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    found = found.select("doc_id", F.posexplode(F.concat(*(matches(k, p) for k, p in forms.items()))).alias("nth", "m")).select("doc_id", "nth", "m.*")
    found = found.dropDuplicates(["doc_id", "nth", "kind", "gap", "match"])
    size = F.char_length("match")
    end = F.sum(F.col("gap") + size).over(Window.partitionBy("doc_id", "kind").orderBy("nth"))
    return found.select("doc_id", "kind", "match", (end - size).alias("start"), end.alias("end"))


def ordinary_strings(text: Column) -> Column:
    """Names as programs and files have them, made of every three words in a row: paths, names with hyphens or underscores, and class names, with and without numbers."""
    words = F.regexp_extract_all(text, F.lit(r"[A-Za-z]{2,12}"), F.lit(0))

    def name(three: Column) -> Column:
        kind, number = (F.pmod(F.xxhash64(three, F.lit(seed)), F.lit(sides)) for seed, sides in ((1, 8), (2, 100)))
        joined = F.when(kind < 2, F.array_join(three, "/")).when(kind < 4, F.array_join(three, "_")).when(kind < 6, F.array_join(three, "-"))
        joined = F.coalesce(joined, F.replace(F.initcap(F.array_join(three, " ")), F.lit(" "), F.lit("")))
        return F.when(kind % 2 == 0, joined).otherwise(F.concat(joined, number.cast("string")))

    return F.transform(F.array(words), lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - 2, F.lit(1)), F.lit(3)), lambda i: name(F.slice(w, i, 3))))[0]


def labelled_strings(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Samples for ``learn_ratios``: names made of the words of documents as ordinary strings, and their digests as random ones.

    The words come from about ``sample`` documents, chosen by a hash of the text.
    """
    share = min(1.0, sample / max(docs.count(), 1))
    some = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    names = saved(some.select(F.explode(ordinary_strings(F.col("text"))).alias("string")).where("string <> ''").distinct(), "ordinary_strings")
    kinds = F.array(
        F.struct("string", F.lit(False).alias("is_random")),
        F.struct(F.rtrim(F.translate(F.base64(F.unhex(F.sha2("string", 256))), "=", "")).alias("string"), F.lit(True).alias("is_random")),
        F.struct(F.sha2("string", 256).alias("string"), F.lit(True).alias("is_random")),
    )
    return names.select(F.inline(kinds))


def secret_spans(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Every secret of every text: ``doc_id``, ``kind``, ``start``, ``end`` and the string (``match``)."""
    table = F.from_json(F.lit(str(ratios)), "array<double>")
    found = placed(docs, FORMS | {RANDOM: CANDIDATE})
    pairs = transitions(F.col("match"))
    mean = F.aggregate(pairs, F.lit(0.0), lambda total, pair: total + F.get(table, pair)) / F.greatest(F.char_length("match") - 1, F.lit(1))
    value = F.regexp_extract("match", ASSIGNED, 2)
    real = F.when(F.col("kind") == "assign", F.char_length(value) >= SHORTEST_VALUE).when(F.col("kind") == RANDOM, mean >= MIN_RATIO).otherwise(True)
    return found.where(real)


def scan_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """The secrets of every document in one row.

    ``doc_id``, the number of spans of each form (``n_assign``, ``n_access``,
    ``n_hex``), ``base_sha256`` of these spans written as ``kind:start:end`` in order
    and joined by commas, and ``spans``: all spans so written, those of the
    character model (``random``) included. Null and empty texts and rows without
    doc_id have none. Rows that repeat a document are treated alike.
    """
    order = F.array_position(F.array(*(F.lit(k) for k in [*FORMS, RANDOM])), F.col("kind"))
    span = F.struct("start", order.alias("order"), F.concat_ws(":", "kind", "start", "end").alias("shown"))
    base = F.col("kind") != RANDOM
    per_doc = secret_spans(docs, ratios).groupBy(F.col("doc_id").alias("found_in")).agg(
        *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in FORMS),
        F.sort_array(F.collect_list(F.when(base, span))).alias("base"),
        F.sort_array(F.collect_list(span)).alias("all"),
    )
    joined = docs.select("doc_id").join(per_doc, F.col("doc_id") == F.col("found_in"), "left")
    shown = {c: F.coalesce(F.array_join(F.col(c)["shown"], ","), F.lit("")) for c in ("base", "all")}
    return joined.select(
        "doc_id",
        *(F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in FORMS),
        F.sha2(shown["base"], 256).alias("base_sha256"),
        shown["all"].alias("spans"),
    )
