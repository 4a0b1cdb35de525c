"""Document fingerprints from closed syncmers.

A text is cut into words, and every ``LENGTH`` words in a row are a k-mer.
A k-mer is an anchor if the smallest of its inner pieces (``INNER`` words in a
row, by hash) lies at one of its two edges. Whether it is depends on nothing
around it, so the same passage gives the same anchors wherever it stands, and
an edit changes only the anchors that touch it. The fingerprint is the
``KEPT`` smallest anchor hashes, from which the likeness of two texts can be
estimated. All anchors with their places tell which passages two texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Words of a k-mer and of its inner pieces, and anchors that a fingerprint keeps.
LENGTH, INNER, KEPT = 3, 1, 64
# Words between matching anchors of one passage at most, and anchors that make one.
MAX_GAP, MIN_ANCHORS = 20, 5
# A longer run without white space is cut into words of so many characters.
LONGEST_WORD = 16


def anchors(hashes: Column, length: int = LENGTH, inner: int = INNER) -> Column:
    """For each k-mer of an array of word hashes, in order, its hash if it is an anchor and null if not."""

    def of(words: Column) -> Column:
        def anchor(i: Column) -> Column:
            kmer = [F.get(words, i + j) for j in range(length)]
            pieces = kmer if inner == 1 else [F.xxhash64(*kmer[j : j + inner]) for j in range(length - inner + 1)]
            closed = F.least(pieces[0], pieces[-1]) <= F.least(*pieces[:-1]) if len(pieces) > 2 else F.lit(True)
            return F.when(closed, F.xxhash64(*kmer))

        return F.transform(F.sequence(F.lit(0), F.size(words) - length), anchor)

    # As a variable of a function the array is read once, not once for each word.
    return F.when(F.size(hashes) >= length, F.transform(F.array(hashes), of)[0]).otherwise(F.array().cast("array<bigint>"))


def word_hashes(text: Column) -> Column:
    """A hash for each word of a text; null is an empty text."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"[^\x20\x09-\x0D]{{1,{LONGEST_WORD}}}"), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


def smallest_anchors(hashes: Column) -> Column:
    """The fingerprint of a text, by its word hashes, as a sorted array.

    A text without an anchor has the hash of all its words, one without words an
    empty fingerprint.
    """
    first = F.slice(F.sort_array(F.array_distinct(anchors(hashes))), 1, KEPT + 1)  # a null may lead
    kept = F.slice(F.array_compact(first), 1, KEPT)
    whole = F.array(F.xxhash64(hashes))
    return F.transform(F.array(kept), lambda k: F.when((F.size(k) == 0) & (F.size(hashes) > 0), whole).otherwise(k))[0]


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common anchors among all anchors of two fingerprints; 1 for two empty texts."""
    both = F.slice(F.sort_array(F.array_union(a, b)), 1, KEPT)
    common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(common / F.size(both))


def placed_anchors(docs: DataFrame) -> DataFrame:
    """Every anchor of every text: ``doc_id``, the ``word`` where it begins, its hash ``anchor``, and ``nth`` of its kind in the text."""
    found = docs.select("doc_id", F.posexplode(anchors(word_hashes(F.col("text")))).alias("word", "anchor")).where("anchor is not null")
    return found.withColumn("nth", F.row_number().over(Window.partitionBy("doc_id", "anchor").orderBy("word")))


def shared_passages(docs: DataFrame, pairs: DataFrame, max_gap: int = MAX_GAP, min_anchors: int = MIN_ANCHORS) -> DataFrame:
    """Passages that the two texts of each pair (``left_id``, ``right_id``) have in common, found by their anchors.

    Anchors match in place: those of a passage lie equally far apart in both texts. Matches
    that are shifted alike and follow within ``max_gap`` words are one passage, if there are
    ``min_anchors`` of them. Returns the pair, where the passage begins in each text (``left_word``, ``right_word``,
    from 0) and its number of ``words``.

    An anchor that occurs again matches the one that comes as many times before in the other text, so a
    phrase repeated in both is not matched with itself over and over. Null texts and unknown ids have
    no passages; a doc_id is taken to stand for one text.
    """
    asked = pairs.select("left_id", "right_id").distinct()
    wanted = asked.select(F.explode(F.array("left_id", "right_id")).alias("doc_id")).distinct()
    placed = placed_anchors(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"))
    left, right = (placed.select(F.col("doc_id").alias(f"{side}_id"), F.col("word").alias(f"{side}_word"), "anchor", "nth") for side in ("left", "right"))
    matched = asked.join(left, "left_id").join(right, ["right_id", "anchor", "nth"]).withColumn("shift", F.col("right_word") - F.col("left_word"))
    alike = ["left_id", "right_id", "shift"]
    in_order = Window.partitionBy(*alike).orderBy("left_word")
    begins = F.coalesce(F.col("left_word") - F.lag("left_word").over(in_order) > max_gap, F.lit(True)).cast("int")
    passages = matched.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(in_order)).groupBy(*alike, "passage").agg(
        F.min("left_word").alias("left_word"), F.min("right_word").alias("right_word"), (F.max("left_word") - F.min("left_word") + LENGTH).alias("words"), F.count("*").alias("anchors")
    )
    return passages.where(F.col("anchors") >= min_anchors).select("left_id", "right_id", "left_word", "right_word", "words")


def shown(fingerprint: Column) -> Column:
    """A fingerprint as text: 16 hex digits for each anchor."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def with_next_text(docs: DataFrame, fields: list[str], parts: int) -> DataFrame:
    """``docs`` (``doc_id`` and ``fields``) with ``next_`` fields of the document with the next smaller doc_id.

    After the smallest comes the largest. The ids are cut into ranges at
    quantiles. The last document of each range goes to the following range too,
    so each range finds all its neighbours by itself, and texts are shuffled once.
    """
    cuts = docs.agg(F.percentile_approx("doc_id", [(i + 1) / parts for i in range(parts)], 10 * parts).alias("at"), F.max("doc_id").alias("top")).first()
    bounds = sorted({*(cuts.at or []), *([] if cuts.top is None else [cuts.top])})
    if not bounds:
        return docs.select("doc_id", *fields, *(F.col(f).alias(f"next_{f}") for f in fields))
    limits = F.lit(bounds)
    own = F.size(F.filter(limits, lambda b: b < F.col("doc_id")))
    guest = F.when(F.array_contains(limits, F.col("doc_id")), F.array(own, (own + 1) % len(bounds))).otherwise(F.array(own))
    dealt = docs.select("doc_id", *fields, F.posexplode(guest).alias("guest", "range"))
    before = Window.partitionBy("range").orderBy(F.col("guest").desc(), "doc_id")
    return dealt.select("doc_id", *fields, "guest", *(F.lag(f).over(before).alias(f"next_{f}") for f in fields)).where("guest = 0").drop("guest")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents, and how they stand up to an edit.

    In the edited text the last third of the characters is replaced by the first
    as many (or all) of the next document, in descending order of doc_id.
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``: the likeness of the
    text's fingerprint to that of the edited text and of the next document.

    A null text is an empty one. Of rows that share a doc_id, one comes before the
    other in no fixed order. Rows without doc_id are left out; other columns are
    ignored.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 2
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    signed = texts.withColumn("hashes", word_hashes(F.col("text"))).select("doc_id", "text", smallest_anchors(F.col("hashes")).alias("print"))
    paired = with_next_text(signed, ["text", "print"], parts)
    size = F.char_length("text")
    replaced = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - replaced), F.substring("next_text", F.lit(1), replaced))
    changed = paired.select("doc_id", size.cast("long").alias("n_chars"), "print", "next_print", edited.alias("edited"))
    hashed = changed.withColumn("hashes", word_hashes(F.col("edited")))
    done = hashed.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "print", "next_print", smallest_anchors(F.col("hashes")).alias("edited_print"))
    return done.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        shown(F.col("print")).alias("fingerprint"),
        shown(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
