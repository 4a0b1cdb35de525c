"""Line dedup: runs of lines that stand in the corpus before are deleted.

The corpus is one long sequence of lines, and its suffixes are sorted by prefix
doubling. Suffixes that share their first line are a group; those that also
share the group one line further on share two lines, then four, eight and so on,
until no suffix shares any more. A group is named for its earliest suffix, so
every other one in it is a later copy of at least so many lines. Suffixes that
share nothing drop out at once, which leaves few rows.

Groups at these depths are intervals of the suffix array. The longest common
prefix of a suffix with an earlier one lies between two of them and is found on
the way back: from its deepest group each suffix looks for an earlier one there
that also shares the next lines, by steps of half the length each time.

What a suffix shares is a repeated run, and maximal if it reaches further than
the runs that begin before it. Short runs stay, as texts have many short lines in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.text import saved

# Words from which on a repeated run goes; a copy of a whole document always does.
MIN_WORDS = 10


def place() -> Column:
    """Where a suffix begins; earlier places are smaller."""
    return F.struct("doc_id", "seq")


def words(line: Column) -> Column:
    """The number of words in a line, by the spaces between them."""
    return F.char_length(line) - F.char_length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def first_of_each(suffixes: DataFrame, key: list[str]) -> DataFrame:
    """``key`` of the groups with more than one suffix, and the place of the ``first`` one."""
    return suffixes.groupBy(*key).agg(F.min(place()).alias("first"), F.count("*").alias("size")).where("size > 1").drop("size")


def shared_lines(docs: DataFrame) -> DataFrame:
    """Lines that occur more than once.

    ``doc_id``, ``seq`` among the document's ``lines`` with text, ``line`` among all, ``first``, and words: ``upto`` this line of those returned, and ``words``.
    """
    numbered = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), F.trim(x).alias("text")))
    ids = F.transform(
        F.filter(numbered, lambda x: x["text"] != ""),
        lambda x: F.struct(x["line"].alias("line"), F.xxhash64(x["text"]).alias("one"), F.xxhash64(x["text"], F.lit(1)).alias("two"), words(x["text"]).alias("words")),
    )
    lines = docs.where("doc_id is not null and text is not null").select("doc_id", ids.alias("ids"))
    lines = lines.select("doc_id", F.size("ids").alias("lines"), F.posexplode("ids").alias("seq", "at")).select("doc_id", "lines", "seq", "at.*")
    lines = saved(lines, "lines")
    shared = lines.join(first_of_each(lines, ["one", "two"]), ["one", "two"]).drop("one", "two").dropDuplicates(["doc_id", "seq"])
    return saved(shared.withColumn("upto", F.sum("words").over(Window.partitionBy("doc_id").orderBy("seq"))), "shared_lines")


def doubled(suffixes: DataFrame, depth: int) -> DataFrame:
    """Suffixes (``doc_id``, ``seq``, ``first``) that share their first ``depth`` lines, by twice as many."""
    further = F.max("first").over(Window.partitionBy("doc_id").orderBy("seq").rangeBetween(depth, depth))
    pairs = suffixes.select("doc_id", "seq", F.col("first").alias("head"), further.alias("tail")).where("tail is not null")
    return saved(pairs.join(first_of_each(pairs, ["head", "tail"]), ["head", "tail"]).select("doc_id", "seq", "first"), "suffixes")


def lengthened(states: DataFrame, suffixes: DataFrame, step: int) -> DataFrame:
    """``states`` after a look at ``step`` more lines, of which ``suffixes`` has the groups.

    A state is a suffix in the group of those that share its first ``length`` lines, named ``head``. Where
    several share the next lines too, all but the first move on to a longer length. The
    first stays to look for less, and goes along as well for the others to find.
    """
    ahead = suffixes.select("doc_id", F.col("seq").alias("next_seq"), F.col("first").alias("next"))
    keyed = states.withColumn("next_seq", F.col("seq") + F.col("length")).join(ahead, ["doc_id", "next_seq"], "left").drop("next_seq")
    group = ["head", "length", "next"]
    found = keyed.join(first_of_each(keyed.where("next is not null"), group), group, "left")
    stays = F.struct("length", "head", "later")
    goes = F.struct((F.col("length") + step).alias("length"), F.col("first").alias("head"), (F.col("later") & (place() != F.col("first"))).alias("later"))
    after = F.when(F.col("first").isNull(), F.array(stays)).when(place() != F.col("first"), F.array(goes)).otherwise(F.array(stays, goes))
    return found.select("doc_id", "seq", F.inline(after))


def longest_copies(lines: DataFrame) -> DataFrame:
    """``doc_id``, ``seq`` and ``length``: how many lines from there on an earlier place has too, for all places with any."""
    levels = [lines.select("doc_id", "seq", "first")]
    while not levels[-1].isEmpty():
        levels.append(doubled(levels[-1], 1 << (len(levels) - 1)))
    states = None
    for level in reversed(range(len(levels) - 1)):
        # Later copies at the next depth are looked after there; their first one stands for them here.
        deeper = levels[level + 1].where(place() != F.col("first"))
        here = levels[level].join(deeper, ["doc_id", "seq"], "left_anti")
        here = here.select("doc_id", "seq", F.lit(1 << level).alias("length"), F.col("first").alias("head"), (place() != F.col("first")).alias("later"))
        states = here if states is None else saved(lengthened(states, levels[level], 1 << level).unionByName(here), "common_prefixes")
    return lines.select("doc_id", "seq", F.lit(0).alias("length")).limit(0) if states is None else states.where("later").select("doc_id", "seq", "length")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Maximal runs of lines that repeat earlier ones: ``doc_id``, ``first_line``, ``last_line`` (from 0)."""
    lines = shared_lines(docs)
    end = F.col("seq") + F.col("length")
    before = F.max(end).over(Window.partitionBy("doc_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1))
    runs = longest_copies(lines).withColumn("before", before).where((end > F.col("before")) | F.col("before").isNull())
    begins = lines.select("doc_id", "seq", "lines", F.col("line").alias("first_line"), (F.col("upto") - F.col("words")).alias("words_before"))
    ends = lines.select("doc_id", F.col("seq").alias("last"), F.col("line").alias("last_line"), "upto")
    whole = runs.join(begins, ["doc_id", "seq"]).withColumn("last", end - 1).join(ends, ["doc_id", "last"])
    return whole.where((F.col("upto") - F.col("words_before") >= min_words) | (F.col("length") == F.col("lines"))).select("doc_id", "first_line", "last_line")


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All documents in their own columns, ``text`` without the runs that repeat earlier ones.

    A run is as many lines as stand in a row before, in a document with a smaller
    doc_id or further up in the same one. It goes if it has ``min_words`` words or more, or
    is all that its document has. Lines are compared without
    surrounding spaces; lines without text do not count, and go only from within a
    deleted run. A run that overlaps its own first copy is a copy from its second
    line on. Null and short texts and rows without doc_id stay as they are; a text
    that is all copies becomes empty. Rows that repeat a document with its doc_id
    are treated alike. ``n_chars``, where there is one, is that of the new text.
    """
    runs = repeated_runs(docs, min_words).groupBy(F.col("doc_id").alias("_run_doc_id")).agg(
        F.sort_array(F.collect_list(F.struct("first_line", "last_line"))).alias("_runs")
    )
    joined = docs.join(runs, F.col("doc_id") == F.col("_run_doc_id"), "left").withColumn("_lines", F.split("text", "\n"))
    # What stays are the stretches between the runs: from the end of one to the start of the next.
    ends = F.concat(F.array(F.lit(-1)), F.col("_runs.last_line"))
    starts = F.concat(F.col("_runs.first_line"), F.array(F.size("_lines")))
    stretches = F.zip_with(ends, starts, lambda end, start: F.slice("_lines", end + 2, F.greatest(start - end - 1, F.lit(0))))
    text = F.when(F.col("_runs").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(stretches), "\n"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.col("_runs").isNull(), F.col("n_chars")).otherwise(F.char_length(text).cast(kind))
    return joined.select(*(changed.get(c, F.col(c)).alias(c) for c in docs.columns))
