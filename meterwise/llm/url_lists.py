"""URL filters: judge every capture by the list entries that held when it was fetched.

A list is a history: an entry is added on one day, perhaps withdrawn on
another and added again. Each dated record becomes the interval until the next
record of the same entry, and a capture is joined with the intervals that hold
at its fetch time. An entry names a whole URL, or a host with everything below
it. The most specific entry that holds decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, null if it has none."""
    return F.nullif(F.rtrim(F.regexp_extract(F.lower(url), HOST, 1), F.lit(".")), F.lit(""))


def page_name(url: Column) -> Column:
    """A URL without scheme and fragment, its host in lower case."""
    page = F.regexp_replace(F.regexp_replace(url, "#.*$", ""), r"^(?i:[a-z][a-z0-9+.-]*:)?//", "")
    host = F.regexp_extract(page, "^[^/?]*", 0)
    return F.concat(F.lower(host), F.substring(page, F.char_length(host) + 1, F.char_length(page)))


def names_of(url: Column) -> Column:
    """What an entry could call a URL: itself without scheme and fragment, its host, and each domain above that."""
    labels = F.split(host_of(url), r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    return F.when(host_of(url).isNull(), F.array(page_name(url))).otherwise(F.array_distinct(F.concat(F.array(page_name(url)), domains)))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals (``entry``, ``verdict``, ``valid_from``, ``valid_to``) of dated records (``entry``, ``verdict``, ``dated``).

    A null verdict withdraws the entry. An interval ends where the next record of the
    entry begins, the last one never. Of records of the same moment the verdict that
    comes last in the alphabet holds, a withdrawal only on its own. Records without
    entry or date are ignored.
    """
    dated = entries.where("entry is not null and dated is not null").groupBy("entry", "dated").agg(F.max("verdict").alias("verdict"))
    following = F.lead("dated").over(Window.partitionBy("entry").orderBy("dated"))
    return dated.select("entry", "verdict", F.col("dated").alias("valid_from"), following.alias("valid_to")).where("verdict is not null")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """All captures (``url``, ``fetched_at`` and any other columns) with ``listed_as`` and ``list_entry``.

    Hosts are compared, and entries returned, in lower case. Both are null where no entry held at fetch time, and for captures without URL or
    time. Equal captures are judged once, and repeated rows stay repeated.
    """
    asked = captures.where("url is not null and fetched_at is not null").select(F.col("url").alias("asked_url"), F.col("fetched_at").alias("asked_at")).distinct()
    named = asked.withColumn("name", F.explode(names_of(F.col("asked_url"))))
    holds = (F.col("name") == F.col("entry")) & (F.col("asked_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("asked_at") < F.col("valid_to")))
    found = named.join(validity(entries.withColumn("entry", page_name(F.col("entry")))), holds).groupBy("asked_url", "asked_at").agg(
        F.max(F.struct(F.char_length("entry").alias("size"), "entry", "verdict")).alias("_held")
    )
    same = (F.col("c.url") == F.col("asked_url")) & (F.col("c.fetched_at") == F.col("asked_at"))
    return captures.alias("c").join(found, same, "left").select("c.*", F.col("_held.verdict").alias("listed_as"), F.col("_held.entry").alias("list_entry"))
