"""From raw documents to a training corpus, stage by stage.

Each stage takes what the one before kept, and its result is written as
Parquet before the next one reads it, so a failed run loses one stage at
most. ``run`` applies all stages to the ``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwise.llm.decontamination import decontaminated
from meterwise.llm.language import in_known_language, learn_profiles
from meterwise.llm.mixing import mix, mixed_documents
from meterwise.llm.near_copies import without_near_copies
from meterwise.llm.repeated_lines import without_repeated_lines
from meterwise.llm.text import saved

# How close a text must be to a known language, by its number of letters. Random letters come closer the more there
# are, and so do texts in the language, which lie above these scores. Below 30 letters the two overlap, and texts stay.
MIN_LANGUAGE_SCORES = {30: 0.05, 100: 0.15, 1000: 0.17, 10_000: 0.22}


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; null texts, texts without letters and noise go."""
    return in_known_language(docs, learn_profiles(docs), MIN_LANGUAGE_SCORES)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without runs of lines that repeat earlier ones; a document with nothing else goes."""
    return without_repeated_lines(docs).where("trim(text) <> ''")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return without_near_copies(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the ``benchmark`` table; those that are mostly benchmark go."""
    return decontaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training corpus: documents as often as their source's target weight asks for."""
    return mixed_documents(docs, mix(docs))


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
