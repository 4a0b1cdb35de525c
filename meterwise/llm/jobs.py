"""Ready-made text jobs over a folder of delivered tables, each a function of the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.byte_pairs import round_trip
from meterwise.llm.decontamination import leaks
from meterwise.llm.filter_audit import audit_filters, failing
from meterwise.llm.fingerprints import fingerprint_documents
from meterwise.llm.language import learn_profiles, predict_language
from meterwise.llm.mixing import mix
from meterwise.llm.near_copies import near_copy_groups
from meterwise.llm.ranked_search import search
from meterwise.llm.repeated_lines import without_repeated_lines
from meterwise.llm.repeated_passages import without_repeated_passages
from meterwise.llm.secrets import labelled_strings, learn_ratios, scan_secrets


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five is kept from learning, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to an edited text and to the next document."""
    return fingerprint_documents(read_documents(spark, tables_dir))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copy_groups(read_documents(spark, tables_dir))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is taken so that sources reach their target weights."""
    return mix(read_documents(spark, tables_dir))


def document_passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has too."""
    return without_repeated_passages(read_documents(spark, tables_dir)).drop("kept_text")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from the documents that are not held out."""
    docs = read_documents(spark, tables_dir)
    found = predict_language(docs, learn_profiles(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the runs of lines that repeat earlier ones."""
    return without_repeated_lines(read_documents(spark, tables_dir))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in each document."""
    docs = read_documents(spark, tables_dir)
    return scan_secrets(docs, learn_ratios(labelled_strings(docs)))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What of each document stands in the benchmark."""
    return leaks(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def document_round_trip(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token ids of each document and the text they decode to, as digests; by default with the lower-case word tokenizer."""
    return round_trip(read_documents(spark, tables_dir), tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove in every order, for each language."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return audit_filters(docs.select("doc_id", F.col("lang").alias("part")), failing(docs), labels)


def document_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
