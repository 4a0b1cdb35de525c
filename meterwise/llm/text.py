"""Words of texts, and tables between steps, as the text operators share them.

Inside tasks a text is its UTF-8 bytes. Python's ``bytes.lower`` changes A
to Z only and ``bytes.split`` separates at ASCII white space only, which is
exactly how these operators define words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterwise.plans.workspace import run_folder

# What separates words in an SQL regular expression: ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Distinct words whose hashes a task remembers at a time.
REMEMBERED_WORDS = 500_000


class WordHashes(dict):
    """64-bit hashes by word, remembered because words recur."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def id_and_bytes(docs: DataFrame) -> DataFrame:
    """Just ``doc_id`` (as a long) and the UTF-8 bytes of ``text``, whatever other columns there are."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def rows_of(batches: Iterator[pa.RecordBatch], max_bytes: int = 8 << 20) -> Iterator[tuple[list, list[bytes]]]:
    """(ids, texts) of Arrow batches with those two columns, in pieces of about ``max_bytes`` of text."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(doc_id)
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= max_bytes:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as a table in the shared folder and read from there.

    Later steps then neither repeat the work nor depend on executors that
    may be lost.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
