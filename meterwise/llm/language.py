"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vector of three letters in
a row is the product of theirs, each turned on by its place, so that order
counts; the vector of a text is the sum over all its letter triples, spaces
between words included. A language's profile is the sum of the unit vectors
of its sample texts, and a text has the language whose profile lies closest
by cosine.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.text import id_and_bytes, rows_of

DIMENSIONS = 1024
# Letters are told apart by so many symbols; 0 is everything between words.
SYMBOLS = 128
SEED = 7
# Characters of a text that are counted at a time.
PIECE = 1 << 20
# Texts whose vectors are summed together, and triples bound at a time for them.
TEXTS_TOGETHER, BOUND_TOGETHER = 256, 2048
# Labelled documents of each language that its profile is learnt from, at about this many.
SAMPLE_DOCUMENTS = 20_000
UNKNOWN = "und"


@cache
def symbols() -> np.ndarray:
    """The symbol of each code point: lower-case letters by their code, all else 0."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = ord(unicodedata.normalize("NFC", char.lower())[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low % (SYMBOLS - 27)
    return table


@cache
def letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols' vectors for the first, second and third place of a triple."""
    own = np.random.default_rng(SEED).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
    return np.roll(own, 2, axis=1), np.roll(own, 1, axis=1), own


def symbols_of(text: bytes) -> np.ndarray:
    """The symbol of each character of a text."""
    return symbols()[np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)]


def triples_of(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter triples of a text and how often each occurs; none without a letter."""
    codes = symbols_of(text)
    if not codes.any():
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    codes = codes[(codes > 0) | (np.concatenate([[1], codes[:-1]]) > 0)]
    codes = np.concatenate([[0], codes, [0]]).astype(np.int32)
    found = []
    for start in range(0, len(codes) - 2, PIECE):
        part = codes[start : start + PIECE + 2]
        found.append(np.unique((part[:-2] * SYMBOLS + part[1:-1]) * SYMBOLS + part[2:], return_counts=True))
    if len(found) == 1:
        return found[0]
    triples, place = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
    return triples, np.bincount(place, np.concatenate([f[1] for f in found])).astype(np.int64)


def vectors(texts: list[bytes]) -> np.ndarray:
    """The unit vectors of texts, one in each row; zero for a text without a letter.

    Each triple is bound once for all texts. The sums are a product of the table of
    counts and the bound vectors.
    """
    counted = [triples_of(text) for text in texts]
    triples, column = np.unique(np.concatenate([t for t, _ in counted]), return_inverse=True)
    row = np.repeat(np.arange(len(texts)), [len(t) for t, _ in counted])
    counts = np.concatenate([c for _, c in counted])
    total, (first, second, third) = np.zeros((len(texts), DIMENSIONS), np.float32), letter_vectors()
    for at in range(0, len(triples), BOUND_TOGETHER):
        t, here = triples[at : at + BOUND_TOGETHER], (column >= at) & (column < at + BOUND_TOGETHER)
        bound = first[t // SYMBOLS**2] * second[t // SYMBOLS % SYMBOLS]
        bound *= third[t % SYMBOLS]
        table = np.zeros((len(texts), len(t)), np.float32)
        table[row[here], column[here] - at] = counts[here]
        total += table @ bound
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)


def in_parts(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
    """(place of the first, vectors) of a few texts at a time."""
    for at in range(0, len(texts), TEXTS_TOGETHER):
        yield at, vectors(texts[at : at + TEXTS_TOGETHER])


def learn_profiles(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> dict[str, np.ndarray]:
    """A unit profile for each ``lang`` of documents with known language.

    Learns from about ``sample`` documents of each language, chosen by a hash of
    their doc_id and text, and from all of a language that has no more, so a rare
    one is learnt however large the table is. Rows without language or letters are
    left out. What comes back is one vector for each language.
    """
    known = labelled.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / F.lit(1 << 40)
    drawn = known.select("lang", F.col("text").cast("binary").alias("text"), draw.alias("draw"))
    known = drawn.join(F.broadcast(sizes), "lang").where(F.col("draw") * F.col("size") < sample).select("lang", "text")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for at, found in in_parts(batch.column(1).to_pylist()):
                for lang, v in zip(langs[at:], found, strict=False):
                    if v.any():
                        sums[lang] = sums.get(lang, 0) + v
        yield pa.RecordBatch.from_pydict({"lang": pa.array(list(sums), pa.string()), "profile": pa.array([v.astype(np.float64) for v in sums.values()], pa.list_(pa.float64()))})

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": parts["lang"][:1], "profile": [np.sum(list(parts["profile"]), axis=0)]})

    kind = "lang string, profile array<double>"
    rows = known.mapInArrow(add_up, kind).groupBy("lang").applyInPandas(merge, kind).collect()
    return {r.lang: np.array(r.profile, np.float32) / np.linalg.norm(r.profile) for r in sorted(rows)}


def closest(texts: list[bytes], names: list[str], profiles: np.ndarray) -> list[tuple[str, float]]:
    """The language of each text and the cosine to its profile, 0 at least."""
    if not names:
        return [(UNKNOWN, 0.0)] * len(texts)
    out = []
    for _, found in in_parts(texts):
        cosines = found @ profiles.T
        for v, best, row in zip(found, cosines.argmax(axis=1), cosines, strict=True):
            out.append((names[best], min(1.0, max(0.0, float(row[best])))) if v.any() else (UNKNOWN, 0.0))
    return out


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document, from its text alone.

    A null text or one without letters is ``und`` with score 0, and so is every
    text when there are no profiles. Repeated rows stay repeated.
    """
    names, matrix = list(profiles), np.array(list(profiles.values()), np.float32)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in rows_of(batches):
            found = closest(texts, names, matrix)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([f[0] for f in found]), pa.array([f[1] for f in found])], ["doc_id", "lang_pred", "score"])

    return id_and_bytes(docs).mapInArrow(judge, "doc_id long, lang_pred string, score double")


def least_score(text: bytes, min_scores: dict[int, float]) -> float:
    """The score that a text needs, by its number of letters.

    ``min_scores`` has the scores for some numbers of letters, in ascending order;
    between them the score rises with the logarithm, beyond them it stays.
    """
    letters = max(1, np.count_nonzero(symbols_of(text)))
    return float(np.interp(np.log(letters), np.log(list(min_scores)), list(min_scores.values())))


def in_known_language(docs: DataFrame, profiles: dict[str, np.ndarray], min_score: float | dict[int, float]) -> DataFrame:
    """The documents, in their own columns, whose text is close enough to a profile.

    ``min_score`` is one score for all texts or scores by number of letters, as
    ``least_score`` takes them.
    """
    names, matrix = list(profiles), np.array(list(profiles.values()), np.float32)
    place = docs.columns.index("text")
    min_scores = min_score if isinstance(min_score, dict) else {1: min_score}
    enough = max(min_scores.values())

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(place).to_pylist()]
            found = zip(texts, closest(texts, names, matrix), strict=True)
            yield batch.filter(pa.array([name != UNKNOWN and (score >= enough or score >= least_score(text, min_scores)) for text, (name, score) in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
