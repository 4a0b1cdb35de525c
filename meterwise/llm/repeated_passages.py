"""Substring dedup: remove words that stand in a passage which an earlier document has too.

A window is ``window`` words in a row. Equal windows must meet, but sending
each on its own would multiply the text by the window's length. So a window
goes to the bucket of its minimiser, the smallest hash of any ``SEED_WORDS``
words in a row inside it, and since neighbouring windows mostly share their
minimiser, they travel together as one packed string. In its bucket, sorting
brings equal windows together, and each one after the smallest doc_id is a
repeat.

Most text repeats nowhere. So the minimisers go ahead without any text, and
only strings whose minimiser occurs in several documents travel. Of equal
strings within the piece of text a task is working on, just the one of the
smallest doc_id travels, as the others are known to be repeats already: a
passage that many documents share reaches its bucket once for each piece, not
for each document.

At the edges of a passage each document has a string of its own, though. Where
a minimiser occurs in more than ``BUSY_STRINGS`` strings, no single task could
hold them. Their windows do not meet in a bucket but are grouped by their
hashes, which Spark combines before it shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.text import WordHashes, id_and_bytes, rows_of, saved

# Words in a row whose smallest hash is a window's minimiser.
SEED_WORDS = 12
# Buckets for each shuffle partition; a task works on one bucket at a time.
BUCKETS_PER_PARTITION = 4
# Text within which a task looks for equal strings before it sends them.
PIECE_BYTES = 16 << 20
# Strings with one minimiser that may meet in a bucket.
BUSY_STRINGS = 20_000
# Windows that a task sends on at once.
WINDOWS_PER_BATCH = 1 << 18
# Odd factors of the two rolling hashes that tell windows apart.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

PACKED = "bucket int, packed binary, doc_ids array<long>, starts array<int>, windows array<int>"
STRINGS = "doc_id long, seed long, first int, windows int"


def rolling(hashes: np.ndarray, size: int, factor: int) -> np.ndarray:
    """A hash of every ``size`` values in a row."""
    out, power = np.zeros(max(0, len(hashes) - size + 1), np.uint64), 1
    if len(out) and size <= 16:
        for i in range(size):
            out += hashes[i : i + len(out)] * np.uint64(power)
            power = power * factor % 2**64
    elif len(out):
        # Differences of running sums, turned back by the inverse power, cost the same for every size.
        inverse = pow(factor, -1, 2**64)
        up = np.cumprod(np.full(len(hashes), factor, np.uint64))
        down = np.cumprod(np.full(len(out), inverse, np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up, dtype=np.uint64)])
        out = (sums[size:] - sums[:-size]) * down
    return out


def smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` values in a row."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return values if width == size else np.minimum(values[: len(values) - size + width], values[size - width :])


def later_copies(keys: tuple[np.ndarray, np.ndarray], owners: np.ndarray) -> np.ndarray:
    """Mask of the windows that a smaller owner has too."""
    order = np.argsort(keys[0])
    first, second = keys[0][order], keys[1][order]
    same = first[1:] == first[:-1]
    if (same & (second[1:] != second[:-1])).any():  # two different windows share a hash: tell them apart by both
        order = np.lexsort(keys[::-1])
        first, second = keys[0][order], keys[1][order]
        same = (first[1:] == first[:-1]) & (second[1:] == second[:-1])
    starts = np.flatnonzero(np.concatenate([[True], ~same]))
    sizes, owner = np.diff(np.append(starts, len(order))), owners[order]
    later = np.empty(len(order), bool)
    later[order] = owner > np.repeat(np.minimum.reduceat(owner, starts), sizes)
    return later


def runs(mask: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of runs of set places; a set place of ``breaks`` begins a new run."""
    begin = mask & (breaks | ~np.concatenate([[False], mask[:-1]]))
    end = mask & np.concatenate([breaks[1:] | ~mask[1:], [True]])
    return np.flatnonzero(begin), np.flatnonzero(end)


def strings_of(ids: list[int], texts: list[bytes], window: int, hashes: WordHashes) -> tuple[np.ndarray, ...]:
    """The strings to travel: doc_id, minimiser, first word and number of windows, for runs of windows with one minimiser."""
    by_doc = [text.split() for text in texts]
    sizes = np.array([len(words) for words in by_doc])
    hashed = hashes.of([w for doc in by_doc for w in doc])
    if len(hashed) < window:
        return (np.zeros(0, np.int64),) * 4
    doc = np.repeat(np.arange(len(ids)), sizes)
    whole = doc[: len(hashed) - window + 1] == doc[window - 1 :]
    seeds = smallest(rolling(hashed, SEED_WORDS, FACTORS[1]) * np.uint64(FACTORS[0]), window - SEED_WORDS + 1)
    change = np.concatenate([[True], (seeds[1:] != seeds[:-1]) | (doc[1 : len(seeds)] != doc[: len(seeds) - 1])])
    first, last = runs(whole, change)
    owner = doc[first]
    return np.array(ids, np.int64)[owner], seeds[first].view(np.int64), first - (np.cumsum(sizes) - sizes)[owner], last - first + 1


def pack(docs: list[tuple[int, bytes, list[tuple[int, int, int]]]], window: int, buckets: int) -> Iterator[dict]:
    """Rows for the buckets: packed strings, and under bucket -1 the repeats that are already known."""
    seen: dict[bytes, int] = {}
    sent: dict[int, list] = {}
    for doc_id, text, strings in sorted(docs, key=lambda doc: doc[0]):
        words = text.split()
        for seed, first, windows in strings:
            string = b" ".join(words[first : first + windows + window - 1])
            known = seen.setdefault(string, doc_id) < doc_id
            sent.setdefault(-1 if known else seed % buckets, []).append((string, doc_id, first, windows))
    squeeze = zstandard.ZstdCompressor(level=1).compress
    for bucket, rows in sent.items():
        strings, doc_ids, starts, windows = zip(*rows, strict=True)
        yield {"bucket": bucket, "packed": None if bucket < 0 else squeeze(b"\n".join(strings)), "doc_ids": doc_ids, "starts": starts, "windows": windows}


def unpack(row: dict, window: int, hashes: WordHashes) -> tuple[np.ndarray, ...]:
    """Both hashes, the doc_id and the place of every window in a packed row."""
    hashed = hashes.of(zstandard.ZstdDecompressor().decompress(row["packed"]).split())
    counts = np.array(row["windows"])
    from_first = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = from_first + np.repeat(np.cumsum(counts + window - 1) - (counts + window - 1), counts)
    keys = (rolling(hashed, window, factor)[at] for factor in FACTORS)
    return *keys, np.repeat(np.array(row["doc_ids"]), counts), from_first + np.repeat(np.array(row["starts"]), counts)


def repeats_of_busy(texts: DataFrame, strings: DataFrame, window: int) -> DataFrame:
    """Windows of the given strings that an earlier document has too, as ``repeats`` gives them."""
    by_doc = strings.groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("s"))
    names = ["doc_id", "first", "one", "two"]

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, rows, size = WordHashes(), [], 0
        for doc_id, text, first, windows in chain.from_iterable(zip(*batch.columns, strict=True) for batch in batches):
            hashed = hashes.of((text.as_py() or b"").split())
            keys = [rolling(hashed, window, factor).view(np.int64) for factor in FACTORS]
            busy = np.zeros(len(keys[0]), bool)
            for start, count in zip(first.values.to_pylist(), windows.values.to_pylist(), strict=True):
                busy[start : start + count] = True
            place = np.flatnonzero(busy)
            rows.append((np.full(len(place), doc_id.as_py()), place.astype(np.int32), *(key[place] for key in keys)))
            size += len(place)
            if size >= WINDOWS_PER_BATCH:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*rows, strict=True)], names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*rows, strict=True)], names)

    found = texts.join(by_doc, "doc_id").select("doc_id", "text", "s.first", "s.windows").mapInArrow(hash_windows, "doc_id long, first int, one long, two long")
    found = saved(found, "busy_windows")
    earliest = found.groupBy("one", "two").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    return found.join(earliest, ["one", "two"]).where("doc_id > least").select("doc_id", "first", F.lit(window).alias("words"))


def repeats(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows that an earlier document has too: ``doc_id``, ``first`` word and ``words``."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = partitions * BUCKETS_PER_PARTITION
    sent = pa.schema([("bucket", pa.int32()), ("packed", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int32())), ("windows", pa.list_(pa.int32()))])
    names = ["doc_id", "first", "words"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for ids, texts in rows_of(batches):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(strings_of(ids, texts, window, hashes), (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)], ["doc_id", "seed", "first", "windows"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, size = [], 0
        for batch in batches:
            for doc_id, text, *strings in zip(*batch.columns, strict=True):
                if strings[0].is_valid:
                    docs.append((doc_id.as_py(), text.as_py() or b"", list(zip(*(s.values.to_pylist() for s in strings), strict=True))))
                    size += len(docs[-1][1])
                if size >= PIECE_BYTES:
                    yield pa.RecordBatch.from_pylist(list(pack(docs, window, buckets)), sent)
                    docs, size = [], 0
        yield pa.RecordBatch.from_pylist(list(pack(docs, window, buckets)), sent)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        for bucket, packed in groupby(rows, lambda row: row["bucket"]):
            if bucket < 0:
                for row in packed:
                    yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(row["starts"], pa.int32()), pa.array(np.array(row["windows"]) + window - 1, pa.int32())], names)
                continue
            one, two, owner, place = (np.concatenate(part) for part in zip(*(unpack(row, window, hashes) for row in packed), strict=True))
            later = later_copies((one, two), owner)
            breaks = np.concatenate([[True], (np.diff(place) != 1) | (np.diff(owner) != 0)])
            first, last = runs(later, breaks)
            yield pa.RecordBatch.from_arrays([pa.array(owner[first], pa.int64()), pa.array(place[first], pa.int32()), pa.array(last - first + window, pa.int32())], names)

    texts = id_and_bytes(docs)
    strings = saved(texts.where("doc_id is not null").mapInArrow(cut, STRINGS), "passage_minimisers")
    shared = strings.groupBy("seed").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), (F.count("*") > BUSY_STRINGS).alias("busy"))
    shared = saved(shared.where("least < most").select("seed", "busy"), "shared_minimisers")
    by_doc = strings.join(shared.where("not busy"), "seed").groupBy("doc_id").agg(F.collect_list(F.struct("seed", "first", "windows")).alias("s"))
    # A left join, like the one that follows in the end, so that both use one shuffle of the texts.
    packed = texts.join(by_doc, "doc_id", "left").select("doc_id", "text", "s.seed", "s.first", "s.windows").mapInArrow(send, PACKED)
    # Known repeats need no meeting: they are spread evenly.
    spread = F.when(F.col("bucket") < 0, F.xxhash64("doc_ids", "starts")).otherwise(F.col("bucket"))
    met = packed.repartition(partitions, spread).sortWithinPartitions("bucket")
    found = met.mapInArrow(meet, "doc_id long, first int, words int")
    busy = shared.where("busy").select("seed")
    return found if busy.isEmpty() else found.unionByName(repeats_of_busy(texts, strings.join(busy, "seed"), window))


def without_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """What is left of every document once passages of earlier documents are taken out.

    ``doc_id``, ``n_words`` before, ``n_removed``, ``kept_text`` (the words left,
    joined by one space) and its ``kept_sha256``. A word goes if any window over it
    also starts in a document with a smaller doc_id, as the texts came in. Null,
    empty and short texts lose nothing, nor do documents without a doc_id. Rows
    that repeat a document with its doc_id are treated alike. Other columns are
    ignored.
    """
    if window < SEED_WORDS:
        raise ValueError(f"a window has at least {SEED_WORDS} words")
    found = repeats(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("first", "words")).alias("gone"))
    joined = id_and_bytes(docs).join(found, "doc_id", "left").select("doc_id", "text", "gone.first", "gone.words")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"doc_id": batch.column(0), "n_words": [], "n_removed": [], "kept_text": [], "kept_sha256": []}
            for text, first, size in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
                words = (text.as_py() or b"").split()
                total = len(words)
                if first.is_valid:
                    a, n = np.array(first.as_py()), np.array(size.as_py())
                    depth = np.bincount(a, minlength=total + 1) - np.bincount(a + n, minlength=total + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth)[:total] == 0)]
                kept = b" ".join(words)
                for column, value in zip(list(out)[1:], (total, total - len(words), kept.decode(), sha256(kept).hexdigest()), strict=True):
                    out[column].append(value)
            yield pa.RecordBatch.from_arrays([out["doc_id"], pa.array(out["n_words"], pa.int64()), pa.array(out["n_removed"], pa.int64()), pa.array(out["kept_text"], pa.string()), pa.array(out["kept_sha256"], pa.string())], list(out))

    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")
