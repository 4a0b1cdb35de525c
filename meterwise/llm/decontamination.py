"""Benchmark decontamination: find and cut the passages of test items that stand in training documents.

The normalised test items are put into suffix automata, which know every run
of words of every item. A document's words stream through them; at each word
an automaton gives the longest run ending there that some item contains. Runs
of at least ``window`` words are leaks. A test item shorter than that counts
as a whole.

An automaton is grown from at most ``PART_WORDS`` words and then kept in flat
arrays, about eight times the size of its items. Longer benchmarks get several,
whose hits are put together word by word, so that the parts do not show in the
result. Every Python worker holds all of them. That is why a benchmark of more
than ``MAX_BENCHMARK_BYTES`` is refused.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.text import id_and_bytes, rows_of

# Most bytes of test items that are searched for at once.
MAX_BENCHMARK_BYTES = 64 << 20
# Words in one automaton. While it grows it takes about 500 bytes for each.
PART_WORDS = 500_000

# Words are runs of ASCII letters and digits and of all other non-ASCII characters; letters A to Z count as a to z.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Factor that spreads pairs of neighbouring words over their table.
SPREAD = 1_000_003
NORMAL = bytes(c if WORD.fullmatch(bytes([c])) else 32 for c in bytes(range(256)).lower())


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


def flat(values: Iterable[int] | np.ndarray) -> array:
    """Whole numbers in four bytes each; single ones are read faster than from numpy."""
    return array("i", np.asarray(values, np.int32).tobytes())


class GrowingAutomaton:
    """Suffix automaton that takes words one by one."""

    def __init__(self) -> None:
        self.steps: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            last = self._grow(last, word)

    def states(self, words: list[int]) -> list[int]:
        """The state after each word of an added run."""
        state, out = 0, []
        for word in words:
            state = self.steps[state][word]
            out.append(state)
        return out

    def _state(self, length: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for the longest run of ``state`` followed by ``word``, parted from longer runs of ``target`` if need be."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.steps[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def _grow(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word, self.steps[last][word])
        new, state = self._state(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.steps[state][word])
        return new


class ItemAutomaton:
    """Suffix automaton over runs of words of items, in flat arrays."""

    def __init__(self, runs: list[tuple[int, list[int]]], window: int) -> None:
        """``runs``: item numbers and word numbers; a run shorter than ``window`` is a whole item."""
        grown = GrowingAutomaton()
        for _, words in runs:
            grown.add(words)
        link, length = np.maximum(grown.link, 0), np.array(grown.length)
        # The state that holds the last ``window`` words of a longer run lies at the end of its links.
        last = np.where(length[link] >= window, link, np.arange(len(link)))
        while (last[last] != last).any():
            last = last[last]
        owned, self.short = [np.zeros(0, np.int64)], {}
        for item, words in runs:
            states = grown.states(words)
            owned.append(last[states[window - 1 :]] << 32 | item)
            if len(words) < window:
                self.short.setdefault(states[-1], []).append((len(words), item))
        pairs = np.unique(np.concatenate(owned))
        sizes = np.fromiter(map(len, grown.steps), np.int64, len(link))
        words = np.fromiter(chain.from_iterable(grown.steps), np.int64, sizes.sum())
        targets = np.fromiter(chain.from_iterable(steps.values() for steps in grown.steps), np.int32, sizes.sum())
        order = np.argsort(np.repeat(np.arange(len(link)), sizes) << 32 | words)
        self.window = window
        self.link, self.length, self.last = flat(link), flat(length), flat(last)
        self.first_step, self.words, self.targets = flat(np.append(0, np.cumsum(sizes))), flat(words[order]), flat(targets[order])
        self.owned, self.owners = flat(pairs >> 32), flat(pairs & 0xFFFFFFFF)

    def step(self, state: int, word: int) -> int:
        """The state after a further word, 0 if no item goes on like that."""
        end = self.first_step[state + 1]
        at = bisect_left(self.words, word, self.first_step[state], end)
        return self.targets[at] if at < end and self.words[at] == word else 0

    def follow(self, words: list[int], start: int, covered: np.ndarray, found: set[int]) -> None:
        """Note where windows begin and end in ``covered``, and their items in ``found``; ``words`` begin at place ``start``."""
        state, matched, windows = 0, 0, set()
        for end, word in enumerate(words, start + 1):
            while not (target := self.step(state, word)) and state:
                state = self.link[state]
                matched = self.length[state]
            if not target:
                continue
            state, matched = target, matched + 1
            if matched >= self.window:
                covered[end - self.window] += 1
                covered[end] -= 1
                windows.add(self.last[state])
            at = state
            while self.short and at > 0:
                for size, item in self.short.get(at, ()):
                    if size <= matched:
                        covered[end - size] += 1
                        covered[end] -= 1
                        found.add(item)
                at = self.link[at]
        for state in windows:
            found.update(self.owners[bisect_left(self.owned, state) : bisect_right(self.owned, state)])


@dataclass
class ItemSearch:
    """All items of a benchmark, ready to be found in documents."""

    names: list[str]
    vocabulary: dict[bytes, int]
    pairs: np.ndarray
    shortest: int
    parts: list[ItemAutomaton]

    @classmethod
    def of(cls, items: list[tuple[str | None, bytes]], window: int) -> ItemSearch:
        """A search for (item id, text) pairs; items without words never match."""
        numbers: dict[str, int] = {}
        vocabulary: dict[bytes, int] = {}
        worded = []
        for name, text in items:
            words = flat([vocabulary.setdefault(w, len(vocabulary)) for w in normal_words(text)])
            if words:
                worded.append((numbers.setdefault(name or "", len(numbers)), words))
        total = sum(len(words) for _, words in worded)
        made = cls(list(numbers), vocabulary, np.zeros(1 << max(22, (4 * total).bit_length()), bool), min([window, *(len(w) for _, w in worded)]), [])
        runs, size = [], 0
        for item, words in worded:
            made.pairs[made._pair_places(np.array(words, np.int64))] = True
            # Pieces of a long item overlap so that each window lies whole in one of them.
            for start in range(0, max(1, len(words) - window + 1), PART_WORDS):
                runs.append((item, words[start : start + PART_WORDS + window - 1].tolist()))
                size += len(runs[-1][1])
                if size >= PART_WORDS:
                    made.parts.append(ItemAutomaton(runs, window))
                    runs, size = [], 0
        if runs:
            made.parts.append(ItemAutomaton(runs, window))
        return made

    def _pair_places(self, words: np.ndarray) -> np.ndarray:
        """Where the table notes each pair of neighbouring words."""
        return (words[:-1] * SPREAD + words[1:]) % len(self.pairs)

    def hits(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words stand inside an occurring window, and the items with such windows.

        Only stretches in which all neighbours are neighbours in some item, too, can hold
        a window; just these go through the automata.
        """
        known = np.fromiter(map(self.vocabulary.get, words, [-1] * len(words)), np.int64, len(words))
        apart = (known[1:] < 0) | (known[:-1] < 0) | ~self.pairs[self._pair_places(known)]
        edge = np.flatnonzero(np.concatenate([[True], apart, [True]]))
        covered, found = np.zeros(len(words) + 1, np.int64), set()
        long = np.flatnonzero(np.diff(edge) >= self.shortest) if len(words) else []
        for start, end in zip(edge[long], edge[np.add(long, 1)], strict=True) if len(long) else ():
            for part in self.parts:
                part.follow(known[start:end].tolist(), int(start), covered, found)
        return np.cumsum(covered)[:-1] > 0, {self.names[item] for item in found}


def search_for(benchmark: DataFrame, window: int) -> ItemSearch:
    """The search for the items of a benchmark (``item_id``, ``text``) after a check of its size."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text, more than the {MAX_BENCHMARK_BYTES} that fit in a worker's memory")
    return ItemSearch.of([(r.item_id, bytes(r.text)) for r in items.collect()], window)


def leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """What of every document stands in the benchmark.

    ``n_words``; ``n_hit``: words inside an occurring window; ``n_items``: items
    with such windows; ``items_sha256`` of their ids, sorted as text and joined by
    commas; ``contaminated``. Null and empty texts have no words and no hits, and
    so has everything when the benchmark is empty. Items that share an id count
    once, an item without id as the empty text. Repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(search_for(benchmark, window))
    schema = "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark_items = shared.value
        for ids, texts in rows_of(batches):
            rows = []
            for doc_id, text in zip(ids, texts, strict=True):
                words = normal_words(text)
                hit, items = benchmark_items.hits(words)
                named = sorted(items)
                n_hit = int(hit.sum())
                rows.append((doc_id, len(words), n_hit, len(named), sha256(",".join(named).encode()).hexdigest(), n_hit > 0))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_())
            names = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return id_and_bytes(docs).mapInArrow(look, schema)


def cut(text: bytes, items: ItemSearch, max_share: float) -> bytes | None:
    """``text`` without its leaked spans; None where they are more than ``max_share`` of its words."""
    hit, _ = items.hits(normal_words(text))
    if not hit.any():
        return text
    if hit.mean() > max_share:
        return None
    kept, at, spans = [], 0, [m.span() for m in WORD.finditer(text.lower())]
    for first, end in np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2):
        kept.append(text[at : spans[first][0]])
        at = spans[end - 1][1]
    return b"".join([*kept, text[at:]])


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_share: float = 0.5) -> DataFrame:
    """The documents, in their own columns, without the passages they share with the benchmark.

    A document with more than ``max_share`` of its words in such passages goes
    whole. ``n_chars``, where there is one, is that of the new text. Documents
    without leaks, null texts among them, stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(search_for(benchmark, window))
    place = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column(place)
            new = [None if t.as_py() is None else cut(t.as_py().encode(), shared.value, max_share) for t in old]
            keep = pa.array([n is not None or not o.is_valid for n, o in zip(new, old, strict=True)], pa.bool_())
            texts = pa.array([None if n is None else n.decode() for n in new], old.type)
            yield batch.set_column(place, batch.schema.field(place), texts).filter(keep)

    cleaned = docs.mapInArrow(clean, docs.schema)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.coalesce(F.char_length("text").cast(kind), F.col("n_chars")))
    return cleaned
