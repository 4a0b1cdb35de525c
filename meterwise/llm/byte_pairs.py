"""Byte-pair encoding and decoding, as streams.

A merge list looks as if a whole word had to be read before its first token
is certain. It does not: what comes later can only change a token through a
chain of merges, each taking up the piece that the one before changed, and in
such a chain the merges come ever later in the list. The longest chain tells
how many characters ahead of a token can matter. So a word of any length is
read through a window: tokens that end that far before its end are final and
go out, and reading goes on after them.

Going back, each token adds bytes, and characters come out as soon as their
last byte is there.

The tokenizer file says how texts are normalised and cut into words; its
library does that part. White space always parts words here, so files whose
tokens include the space before a word are refused.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from meterwise.llm.text import id_and_bytes, rows_of

# Strings between white space whose tokens a task remembers, and the longest of them in bytes.
REMEMBERED, LONGEST_REMEMBERED = 1_000_000, 64
# Tokens that are decoded at a time.
TOKENS_AT_A_TIME = 1 << 16


def sufficient_lookahead(merges: list[tuple[str, str]], end: str) -> int:
    """How many characters after a token can have a say in it.

    ``reach`` holds how far a change can lie from the left edge of a piece that it
    made or prevented. A merge hands the change on from its right part to its left
    part and to the merged piece, for later merges to pick up.
    """

    def size(piece: str) -> int:
        return len(piece.removesuffix(end))

    reach: dict[str, int] = {}
    for left, right in merges:
        far = size(left) + reach.get(right, size(right))
        for piece in (left, left + right):
            reach[piece] = max(reach.get(piece, size(piece)), far)
    return max(reach.values(), default=0)


class Transducer:
    """Encodes texts with one tokenizer file. Token ids are little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer: str):
        # Token ids of strings between white space, and of the words in them.
        self.strings: dict[bytes, bytes] = {}
        self.known: dict[str, bytes] = {}
        file = json.loads(tokenizer)
        model, self.library = file["model"], Tokenizer.from_str(tokenizer)
        self.end = model["end_of_word_suffix"]
        if not self.end:
            raise ValueError("the tokenizer's words have no ends, so white space may belong to its tokens")
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.ids = {token: np.array(i, "<u4").tobytes() for token, i in model["vocab"].items()}
        self.special = {t["content"]: np.array(t["id"], "<u4").tobytes() for t in file["added_tokens"]}
        self.specials = re.compile("|".join(f"({re.escape(t)})" for t in self.special) or "(?!)")
        self.lookahead = sufficient_lookahead(merges, self.end)
        self.window = 2 * self.lookahead + max(map(len, self.ids))

    def merged(self, pieces: list[str]) -> list[str]:
        """``pieces`` after all merges: of those that fit, the first in the list comes first, and from left to right."""
        rank, never = self.ranks.get, len(self.ranks)
        ranks = [rank(pair, never) for pair in zip(pieces, pieces[1:], strict=False)]
        ranks.append(never)
        while (lowest := min(ranks)) < never:
            at = ranks.index(lowest)
            both = pieces[at] + pieces.pop(at + 1)
            pieces[at] = both
            del ranks[at]
            if at:
                ranks[at - 1] = rank((pieces[at - 1], both), never)
            if at + 1 < len(pieces):
                ranks[at] = rank((both, pieces[at + 1]), never)
        return pieces

    def tokens(self, word: str) -> Iterator[str]:
        """The tokens of a word, each as soon as it is certain."""
        at = 0
        while at + self.window < len(word):
            certain = at + self.window - self.lookahead
            for token in self.merged([*word[at : at + self.window]]):
                if at + len(token) > certain:
                    break
                yield token
                at += len(token)
        yield from self.merged([*word[at:-1], word[-1] + self.end])

    def encoded(self, word: str) -> bytes:
        if word not in self.known:
            ids = b"".join(map(self.ids.__getitem__, self.tokens(word)))
            if len(word) > LONGEST_REMEMBERED:
                return ids
            self.known[word] = ids
        return self.known[word]

    def learn(self, strings: list[bytes]) -> dict[bytes, bytes]:
        """The token ids of strings without ASCII white space.

        Normalising and cutting into words is done for all of them at once. Where a string
        holds a special token or other white space, halving the list finds it.
        """
        text = b" ".join(strings).decode()
        special = self.specials.search(text)
        normal = self.library.normalizer.normalize_str(text)
        parts = normal.split(" ")
        if len(strings) > 1 and (special or len(parts) != len(strings)):
            half = len(strings) // 2
            return self.learn(strings[:half]) | self.learn(strings[half:])
        if special:
            whole = b"".join(
                self.special[part] if part in self.special else b"".join(self.learn([part.encode()]).values())
                for part in filter(None, self.specials.split(text))
            )
            return {strings[0]: whole}
        found, at, end = [[] for _ in strings], 0, len(parts[0])
        for word, (start, _) in self.library.pre_tokenizer.pre_tokenize_str(normal):
            while start >= end and at + 1 < len(strings):
                at += 1
                end += 1 + len(parts[at])
            found[at].append(self.encoded(word))
        return dict(zip(strings, map(b"".join, found), strict=True))

    def encode(self, text: bytes) -> bytes:
        """The token ids of a text."""
        strings = text.split()
        new = set(strings).difference(self.strings)
        if not new:
            return b"".join(map(self.strings.__getitem__, strings))
        if len(self.strings) > REMEMBERED:
            self.strings.clear()
            self.known.clear()
            new = set(strings)
        found = self.learn(list(new))
        self.strings |= {s: ids for s, ids in found.items() if len(s) <= LONGEST_REMEMBERED}
        return b"".join([found[s] if s in found else self.strings[s] for s in strings])


class Detokenizer:
    """Turns token ids back into text.

    ``written`` is the form in which the library shows tokens of a file without a
    decoder: each as it stands in the vocabulary, a space between them. The other
    form is readable: characters restored from their bytes, a space after each word.
    """

    def __init__(self, tokenizer: str, written: bool = True):
        file = json.loads(tokenizer)
        end = file["model"]["end_of_word_suffix"]
        vocabulary = {i: t for t, i in file["model"]["vocab"].items()} | {t["id"]: t["content"] for t in file["added_tokens"]}
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}

        def restored(token: str) -> bytes:
            return bytes(byte[c] for c in token.removesuffix(end)) + b" " * token.endswith(end)

        self.bytes = np.full(max(vocabulary) + 1, b"", object)
        for i, token in vocabulary.items():
            self.bytes[i] = f" {token}".encode() if written else restored(token)
        self.start = int(written)

    def bytes_of(self, ids: np.ndarray) -> Iterator[bytes]:
        """The UTF-8 text of token ids, piece by piece; a piece may end within a character."""
        for at in range(0, len(ids), TOKENS_AT_A_TIME):
            part = b"".join(self.bytes[ids[at : at + TOKENS_AT_A_TIME]].tolist())
            yield part if at else part[self.start :]

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """The text of token ids, piece by piece; what is kept between them is an unfinished character at most."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        yield from map(state.decode, self.bytes_of(ids))
        yield state.decode(b"", final=True)


@lru_cache(maxsize=1)
def coder(tokenizer: str) -> tuple[Transducer, Detokenizer]:
    """Both directions of a tokenizer file, built once for all tasks of a worker."""
    return Transducer(tokenizer), Detokenizer(tokenizer)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and the token ids of every whole text (``ids``, array of int), no special tokens added.

    Names of special tokens that stand in a text become these tokens. A null text
    has no tokens, nor has one of white space. Repeated rows stay repeated; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer, _ = coder(shared.value)
        for ids, texts in rows_of(batches):
            tokens = [np.frombuffer(transducer.encode(t), "<u4").astype(np.int32) for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(tokens, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return id_and_bytes(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """What encoding every whole text and decoding it again gives, as digests.

    ``doc_id``, ``n_tokens``, ``ids_sha256`` of the ids as little-endian unsigned
    32-bit integers and ``decoded_sha256`` of the decoded text, in the form in which
    the library shows tokens. Texts are treated as in ``encode_documents``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))

    def there_and_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer, detokenizer = coder(shared.value)
        for ids, texts in rows_of(batches):
            rows = []
            for text in texts:
                tokens, decoded = transducer.encode(text), sha256()
                for part in detokenizer.bytes_of(np.frombuffer(tokens, "<u4")):
                    decoded.update(part)
                rows.append((len(tokens) // 4, sha256(tokens).hexdigest(), decoded.hexdigest()))
            counts, digests, decodings = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(counts, pa.int64()), pa.array(digests), pa.array(decodings)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return id_and_bytes(docs).mapInArrow(there_and_back, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
