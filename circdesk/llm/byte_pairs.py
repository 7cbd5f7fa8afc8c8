"""Byte-level BPE encoding in linear time, and decoding.

The usual encoder joins the two neighbours of lowest rank again and again.  This
one goes from left to right: it takes the longest token that starts at the
current byte and keeps it if the usual encoder would leave it and the token
before it side by side.  If not, it tries the next shorter token, or goes back
by one token.  A place that failed once is never tried again, so the work grows
with the length of the text, also within very long words.

Bytes are written as Latin-1 characters, so that the automaton finds tokens in
any bytes.  Distinct words are encoded once and remembered.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circdesk.llm.hashing import slices

# How texts are split into words; each word is encoded by itself.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_KEPT_WORDS = 500_000
_KEPT_PAIRS = 2_000_000


def read_ranks(text: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a token in Base64 and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in text.splitlines() if line)}


class BytePairEncoder:
    """Encodes words by a vocabulary's ranks.  Inside, tokens are numbered in the order of their merges, bytes first."""

    def __init__(self, ranks: dict[bytes, int]):
        order = sorted(ranks, key=lambda token: (len(token) > 1, ranks[token]))
        self.words = [token.decode("latin-1") for token in order]
        self.ranks = [ranks[token] for token in order]
        self.number = {word: n for n, word in enumerate(self.words)}
        self.bytes = sum(len(word) == 1 for word in self.words)
        self.halves: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        self.tokens = ahocorasick.Automaton()
        for n, word in enumerate(self.words):
            # A token that no merge leads to is only used for a word that equals it.
            if n < self.bytes or self._add_merge(n, word):
                self.tokens.add_word(word, n)
        self.tokens.make_automaton()
        self.shorter_tokens: dict[int, int | None] = {}
        self.known_pairs: dict[tuple[int, int], bool] = {}

    def _reachable(self, word: str, before: int) -> int | None:
        n = self.number.get(word)
        return n if n is not None and n < before and (n < self.bytes or n in self.halves) else None

    def _add_merge(self, n: int, word: str) -> bool:
        for cut in range(len(word) - 1, 0, -1):
            left, right = self._reachable(word[:cut], n), self._reachable(word[cut:], n)
            if left is not None and right is not None and self.stay_apart(left, right):
                self.merges[left, right] = n
                self.halves[n] = left, right
                return True
        return False

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins two neighbouring tokens, or parts of them, across their border.

        Goes back in time: the token merged last is split, and what then meets
        at the border must not have a merge that comes before that one.
        """
        before = len(self.words)
        while self.merges.get((left, right), before) >= before:
            if left < self.bytes and right < self.bytes:
                return True
            if left > right:
                before, left = left, self.halves[left][1]
            else:  # of equal merges, the one further left comes first
                before, right = right + 1, self.halves[right][0]
        return False

    def compatible(self, left: int, right: int) -> bool:
        known = self.known_pairs.get((left, right))
        if known is None:
            if len(self.known_pairs) > _KEPT_PAIRS:
                self.known_pairs.clear()
            known = self.known_pairs[left, right] = self.stay_apart(left, right)
        return known

    def shorter(self, token: int) -> int | None:
        """The longest token that a token begins with, other than itself."""
        if token not in self.shorter_tokens:
            word = self.words[token]
            prefixes = (self._reachable(word[:cut], len(self.words)) for cut in range(len(word) - 1, 0, -1))
            self.shorter_tokens[token] = next((p for p in prefixes if p is not None), None)
        return self.shorter_tokens[token]

    def encode(self, word: str) -> list[int]:
        """Ranks of the tokens of a word, given as its bytes in Latin-1."""
        if word in self.number:
            return [self.ranks[self.number[word]]]
        found: list[int] = []
        failed = bytearray(len(word) + 1)
        at, token = 0, None
        while at < len(word):
            if token is None:
                token = next(self.tokens.iter_long(word, at))[1]
            while token is not None:
                end = at + len(self.words[token])
                if not failed[end] and (not found or self.compatible(found[-1], token)):
                    break
                token = self.shorter(token)
            if token is None:
                failed[at] = 1
                token = found.pop()
                at -= len(self.words[token])
            else:
                found.append(token)
                at, token = end, None
        return [self.ranks[n] for n in found]


class TextEncoder(dict):
    """Token ids of whole texts; keeps the ids of the words it has met, as little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.encoder = BytePairEncoder(ranks)
        self.words_of = regex.compile(split).findall
        # Characters that the two libraries' Unicode tables class differently, as one library is newer.
        characters = "".join(map(chr, (*range(128, 0xD800), *range(0xE000, 0x110000))))
        single = {bytes([b]): b for b in range(256)}
        self.disputed = set()
        classes = []
        for name in (r"\p{L}", r"\p{N}"):
            counted = tiktoken.Encoding("class", pat_str=name, mergeable_ranks=single, special_tokens={})
            members = bytes(counted.encode_ordinary(characters)).decode()
            self.disputed |= set(regex.findall(name, characters)) ^ set(members)
            classes.append(members)
        letters, numbers = (set(c) for c in classes)
        self.stand_ins = {ord(c): "é" if c in letters else "²" if c in numbers else "§" for c in self.disputed}

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encoder.encode(word.encode().decode("latin-1")), dtype="<i4").tobytes()
        if len(word) < 100:
            if len(self) > _KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        words = self.words_of(text)
        if not text.isascii() and not self.disputed.isdisjoint(text):
            # Split a text of the same length whose characters both tables agree on.
            ends = np.cumsum([0, *map(len, self.words_of(text.translate(self.stand_ins)))]).tolist()
            words = [text[a:b] for a, b in zip(ends, ends[1:])]
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _text_encoder(ranks_text: str, split: str) -> TextEncoder:
    """One per Python worker, so that later tasks find the words of earlier ones."""
    return TextEncoder(read_ranks(ranks_text), split)


def encode_documents(documents: DataFrame, ranks_text: str, split: str = SPLIT) -> DataFrame:
    """``doc_id, ids``: the token ids of each whole text, as an array of integers.

    ``ranks_text`` is the content of a vocabulary's rank file.  Null and empty
    texts have no ids; repeated rows are kept; other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks_text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _text_encoder(shared.value, split)
        for part in slices(batches):
            ids = [encoder.ids(text) if text else b"" for text in part["text"].to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)]) // 4
            values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
            arrays = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([part["doc_id"], arrays], names=["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids array<int>"
    )


def decoder(spark: SparkSession, ranks_text: str) -> Callable[[Column | str], Column]:
    """A column function from token ids to the bytes they stand for."""
    shared = spark.sparkContext.broadcast(ranks_text)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        token = _tokens(shared.value)
        texts = []
        for at in range(0, len(ids), 200):
            texts += [None if i is None else b"".join(map(token.__getitem__, i)) for i in ids.slice(at, 200).to_pylist()]
        return pa.array(texts, pa.binary())

    return decode


@lru_cache(maxsize=1)
def _tokens(ranks_text: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(ranks_text).items()}


def encoding_report(documents: DataFrame, ranks_text: str) -> DataFrame:
    """Per document: number of token ids, and digests of the ids and of the bytes decoded from them."""
    decode = decoder(documents.sparkSession, ranks_text)
    return encode_documents(documents, ranks_text).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )
