"""Alignment of two tokenizers' tokens on the same text.

Both tokenizers cut at single spaces, so a text is aligned word by word, and a
word's alignment is remembered.  New words are encoded many at a time, as one
text.  A token may hold a part of a character only, so the bytes that the
tokens stand for tell where each ends.

The ids linked across the corpus show which tokens of the two vocabularies
stand for the same text ends.  Two tokens that end at the same byte end in the
same bytes, so one is a suffix of the other; the number of different pairs is
therefore bounded by the tokens' lengths, whatever the size of the corpus.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circdesk.config import checkpointed
from circdesk.llm.hashing import slices

_KEPT_WORDS = 250_000
_LONG_WORD = 100  # characters; longer words are not kept
# A space after anything but white space starts a new word, unless the text ends there.
_WORD_BREAK = re.compile(r"(?<=\S) (?!\Z)")
_LETTERS = [*range(33, 127), *range(161, 173), *range(174, 256)]
# The byte that each letter of a byte-level vocabulary stands for: printable Latin-1 itself, the others from U+0100 on.
BYTE_OF_LETTER = {chr(b): b for b in _LETTERS} | {
    chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in set(_LETTERS))
}


class Word(NamedTuple):
    """Alignment of one word: token counts, the groups as text, and the linked id pairs."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str  # each group ends in a semicolon
    pairs: bytes  # 64-bit integers: the first vocabulary's id times 2**32 plus the second's


class Tokens(NamedTuple):
    """Tokens of several words in a row: ids, the byte at which each ends, and where each word's begin."""

    ids: np.ndarray
    ends: np.ndarray
    first: np.ndarray


class Aligner(dict):
    """Alignments of words; a word that a tokenizer doesn't give back byte by byte has None."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.a = Tokenizer.from_str(tokenizer_json)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        special = {i: t.content.encode() for i, t in self.a.get_added_tokens_decoder().items()}
        vocabulary = {i: token for token, i in self.a.get_vocab().items()}
        self.older: dict[str, Word | None] = {}
        self.a_bytes = [
            special.get(i) or bytes(map(BYTE_OF_LETTER.__getitem__, vocabulary.get(i, ""))) for i in range(max(vocabulary) + 1)
        ]
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))
        ]
        # Each id as it is written within a group (even places) and at the end of its side of the group (odd places).
        written = [f"{i}{mark}" for n, end in ((len(self.a_bytes), "|"), (len(self.b_bytes), ";")) for i in range(n) for mark in (",", end)]
        self.written = np.array(written, dtype=object)
        self.written_chars = np.array(list(map(len, written)))

    def learn(self, words: list[str]) -> None:
        """Add words to the known ones."""
        # Many words are encoded as one text, but for long ones and those that might share a token with what follows them.
        alone = [w for w in words if len(w) > _LONG_WORD or w[-1].isspace() or "▁" in w]
        rest = list(set(words).difference(alone)) if alone else words
        for part in (*([w] for w in alone), *(rest[at : at + 500] for at in range(0, len(rest), 500))):
            self.learn_row(part)

    def learn_row(self, words: list[str]) -> None:
        """Add words that are encoded as one text; if a tokenizer doesn't give it back, its halves are tried."""
        row = " ".join(words)
        raw = b" " + row.encode()
        last = np.cumsum([len(w) + 1 for w in words] if row.isascii() else [len(w.encode()) + 1 for w in words])
        a = self.placed(self.a.encode(" " + row, add_special_tokens=False).ids, self.a_bytes, raw, last)
        b = self.placed(self.b.encode(row), self.b_bytes, raw, last)
        if a and b:
            self.update(zip(words, self.align(a, b)))
        elif len(words) == 1:
            self[words[0]] = None
        else:
            self.learn_row(words[: len(words) // 2])
            self.learn_row(words[len(words) // 2 :])

    @staticmethod
    def placed(ids: list[int], known: list[bytes], raw: bytes, last: np.ndarray) -> Tokens | None:
        """Where tokens end; None unless they are the text's bytes and one ends with each word (at ``last``)."""
        tokens = [known[i] for i in ids]
        if b"".join(tokens) != raw:
            return None
        ends = np.cumsum(list(map(len, tokens)))
        place = np.searchsorted(ends, last)
        return Tokens(np.array(ids), ends, np.concatenate([[0], place + 1])) if (ends[place] == last).all() else None

    def align(self, a: Tokens, b: Tokens) -> Iterator[Word]:
        """Cut the tokens into groups wherever a token of each side ends."""
        place = np.searchsorted(b.ends, a.ends)
        a_last = b.ends[place] == a.ends
        b_last = np.zeros(len(b.ids), dtype=bool)
        b_last[place[a_last]] = True
        pairs = ((a.ids[a_last] << 32) + b.ids[b_last]).astype("<i8").tobytes()
        # Groups are written one after the other, each with its A ids first.
        a_until, b_until = np.flatnonzero(a_last) + 1, np.concatenate([[0], np.flatnonzero(b_last) + 1])
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        order = np.empty(len(a.ids) + len(b.ids), dtype=np.int64)
        order[np.arange(len(a.ids)) + b_until[a_group]] = 2 * a.ids + a_last
        order[np.arange(len(b.ids)) + a_until[b_group]] = 2 * (len(self.a_bytes) + b.ids) + b_last
        text = "".join(self.written[order].tolist())
        cuts = np.concatenate([[0], np.cumsum(self.written_chars[order])])[a.first + b.first].tolist()
        groups = np.concatenate([[0], np.cumsum(a_last)])[a.first]
        codes = (8 * groups).tolist()
        return map(
            Word, *(np.diff(n).tolist() for n in (a.first, b.first, groups)),
            [text[i:j] for i, j in pairwise(cuts)], [pairs[i:j] for i, j in pairwise(codes)],
        )

    def texts(self, texts: list[str | None]) -> list[list[Word] | None]:
        """The aligned words of each text; None for a text without tokens."""
        split = [_WORD_BREAK.split(t) if t else [] for t in texts]
        new = {w for words in split for w in words if w not in self}
        if len(self) + len(new) > _KEPT_WORDS:
            # Words that still occur are taken over from the older ones, the others are forgotten the next time.
            self.older = dict(self)
            self.clear()
            new = {w for words in split for w in words}
        known = new & self.older.keys()
        self.update((w, self.older[w]) for w in known)
        gc.disable()  # thousands of small objects without cycles: looking for cycles among them takes a sixth of the time
        try:
            self.learn(list(new - known))
        finally:
            gc.enable()
        found = [list(map(self.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > _LONG_WORD:
                del self[word]
        return [None if not words or None in words else words for words in found]


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """One per Python worker, so that later tasks find the words of earlier ones."""
    return Aligner(tokenizer_json, piece_model)


def align_documents(documents: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and a piece model (B) on each whole text.

    Returns ``doc_id, n_a, n_b, n_groups, groups, pairs, counts``.  ``groups``
    lists the smallest runs of tokens that cover the same bytes, as in
    ``a1,a2|b1;a3|b2,b3``.  ``pairs`` are the different id pairs that end
    together (A's id times 2**32 plus B's), ``counts`` how often each does.
    Null and empty texts, and texts that a tokenizer doesn't give back byte by
    byte, have no tokens.  Repeated rows are kept, other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for part in slices(batches):
            sums, groups, pairs, counts = [], [], [], []
            for words in aligner.texts(part["text"].to_pylist()):
                n_a, n_b, n_groups, texts, codes = zip(*words) if words else ((), (), (), (), ())
                sums.append((sum(n_a), sum(n_b), sum(n_groups)))
                groups.append("".join(texts)[:-1])
                found = np.unique(np.frombuffer(b"".join(codes), dtype="<i8"), return_counts=True)
                pairs.append(found[0])
                counts.append(found[1])
            offsets = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
            lists = [
                pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(p), kind))
                for p, kind in ((pairs, pa.int64()), (counts, pa.int32()))
            ]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *(pa.array(c, pa.int64()) for c in zip(*sums)), pa.array(groups, pa.string()), *lists],
                names=["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "counts"],
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, counts array<int>"
    )


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs and counts of a batch, and where each row's begin."""
    sizes = batch["pairs"].value_lengths().to_numpy(zero_copy_only=False)
    return batch["pairs"].flatten().to_numpy(), batch["counts"].flatten().to_numpy(), np.cumsum([0, *sizes])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, links``: how often each id pair ends together in the whole corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, counts, _ = _flat(batch)
            found, place = np.unique(pairs, return_inverse=True)
            links = np.bincount(place, weights=counts, minlength=len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(links, pa.int64())], names=["pair", "links"])

    partial = aligned.select("pairs", "counts").mapInArrow(run, "pair long, links long")
    return partial.groupBy("pair").agg(F.sum("links").alias("links"))


def alignment_report(documents: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Per document: sizes and a digest of its alignment, and how usual its linked id pairs are in the corpus.

    ``n_best`` counts the links whose pair is the most frequent one of its B
    id, ties included; ``count_sum`` adds up the pairs' corpus-wide counts.
    """
    aligned = align_documents(documents, tokenizer_json, piece_model)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    # Aligned once: the corpus-wide counts come first, then each document is scored with them.
    stored = checkpointed(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    # At most one row for each token and each of its suffixes that is a token of the other vocabulary.
    table = pair_counts(stored).toArrow().sort_by("pair")
    pairs, links = table["pair"].to_numpy(), table["links"].to_numpy()
    ids = pairs & 0xFFFFFFFF
    highest = np.zeros(int(ids.max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(highest, ids, links)
    shared = documents.sparkSession.sparkContext.broadcast((pairs, links, links == highest[ids]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, links, best = shared.value
        for batch in batches:
            pairs, counts, first = _flat(batch)
            place = np.searchsorted(known, pairs)
            columns = [c for c in batch.schema.names if c not in ("pairs", "counts")]
            sums = []
            for values in (counts, counts * best[place], counts * links[place]):
                total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
                sums.append(pa.array(total[first[1:]] - total[first[:-1]], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), *sums], names=[*columns, "n_links", "n_best", "count_sum"]
            )

    result = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long"
    return stored.mapInArrow(run, result).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
