"""Packing tokenised documents into fixed-length sequences.

Documents are cut into pieces of at most one sequence.  The histogram of piece
lengths is packed first, shortest pack first: lengths are placed longest first,
each into the open packs with the least in them, and packs with the same
content are one pattern with a count.  The patterns are then joined back to the
pieces by each piece's rank within its length, so the packing itself costs the
same for a thousand documents as for a billion.
"""

from __future__ import annotations

import heapq
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circdesk.config import checkpointed
from circdesk.llm.hashing import slices

# Characters that Python's split() takes for white space and the tokenizers' patterns do not.
_ONLY_PYTHON_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")
_KEPT_WORDS = 800_000
# A run of these at the end of a word is split off as one token's text.
_MARKS = ".,;:!?#$%&*|()-"
# Letters whose lower case depends on their place or takes two characters.
_ODD_CASE = re.compile("[\u03a3\u0130]")
# Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordIds(dict):
    """Token ids of words as bytes, for a byte-level tokenizer that lower-cases and splits at white space.

    Words of letters go straight to the tokenizer's model; any other word goes
    through the whole tokenizer.  Each word is encoded once while it is kept.
    """

    def __init__(self, tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            lower = word.lower()
            if not word.isascii():
                if _ODD_CASE.search(word) or not unicodedata.is_normalized("NFC", word):
                    return self.setdefault(word, self.whole(word))
                lower = lower.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = array("I", [t.id for t in self.model.tokenize(lower)]).tobytes()
        else:
            letters = word.rstrip(_MARKS)
            if letters.isalpha() and len(letters) < len(word):
                ids = self[letters] + self[word[len(letters) :]]
            else:
                ids = self.whole(word)
        self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def of(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of a text."""
        if len(self) > _KEPT_WORDS:
            self.clear()
        words = [text] if any(c in text for c in _ONLY_PYTHON_SPACE) else text.split()
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordIds:
    """One per Python worker, so that later tasks find the words of earlier ones."""
    from tokenizers import Tokenizer

    return WordIds(Tokenizer.from_str(tokenizer_json))


def token_pieces(documents: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenise whole texts, add ``end_id`` and cut every ``capacity`` ids.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens`` per piece.  A null
    text has the end id alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")])
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]):
        ids_of = _word_ids(shared.value).of
        for part in slices(batches):
            rows = []
            for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                ids = ids_of(text or "") + end
                total = len(ids) // 4
                for at in range(0, total, capacity):
                    piece = ids[4 * at : 4 * (at + capacity)]
                    rows.append((doc, at, len(piece) // 4, zlib.crc32(piece), total))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    )


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Patterns ``(count, lengths)`` that hold every length of the histogram, shortest pack first."""
    open_packs: dict[int, list[tuple[int, tuple]]] = {}
    fills: list[int] = []

    def put(fill: int, count: int, content: tuple) -> None:
        if fill not in open_packs:
            open_packs[fill] = []
            heapq.heappush(fills, fill)
        open_packs[fill].append((count, content))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            while fills and not open_packs[fills[0]]:
                del open_packs[heapq.heappop(fills)]
            if fills and fills[0] + length <= capacity:
                fill = fills[0]
                count, content = open_packs[fill].pop()
                # As many of this length as the packs take, spread evenly over them.
                each = max(1, min((capacity - fill) // length, left // count))
                used = min(count, left)
                if used < count:
                    open_packs[fill].append((count - used, content))
                put(fill + each * length, used, (content, length, each))
                left -= used * each
            else:
                each = 1
                put(length, left, ((), length, each))
                left = 0
    patterns = []
    for packs in open_packs.values():
        for count, content in packs:
            lengths: list[int] = []
            while content:
                content, length, each = content
                lengths += [length] * each
            patterns.append((count, lengths[::-1]))
    return patterns


def pack_documents(documents: DataFrame, tokenizer_json: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """Place every token of every document in exactly one sequence of at most ``capacity`` tokens.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset`` per piece; ``start`` counts from the document's first token and
    ``offset`` from the sequence's.  Rows are packed one by one, so repeated
    rows and null ids are kept, and an empty table gives no pieces.
    """
    spark = documents.sparkSession
    # Tokenised once: the ranks below need the same rows each time they are read.
    pieces = checkpointed(token_pieces(documents, tokenizer_json, end_id, capacity), "pieces")
    # One length may hold most pieces, so ranks are counted in parts of a length and then shifted.
    parts = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(parts)))
    by_part = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = by_part.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    # At most ``capacity`` rows, whatever the number of documents.
    histogram = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    slots, sequences = [], 0
    for count, lengths in pack_histogram(histogram, capacity):
        at = 0
        for length in lengths:
            slots.append((length, count, sequences, at))
            at += length
        sequences += count
    table = pd.DataFrame(slots, columns=["length", "count", "sequence", "offset"], dtype="int64").sort_values(
        ["length", "sequence", "offset"], ignore_index=True
    )
    table["first"] = table.groupby("length")["count"].cumsum() - table["count"]
    # Slots follow the distinct lengths and what fits into a sequence, not the number of documents.
    shared = spark.sparkContext.broadcast({c: table[c].to_numpy() for c in ("length", "first", "sequence", "offset")})

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        slot = shared.value
        key = slot["length"] * (1 << 48) + slot["first"]
        at = np.searchsorted(key, length.to_numpy() * (1 << 48) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({
            "sequence_id": slot["sequence"][at] + rank.to_numpy() - slot["first"][at], "offset": slot["offset"][at],
        })

    within = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    return (
        pieces.withColumn("rank", F.row_number().over(within) - 1)
        .join(shifts, ["length", "part"])
        .withColumn("placed", place("length", F.col("rank") + F.col("shift")))
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "placed.sequence_id", "placed.offset")
    )
