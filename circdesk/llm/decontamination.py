"""Finds passages of test items in training documents, also edited or paraphrased ones.

Documents are aligned with items by local (Smith-Waterman) alignment; an
alignment's share of the item's own score tells how much of the item the
document gives away.  Two upper bounds of that score, from the item's words that
stand close together and from those in the item's order, spare most alignments.
They never rule out a passage that scores enough, however common its words are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circdesk.llm.hashing import Words, slices, words_of

MATCH, OTHER, GAP = 2, -1, -1
# Items searched for in one pass over the documents; it bounds what is broadcast.
BLOCK_ITEMS = 20_000
# Items and words compared at a time; they bound a task's memory.
GROUP_ITEMS, PART_WORDS = 256, 1 << 14


class Items(NamedTuple):
    """A block of items; each group has its different words in order, where a word's items begin, and these items."""

    words: list[np.ndarray]
    ids: list[int | None]
    groups: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def index_items(items: list[tuple[int | None, str | None]]) -> Items:
    """Hash and index the items' words; items without words are left out."""
    words = words_of([text for _, text in items])
    own = [(i, words.hashes[a:b]) for (i, _), a, b in zip(items, words.first[:-1], words.first[1:]) if a < b]
    groups = []
    for at in range(0, len(own), GROUP_ITEMS):
        different = [np.unique(w) for _, w in own[at : at + GROUP_ITEMS]]
        hashes = np.concatenate(different)
        order = np.argsort(hashes, kind="stable")
        known, first = np.unique(hashes[order], return_index=True)
        groups.append((known, np.append(first, len(hashes)), np.repeat(np.arange(len(different), dtype=np.int16), [len(w) for w in different])[order]))
    return Items([w for _, w in own], [i for i, _ in own], groups)


def _longest(size: np.ndarray | int, least: float) -> np.ndarray:
    """Words of the longest passage that can score ``least``: all of the item's, and as many others as the score allows."""
    return size + np.ceil(MATCH * size * (1 - least) / -GAP).astype(np.int64)


def _possible_ends(hashes: np.ndarray, items: Items, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """Items, and the words at which a passage of theirs may end: matches less the words between them score enough."""
    for number, (known, first, item) in enumerate(items.groups):
        sizes = np.array([len(w) for w in items.words[number * GROUP_ITEMS : (number + 1) * GROUP_ITEMS]])
        before, found = int(_longest(sizes, least).max()), []
        for at in range(0, len(hashes), PART_WORDS):
            begin = max(0, at - before)
            part = hashes[begin : at + PART_WORDS]
            word = np.minimum(np.searchsorted(known, part), len(known) - 1)
            place = np.flatnonzero(known[word] == part)
            word, place = word[place], place.astype(np.int32)
            n = first[word + 1] - first[word]
            entry = np.arange(n.sum(), dtype=np.int32)
            own = item[np.repeat((first[word] - np.cumsum(n) + n).astype(np.int32), n) + entry]
            order = np.argsort(own, kind="stable")
            counts = np.bincount(own, minlength=len(sizes))
            # Each item's sums lie below those of the item before, so the running minimum starts anew.
            lower = (MATCH - GAP) * (np.cumsum(counts) - counts) + np.arange(len(sizes)) * (4 * len(part) + 4)
            place = np.repeat(place, n)[order]
            total = (MATCH - GAP) * entry + GAP * place - np.repeat(lower.astype(np.int32), counts)
            total -= np.minimum.accumulate(total)
            needed = np.ceil(MATCH * least * sizes - MATCH).astype(np.int32)
            enough = np.flatnonzero(total >= np.repeat(needed, counts))
            enough = enough[place[enough] + begin >= at]
            found.append((own[order[enough]], place[enough].astype(np.int64) + begin))
        own, ends = (np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, np.int64),) * 2
        order = np.argsort(own, kind="stable")
        own, ends = own[order], ends[order]
        for run in np.split(np.arange(len(own)), np.flatnonzero(np.diff(own)) + 1):
            if len(run):
                yield number * GROUP_ITEMS + int(own[run[0]]), ends[run]


def places_of(item: np.ndarray) -> dict[int, int]:
    """A bit for each place of each word."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    return places


def common_words(places: dict[int, int], size: int, passage: np.ndarray) -> int:
    """Length of the longest common subsequence of a passage and an item of ``size`` words."""
    full = open_ = (1 << size) - 1
    for at in filter(None, map(places.get, passage.tolist())):
        taken = open_ & at
        open_ = (open_ + taken | open_ - taken) & full
    return size - open_.bit_count()


def align(item: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment up to each word of the passage: its share of the item's own score, and its first word."""
    steps = -GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, dtype=np.int64)
    start = np.arange(len(passage) + 1)
    best, begin = row, start
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH, OTHER)
        above = row[1:] + GAP
        new = np.maximum(np.maximum(diagonal, above), 0)
        new_start = np.where(new == 0, np.arange(1, len(passage) + 1), np.where(diagonal >= above, start[:-1], start[1:]))
        # Gaps along the passage: the best of all cells to the left, less a gap for each step.
        shifted = np.concatenate([[0], new]) + steps
        top = np.maximum.accumulate(shifted)
        source = np.maximum.accumulate(np.where(shifted == top, np.arange(len(top)), 0))
        row = top - steps
        start = np.concatenate([[0], new_start])[source]
        best, begin = np.where(row > best, row, best), np.where(row > best, start, begin)
    return best[1:] / (MATCH * len(item)), begin[1:]


def copies_in(item: np.ndarray, own: np.ndarray, least: float) -> Iterator[tuple[float, int, int]]:
    """``score, first word, last word + 1`` of all passages that score ``least``, the best of those that overlap."""
    todo = [(0, len(own))]
    while todo:
        from_, to = todo.pop()
        score, first = align(item, own[from_:to])
        ends = np.flatnonzero((score >= least) & (score > 0))
        free = np.ones(to - from_, dtype=bool)
        for end in ends[np.argsort(-score[ends], kind="stable")].tolist():
            if free[first[end] : end + 1].all():
                free[first[end] : end + 1] = False
                yield float(score[end]), from_ + int(first[end]), from_ + end + 1
        # What is left may hold a passage whose best alignment ran into a better one.
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]])))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if np.searchsorted(ends, a) < np.searchsorted(ends, b):
                todo.append((from_ + a, from_ + b))


def _batches(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def passages_in(words: Words, items: Items, least: float) -> Iterator[tuple[int, int, float, int, int]]:
    """``text, item, score, first word, last word + 1`` of each passage in the texts."""
    for item, ends in _possible_ends(words.hashes, items, least):
        own = items.words[item]
        places, longest = places_of(own), int(_longest(len(own), least))
        text = np.searchsorted(words.first, ends, side="right") - 1
        for run in np.split(np.arange(len(ends)), np.flatnonzero((np.diff(text) != 0) | (np.diff(ends) >= longest)) + 1):
            k = int(text[run[0]])
            from_, to = max(int(words.first[k]), int(ends[run[0]]) + 1 - longest), int(ends[run[-1]]) + 1
            if common_words(places, len(own), words.hashes[from_:to]) >= least * len(own):
                for score, first, last in copies_in(own, words.hashes[from_:to], least):
                    yield k, item, score, from_ + first, from_ + last


def find_contamination(documents: DataFrame, items: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id, item_id, score, start, end`` for each passage that scores ``least`` or more.

    ``score`` is 1 for a full copy; ``start`` and ``end`` (exclusive) are code
    points of the text.  Items are matched in blocks of ``BLOCK_ITEMS``, each
    against all documents.  Null or empty texts and items match nothing;
    repeated rows are reported each, and repeated items once.
    """
    spark = documents.sparkSession
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").distinct()
    blocks = max(1, math.ceil(items.count() / BLOCK_ITEMS))
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])
    results = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(index_items([tuple(r) for r in own.collect()]))

        def find(batches: Iterator[pa.RecordBatch], shared=shared):
            items = shared.value
            for part in slices(batches):
                words, rows = words_of(part["text"].to_pylist()), []
                for k, item, score, first, last in passages_in(words, items, least):
                    start = len(words.data[words.text_starts[k] : words.starts[first]].decode("utf-8", "surrogatepass"))
                    size = len(words.data[words.starts[first] : words.ends[last - 1]].decode("utf-8", "surrogatepass"))
                    rows.append((part["doc_id"][k].as_py(), items.ids[item], score, start, start + size))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

        results.append(_batches(documents).mapInArrow(find, "doc_id long, item_id long, score double, start long, end long"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
