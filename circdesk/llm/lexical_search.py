"""Exact ranked search: the best documents for each item by weighted common terms.

A document's score for an item is an inner product of two sparse vectors, over
the terms of the items only.  Each task puts blocks of documents into ball
trees: a node holds the centroid of its documents and the largest distance from
it, and no document below it can score more than the centroid's product plus
that distance times the length of the item's vector.  Subtrees are searched
best first and left out as soon as an item has enough better documents.
Documents in the leaves are scored in whole numbers, so the result is exact.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circdesk.config import checkpointed
from circdesk.llm.hashing import slices

# Items searched for in one pass over the documents.
ITEMS = 500
_BLOCK = 4096
_LEAF = 48
# Lower-cases A-Z and turns all other ASCII characters but letters and digits into spaces.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, with A-Z lower-cased; a null text has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class Vocabulary(dict):
    """Numbers of known terms; -1 for any other."""

    def __missing__(self, term: bytes) -> int:
        return -1


def count_terms(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, n_terms, terms, times``: the length of each document, and how often it holds each known term."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part in slices(batches):
            found = [terms_of(text) for text in part["text"].to_pylist()]
            sizes = np.array([len(f) for f in found])
            numbers = np.fromiter(map(known.__getitem__, chain.from_iterable(found)), np.int64, sizes.sum())
            keys = np.repeat(np.arange(len(found)), sizes) * len(known) + numbers
            keys, times = np.unique(keys[numbers >= 0], return_counts=True)
            first = pa.array(np.searchsorted(keys, np.arange(len(found) + 1) * len(known)), pa.int32())
            lists = [
                pa.ListArray.from_arrays(first, pa.array(values, pa.int32())) for values in (keys % max(1, len(known)), times)
            ]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n_terms", "terms", "times"]
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_terms long, terms array<int>, times array<int>"
    )


class Rows(NamedTuple):
    """Sparse vectors, none of them empty: row i has the entries from first[i] to first[i + 1]."""

    ids: np.ndarray
    first: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.first)[rows]
        first = np.concatenate([[0], np.cumsum(sizes)])
        entries = np.arange(first[-1]) + np.repeat(self.first[rows] - first[:-1], sizes)
        return Rows(self.ids[rows], first, self.terms[entries], self.values[entries])

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * vector[self.terms], self.first[:-1])


class Node(NamedTuple):
    rows: Rows | None  # of a leaf
    children: tuple[int, int] | None


class BallTree:
    """Documents split in two again and again between two that lie far apart.

    Distances are measured with each term scaled by the root of its weight,
    and an item's vector is scaled the other way, which leaves products as
    they are and keeps frequent words from filling the balls.
    """

    def __init__(self, rows: Rows, scale: np.ndarray):
        self.scale = scale
        self.nodes: list[Node] = []
        self.centroids: list[np.ndarray] = []
        self.radii: list[float] = []
        self._add(rows)

    def _add(self, rows: Rows) -> int:
        n, size = len(self.nodes), len(rows.ids)
        scaled = rows._replace(values=rows.values * self.scale[rows.terms])
        centroid = np.bincount(rows.terms, weights=scaled.values, minlength=len(self.scale)) / size
        squares = np.add.reduceat(scaled.values**2, rows.first[:-1])
        centre = centroid @ centroid
        apart = squares - 2 * scaled.times(centroid) + centre
        # Rounding may make a distance too small, never by more than this.
        self.radii.append(math.sqrt(max(0.0, apart.max()) + 1e-9 * (squares.max() + centre)))
        self.centroids.append(centroid)
        self.nodes.append(Node(rows, None))
        if size > _LEAF:
            far = self._dense(scaled, int(apart.argmax()))
            other = self._dense(scaled, int((squares - 2 * scaled.times(far)).argmax()))
            order = np.argsort(scaled.times(far - other), kind="stable")
            halves = order[: size // 2], order[size // 2 :]
            self.nodes[n] = Node(None, tuple(self._add(rows.take(np.sort(half))) for half in halves))
        return n

    def _dense(self, rows: Rows, row: int) -> np.ndarray:
        vector = np.zeros(len(self.scale))
        entries = slice(rows.first[row], rows.first[row + 1])
        vector[rows.terms[entries]] = rows.values[entries]
        return vector

    def bounds(self, items: np.ndarray) -> np.ndarray:
        """For each node and item, a score that no document below the node exceeds."""
        scaled = items / self.scale
        highest = np.stack(self.centroids) @ scaled.T + np.outer(self.radii, np.sqrt((scaled**2).sum(axis=1)))
        return highest * (1 + 1e-9) + 1

    def search(self, bounds: np.ndarray, item: np.ndarray, best: list[tuple[int, float]], top: int) -> None:
        """Put better documents into ``best``, a heap of at most ``top`` scores and negative ids."""
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, n = heapq.heappop(waiting)
            least = best[0][0] if len(best) == top else 1
            if -bound < least:
                return
            rows, children = self.nodes[n]
            if children:
                for child in children:
                    heapq.heappush(waiting, (-bounds[child], child))
                continue
            scores = rows.times(item)
            for at in np.flatnonzero(scores >= least):
                found = int(scores[at]), -rows.ids[at]
                if len(best) < top:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


def _search_items(documents: DataFrame, items: list, top: int) -> DataFrame:
    """The best documents for a block of items, from each task's own best ones."""
    spark = documents.sparkSession
    wanted = [Counter(terms_of(item["text"])) for item in items]
    vocabulary = Vocabulary((term, n) for n, term in enumerate(sorted(set().union(*wanted))))
    counted = checkpointed(count_terms(documents, vocabulary), "terms")
    total, length = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # A row for each term of the items at most.
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array(
        [math.floor(1000 * math.log((2 * total + 2) / (2 * holding.get(n, 0) + 1))) for n in range(len(vocabulary))], dtype=np.int64
    )
    vectors = np.zeros((len(items), len(vocabulary)), dtype=np.int64)
    for row, terms in zip(vectors, wanted):
        for term, times in terms.items():
            row[vocabulary[term]] = times * weights[vocabulary[term]]
    shared = spark.sparkContext.broadcast((vectors, np.sqrt(np.maximum(weights, 1))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, scale = shared.value
        best: list[list] = [[] for _ in vectors]
        for batch in slices(batches, _BLOCK):
            sizes = batch["terms"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            used = np.flatnonzero(sizes)
            if not len(used):
                continue
            times = batch["times"].flatten().to_numpy().astype(np.int64)
            n = batch["n_terms"].to_numpy()
            longer = np.repeat(75 + 25 * n * total // length, sizes)
            # Of equal scores the smallest id comes first, and a missing id last.
            ids = batch["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
            rows = Rows(
                ids[used].astype(object), np.concatenate([[0], np.cumsum(sizes[used])]), batch["terms"].flatten().to_numpy(),
                1_000_000_000 * times // (1000 * times + 12 * longer),
            )
            tree = BallTree(rows, scale)
            for bounds, item, found in zip(tree.bounds(vectors).T, vectors, best):
                tree.search(bounds, item, found, top)
        found = [(item, -doc, score) for item, found in enumerate(best) for score, doc in found]
        item, doc, score = zip(*found) if found else ((), (), ())
        docs = [None if d == np.iinfo(np.int64).max else d for d in doc]
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), pa.array(docs, pa.int64()), pa.array(score, pa.int64())], names=["item", "doc_id", "score"]
        )

    found = counted.select("doc_id", "n_terms", "terms", "times").mapInArrow(run, "item int, doc_id long, score long")
    by_rank = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = spark.createDataFrame([(n, item["item_id"]) for n, item in enumerate(items)], "item int, item_id long")
    ranked = found.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search_documents(documents: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` highest-scoring documents for each item: ``item_id, rank, doc_id, score``.

    A term counts more the fewer documents hold it, and less in long documents
    and when it is repeated.  Only scores above 0 are ranked; equal scores go
    by ascending ``doc_id``.  Every row of ``items`` is an item of its own,
    also with a repeated id.  Null and empty texts match nothing.  Items reach
    the driver in blocks of ``ITEMS``, each with a pass over all documents.
    """
    found = documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in batched(items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator(), ITEMS):
        found = found.unionByName(_search_items(documents, list(block), top))
    return found
