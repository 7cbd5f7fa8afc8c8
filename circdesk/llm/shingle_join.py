"""Similarity join of documents on their sets of word shingles.

Two documents link when the Jaccard similarity of their sets reaches a
threshold.  Exact copies of a set are joined once, as one class.  Classes that
agree on one of many groups of minimum hashes form families; within a family,
tiles of two size bands are compared: a hashed parity bitmap of each set bounds
every overlap from above by counting bits, and pairs that could reach the
threshold have their sorted arrays intersected.

The groups of minimum hashes are chosen so that a pair just at the threshold
shares none with a probability of ``MISS`` at most.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circdesk.config import checkpointed
from circdesk.llm.graph import connected_components
from circdesk.llm.hashing import mix, ngrams, slices, words_of

MISS = 1e-10
_ROWS = 4  # minimum hashes in a group
# Shingles in one side of a tile: about 16 MB of hashes.
TILE_SHINGLES = 2_000_000


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct n-word shingles; fewer words make one shingle, no words none."""
    return np.unique(ngrams(words, min(n, len(words)))) if len(words) else np.empty(0, np.uint64)


def _set_key(own: np.ndarray) -> bytes:
    return hashlib.blake2b(own.tobytes(), digest_size=16).digest()


def shingle_sets(documents: DataFrame, n: int, threshold: float) -> DataFrame:
    """``doc_id, n_shingles, set_key, groups``: the size and identity of each set and its minimum-hash groups."""
    count = math.ceil(math.log(MISS) / math.log(1 - threshold**_ROWS))
    factors = np.random.default_rng(11).integers(0, 1 << 63, (count, _ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    names = np.arange(1, count + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)

    def groups_of(own: np.ndarray) -> np.ndarray:
        least = np.full(count * _ROWS, np.iinfo(np.uint64).max)
        for at in range(0, len(own), 512):
            np.minimum(least, np.multiply.outer(own[at : at + 512], factors.ravel()).min(axis=0), out=least)
        out = names[:, 0].copy()
        for row in range(_ROWS):
            out = mix(out ^ least.reshape(count, _ROWS)[:, row])
        return out.view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]):
        for part in slices(batches):
            words = words_of(part["text"].to_pylist())
            sizes, keys, groups = [], [], []
            for a, b in zip(words.first[:-1], words.first[1:]):
                own = shingles(words.hashes[a:b], n)
                sizes.append(len(own))
                keys.append(_set_key(own) if len(own) else None)
                groups.append(groups_of(own) if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(groups, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "groups"],
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, groups array<long>"
    )


def linked_in_tile(left: list[np.ndarray], right: list[np.ndarray] | None, threshold: float) -> Iterator[tuple[int, int]]:
    """Pairs at or above the threshold that join what was apart; ``right`` None compares ``left`` with itself.

    Sets are sorted arrays; indexes into ``right`` go on from those of ``left``.
    Pairs already connected are left out, so every component of the tile's link
    graph comes back as a tree.
    """
    sets = left + (right or [])
    sizes = np.array([len(s) for s in sets])
    n_bits = 1 << max(8, int(4 * sizes.mean()).bit_length())
    bitmaps = np.zeros((len(sets), n_bits // 64), dtype=np.uint64)
    for i, own in enumerate(sets):
        flips = np.bincount((own >> np.uint64(17)).astype(np.int64) & (n_bits - 1), minlength=n_bits) & 1
        bitmaps[i] = np.packbits(flips.astype(np.uint8)).view(np.uint64)
    group = np.arange(len(sets))
    rest = np.arange(len(left), len(sets)) if right is not None else np.arange(len(sets))
    for i in range(len(left)):
        others = rest if right is not None else rest[i + 1 :]
        small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[(group[others] != group[i]) & (small >= threshold * large - 1e-9)]
        if not len(others):
            continue
        # Each differing bit is at least one shingle in one set alone.
        apart = np.bitwise_count(bitmaps[others] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
        total = sizes[others] + sizes[i]
        for j in others[(total - apart) >= threshold * (total + apart) - 1e-9]:
            if group[j] == group[i]:
                continue
            at = np.searchsorted(sets[j], sets[i])
            at[at == len(sets[j])] = 0
            overlap = int((sets[j][at] == sets[i]).sum())
            if overlap >= threshold * (sizes[i] + sizes[j] - overlap) - 1e-9:
                group[group == group[j]] = group[i]
                yield i, int(j)


def _tiles(members: DataFrame, threshold: float) -> DataFrame:
    """Give each member (``family, set_key, n_shingles``) the tiles it takes part in, and its side there."""
    members = members.withColumn("band", F.floor(F.log("n_shingles") / F.lit(-math.log(threshold))).cast("int"))
    cuts = members.groupBy("family", "band").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int").alias("cuts"))
    near = cuts
    for name, step in (("before", -1), ("after", 1)):
        other = cuts.select("family", (F.col("band") - step).alias("band"), F.col("cuts").alias(name))
        near = near.join(other, ["family", "band"], "left")
    own = F.pmod(F.xxhash64("set_key"), F.col("cuts")).cast("int")

    def tile(band, left, next_band, right, side):
        return F.struct(band.alias("band"), left.alias("left"), F.lit(next_band).alias("next"), right.alias("right"), F.lit(side).alias("side"))

    band = F.col("band")
    # Within the band: blocks i <= j.  Across: every block of a band with every block of the next.
    inside = F.transform(
        F.sequence(F.lit(0), F.col("cuts") - 1),
        lambda x: tile(band, F.least(x, own), False, F.greatest(x, own), 0).withField("side", (own > x).cast("int")),
    )
    after = F.when(F.col("after") > 0, F.transform(F.sequence(F.lit(0), F.col("after") - 1), lambda x: tile(band, own, True, x, 0)))
    before = F.when(F.col("before") > 0, F.transform(F.sequence(F.lit(0), F.col("before") - 1), lambda x: tile(band - 1, x, True, own, 1)))
    none = F.array().cast("array<struct<band:int,left:int,next:boolean,right:int,side:int>>")
    return (
        members.join(near, ["family", "band"])
        .select("family", "set_key", F.explode(F.concat(inside, F.coalesce(after, none), F.coalesce(before, none))).alias("tile"))
        .select("family", "set_key", "tile.*")
    )


def shingle_links(documents: DataFrame, sets: DataFrame, n: int, threshold: float) -> DataFrame:
    """``a, b``: set keys joined by links, as a forest of each tile's links.

    ``sets`` is the stored result of ``shingle_sets`` for the same documents.
    """
    classes = sets.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("groups").alias("groups")
    )
    in_groups = classes.select("set_key", F.explode("groups").alias("group"))
    leaders = in_groups.groupBy("group").agg(F.min("set_key").alias("leader"), F.count("*").alias("n")).where("n > 1")
    near = in_groups.join(leaders, "group").select(F.col("set_key").alias("a"), F.col("leader").alias("b"))
    families = connected_components(near)
    members = checkpointed(
        classes.drop("groups").join(families.select(F.col("node").alias("set_key"), F.col("component").alias("family")), "set_key"),
        "families",
    )
    tiles = _tiles(members, threshold).join(members.select("set_key", "doc_id"), "set_key")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def compare(table: pa.Table) -> pa.Table:
        found: dict[int, dict[bytes, np.ndarray]] = {0: {}, 1: {}}
        for part in slices(table.select(["set_key", "side", "text"]).to_batches()):
            words = words_of(part["text"].to_pylist())
            for k, (key, side) in enumerate(zip(part["set_key"].to_pylist(), part["side"].to_pylist())):
                own = shingles(words.hashes[words.first[k] : words.first[k + 1]], n)
                if key not in found[side] and _set_key(own) == key:  # a repeated doc_id brings other texts too
                    found[side][key] = own
        keys = [*found[0], *found[1]]
        pairs = list(linked_in_tile(list(found[0].values()), list(found[1].values()) or None, threshold)) if keys else []
        return pa.table({"a": pa.array([keys[i] for i, _ in pairs], pa.binary()), "b": pa.array([keys[j] for _, j in pairs], pa.binary())})

    return texts.join(tiles, "doc_id").groupBy("family", "band", "left", "next", "right").applyInArrow(compare, "a binary, b binary")


def near_duplicates(documents: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row: the smallest id reachable over links, itself included.

    Words are runs without white space, A-Z in lower case.  A text with fewer
    than ``n`` words has them all as its one shingle; a null text or one
    without words has no shingles and no links.  Every row is a document, also
    where ids repeat or are null.
    """
    sets = checkpointed(shingle_sets(documents, n, threshold), "shingle-sets")
    component = connected_components(shingle_links(documents, sets, n, threshold))
    classes = (
        sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("least"))
        .join(component.withColumnRenamed("node", "set_key"), "set_key", "left")
        .withColumn("component", F.coalesce("component", "set_key"))
    )
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(least, "component").select("set_key", "component_id")
    return sets.drop("groups").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
