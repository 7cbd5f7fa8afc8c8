"""Removal of byte strings that occur more than once in a collection, by sorting suffixes.

A text has too many suffixes to sort them all, so each string of ``LENGTH``
bytes is represented by the suffix at its anchor: the position within it whose
next ``CORE`` bytes hash lowest.  Equal strings have equal anchors, and
neighbouring strings mostly share one.

Suffixes at anchors are dealt over tasks by ranges of their leading bytes, with
splitters that Spark samples, and each range is sorted by multikey quicksort.
Neighbours with equal surroundings settle nearly all strings at once.  The rest
(a string that ends near a difference, or a suffix at the boundary of a range)
is compared string by string with all others at the same suffix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circdesk.config import checkpointed
from circdesk.llm.hashing import mix, powers, slices

LENGTH, CORE = 200, 100
_SPREAD = LENGTH - CORE + 1  # places for the anchor of a string
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.uint64((1 << 21) - 1)
BLOCK = 1 << 20  # strings handled at a time, so that memory doesn't follow a text's length


def _hashes(raw: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of raw[first:last], alike wherever the bytes stand."""
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[raw] * powers(_BASE, len(raw))[: len(raw)], out=total[1:])
    return mix((total[last] - total[first]) * powers(_INVERSE, len(raw))[first])


def string_hashes(raw: np.ndarray) -> np.ndarray:
    """Hash of the string that starts at each byte."""
    first = np.arange(len(raw) - LENGTH + 1)
    return _hashes(raw, first, first + LENGTH)


def anchored_runs(raw: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings with one anchor: suffix key, hash of the surroundings, first and last start.

    The suffix key is the suffix's first three bytes, then a hash of its first
    ``CORE`` bytes.
    """
    for at in range(0, len(raw) - LENGTH + 1, BLOCK):
        own = raw[at : at + BLOCK + LENGTH - 1]
        starts = np.arange(len(own) - CORE + 1)
        core = _hashes(own, starts, starts + CORE)
        ranked = (core & ~_PLACE) | starts.astype(np.uint64)
        # Lowest of each _SPREAD neighbours: the tail of one row of _SPREAD and the head of the next.
        table = np.full(-(-len(ranked) // _SPREAD) * _SPREAD, np.iinfo(np.uint64).max)
        table[: len(ranked)] = ranked
        table = table.reshape(-1, _SPREAD)
        head = np.minimum.accumulate(table, axis=1).ravel()
        tail = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(own) - LENGTH + 1
        anchor = (np.minimum(tail[:n], head[_SPREAD - 1 : _SPREAD - 1 + n]) & _PLACE).astype(np.int64)
        cut = np.flatnonzero(np.diff(anchor)) + 1
        first, last = np.concatenate([[0], cut]), np.concatenate([cut - 1, [n - 1]])
        place = anchor[first]
        around = mix(_hashes(own, first, last + LENGTH) + (place - first).astype(np.uint64) * np.uint64(_BASE) + (last - first).astype(np.uint64))
        leading = own[place].astype(np.uint64) << np.uint64(56) | own[place + 1].astype(np.uint64) << np.uint64(48) | own[place + 2].astype(np.uint64) << np.uint64(40)
        suffix = leading | core[place] >> np.uint64(24)
        yield suffix.view(np.int64), around.view(np.int64), first + at, last + at


def multikey_quicksort(keys: list[np.ndarray], rows: np.ndarray | None = None, depth: int = 0) -> np.ndarray:
    """Order of rows by several keys: three-way splits by one key, and equal rows go on with the next."""
    rows = np.arange(len(keys[0])) if rows is None else rows
    if depth == len(keys) or len(rows) < 2:
        return rows
    own = keys[depth][rows]
    if len(rows) <= 4096:
        return rows[np.lexsort([key[rows] for key in reversed(keys[depth:])])]
    pivot = np.partition(own[:: max(1, len(own) // 1001)], -(-min(len(own), 1001) // 2) - 1)[-(-min(len(own), 1001) // 2) - 1]
    return np.concatenate([
        multikey_quicksort(keys, rows[own < pivot], depth), multikey_quicksort(keys, rows[own == pivot], depth + 1),
        multikey_quicksort(keys, rows[own > pivot], depth),
    ])


def _settled(suffix: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted runs: whether all strings of a run occur twice, and whether to compare the run's text.

    The first and last suffix of a range may go on in the ranges beside it.
    """
    n = len(suffix)
    new_suffix = np.concatenate([[True], suffix[1:] != suffix[:-1]])
    new_around = new_suffix | np.concatenate([[True], around[1:] != around[:-1]])
    group, variant = np.cumsum(new_suffix) - 1, np.cumsum(new_around) - 1
    twice = np.bincount(variant)[variant] > 1
    variants = np.bincount(group[new_around])[group]
    edge = (group == 0) | (group == group[-1]) if n else np.zeros(0, bool)
    # One run stands for all with the same surroundings.
    return twice, new_around & ((variants > 1) | edge)


_ROW = "k1 long, k2 int, first int, last int"


def _with_keys(documents: DataFrame) -> DataFrame:
    """Keys that only rows with equal id and text share; such rows also share their repeated strings."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    documents = documents.select(F.col("doc_id").cast("long"), text.alias("text"))
    return documents.withColumns({"k1": F.xxhash64("doc_id", "text"), "k2": F.hash("text")})


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer() or b"", dtype=np.uint8)


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, 500):
        found: list[list] = [[] for _ in range(6)]
        for k1, k2, text in zip(part["k1"].to_pylist(), part["k2"].to_pylist(), part["text"]):
            for suffix, around, first, last in anchored_runs(_bytes(text)):
                for column, own in zip(found, (np.full(len(first), k1), np.full(len(first), k2), first, last, suffix, around)):
                    column.append(own)
        if found[0]:
            types = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c).astype(t.to_pandas_dtype())) for c, t in zip(found, types)],
                names=["k1", "k2", "first", "last", "suffix", "around"],
            )


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort one range of suffixes and keep the runs that are repeated or need a closer look."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    suffix, around = (table[c].to_numpy() for c in ("suffix", "around"))
    order = multikey_quicksort([suffix, around])
    twice, look = _settled(suffix[order], around[order])
    kept = twice | look
    out = table.select(["k1", "k2", "first", "last", "suffix"]).take(pa.array(order[kept]))
    yield from out.append_column("twice", pa.array(twice[kept])).append_column("look", pa.array(look[kept])).combine_chunks().to_batches()


def _repeated_strings(table: pa.Table) -> pa.Table:
    """Starts, in ranges, of strings that occur twice among the texts around one suffix."""
    runs = [_bytes(text) for text in table["around"].combine_chunks()] if table.num_rows else []
    hashes = np.concatenate([string_hashes(raw) for raw in runs])
    run = np.repeat(np.arange(len(runs)), [len(raw) - LENGTH + 1 for raw in runs])
    # Of runs that stand for several, every string occurs twice already; they are here for the others.
    _, at, count = np.unique(hashes, return_inverse=True, return_counts=True)
    place = np.arange(len(run)) - np.searchsorted(run, run)
    hit = np.flatnonzero(count[at] > 1)
    cut = np.flatnonzero((np.diff(hit) != 1) | (np.diff(run[hit]) != 0)) + 1
    begin, end = np.concatenate([[0], cut])[: len(hit)].astype(int), np.concatenate([cut, [len(hit)]]).astype(int) - 1
    begin, end = (begin, end) if len(hit) else (begin[:0], end[:0])
    rows = run[hit[begin]]
    first = table["first"].to_numpy()[rows]
    return pa.table({
        "k1": table["k1"].to_numpy()[rows], "k2": table["k2"].to_numpy()[rows],
        "first": (first + place[hit[begin]]).astype(np.int32), "last": (first + place[hit[end]]).astype(np.int32),
    })


def _cut_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        rows: list[tuple] = []
        for k1, k2, text, runs in zip(part["k1"].to_pylist(), part["k2"].to_pylist(), part["text"], part["runs"].to_pylist()):
            raw = _bytes(text)
            rows += [(k1, k2, r["first"], r["suffix"], raw[r["first"] : r["last"] + LENGTH].tobytes()) for r in runs]
        types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["k1", "k2", "first", "suffix", "around"])


def _split_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, 500):
        runs = [_bytes(text) for text in part["around"]]
        sizes = [len(raw) - LENGTH + 1 for raw in runs]
        start = np.concatenate([np.arange(n) for n in sizes]) + np.repeat(part["first"].to_numpy(), sizes)
        yield pa.RecordBatch.from_pydict({
            "k1": np.repeat(part["k1"].to_numpy(), sizes), "k2": np.repeat(part["k2"].to_numpy(), sizes),
            "first": start.astype(np.int32), "last": start.astype(np.int32),
            "string": np.concatenate([string_hashes(raw) for raw in runs]).view(np.int64),
        })


def repeated_runs(documents: DataFrame, most_around: int = 100_000) -> DataFrame:
    """``k1, k2, first, last``: ranges of starts of strings that also start elsewhere.

    A suffix with more than ``most_around`` different surroundings is too large
    for one task; its strings are counted one by one instead, over all tasks.
    """
    keyed = _with_keys(documents)
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    suffixes = keyed.mapInArrow(_anchored, f"{_ROW}, suffix long, around long")
    found = checkpointed(
        suffixes.repartitionByRange(tasks, "suffix", "around", "k1", "first")
        .mapInArrow(_compare_runs, f"{_ROW}, suffix long, twice boolean, look boolean"),
        "repeats",
    )
    asked = found.where("look").groupBy("k1", "k2").agg(F.collect_set(F.struct("first", "last", "suffix")).alias("runs"))
    around = keyed.join(asked, ["k1", "k2"]).select("k1", "k2", "text", "runs").mapInArrow(
        _cut_around, "k1 long, k2 int, first int, suffix long, around binary"
    )
    large = found.where("look").groupBy("suffix").count().where(F.col("count") > most_around).select("suffix")
    out = found.where("twice").select("k1", "k2", "first", "last")
    if large.isEmpty():
        return out.unionByName(around.groupBy("suffix").applyInArrow(_repeated_strings, _ROW))
    few = around.join(large, "suffix", "left_anti").groupBy("suffix").applyInArrow(_repeated_strings, _ROW)
    strings = around.join(large, "suffix", "left_semi").mapInArrow(_split_strings, f"{_ROW}, string long")
    twice = strings.groupBy("string").count().where("count > 1").select("string")
    out = out.unionByName(few).unionByName(strings.join(twice, "string").drop("string"))
    return out


def kept_bytes(raw: bytes, runs: list[tuple[int, int]]) -> tuple[list[bytes], int, int]:
    """What stays of a text without the strings that start in the given ranges; bytes and spans removed."""
    kept, at, removed, spans = [], 0, 0, 0
    end = -1
    for first, last in sorted(runs):
        stop = last + LENGTH
        if first > end:
            kept.append(raw[at:first])
            spans += 1
            removed -= first
            removed += stop
            end = stop
        elif stop > end:
            removed += stop - end
            end = stop
        at = end
    return [*kept, raw[at:]], removed, spans


def remove_repeats(documents: DataFrame, most_around: int = 100_000) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row.

    Each byte covered by a string of ``LENGTH`` bytes that also starts anywhere
    else, in the same text too, is removed.  Strings never cross texts and are
    judged on the input.  ``kept`` are the remaining bytes, which may end within
    a character.  A null text counts as empty; repeated rows repeat each other.
    """
    runs = repeated_runs(documents, most_around).groupBy("k1", "k2").agg(F.collect_set(F.struct("first", "last")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]):
        for part in slices(batches):
            rows = []
            for doc, text, own in zip(part["doc_id"].to_pylist(), part["text"], part["runs"].to_pylist()):
                raw = _bytes(text).tobytes()
                kept, removed, spans = kept_bytes(raw, [(r["first"], r["last"]) for r in own or ()])
                kept = b"".join(kept)
                rows.append((doc, len(raw), removed, spans, hashlib.sha256(kept).hexdigest(), kept))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            )

    return _with_keys(documents).join(runs, ["k1", "k2"], "left").select("doc_id", "text", "runs").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
