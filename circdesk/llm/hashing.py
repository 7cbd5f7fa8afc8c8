"""Vectorised hashes of words and word n-grams over many texts at once.

Words are maximal runs of bytes other than space and tab to carriage return,
with A-Z lower-cased, so a text splits the same way whatever its language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[int, np.ndarray] = {}


def slices(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    """Short slices of Arrow batches, so that few texts are Python objects at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def on_texts(function: Callable[[list[str | None]], list], returns: DataType) -> Callable[[Column | str], Column]:
    """A column function from one that maps a list of texts to as many values."""

    def run(texts: pd.Series) -> pd.Series:
        values: list = []
        for at in range(0, len(texts), 200):
            values.extend(function([t if isinstance(t, str) else None for t in texts.iloc[at : at + 200]]))
        return pd.Series(values, dtype=object if returns.typeName() == "string" else None)

    return F.pandas_udf(run, returns)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) <= n:
        steps = np.full(max(n + 1, 1 << 20), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if len(known) <= 1 << 22:  # tables for exceptionally long texts are not kept
            _powers[base] = known
    return known


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Words(NamedTuple):
    """Words of several texts: hashes, byte ranges in ``data``, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # len(texts) + 1 positions in the arrays above
    data: bytes
    text_starts: np.ndarray


def words_of(texts: list[str | None]) -> Words:
    """Hash every word of the texts; a null text has no words."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = b" ".join([*encoded, b""])
    text_starts = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    raw = np.frombuffer(data, dtype=np.uint8)
    word = np.zeros(len(raw) + 2, dtype=np.int8)
    word[1:-1] = ~_IS_SPACE[raw]
    edge = np.diff(word)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * powers(_BASE, len(raw))[: len(raw)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * powers(_INVERSE, len(raw))[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, text_starts), data, text_starts)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n-word sequences that start at each word but the last n - 1."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + hashes[k : k + size]
    return mix(out)
