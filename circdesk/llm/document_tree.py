"""Document fingerprints: a Merkle tree over the paragraphs and sections of a text.

The fingerprint holds the root's hash, then each section's hash with the short
hashes of its phrases, paragraph by paragraph.  Equal roots mean equal texts.
Where roots differ, only sections with differing hashes need a closer look, and
their paragraphs and phrases tell where the texts differ and how alike they are.

A section ends after a paragraph whose hash says so, and a phrase after
punctuation or a few characters, so an edit changes its surroundings alone.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from circdesk.llm.hashing import slices

_PHRASE = re.compile(r"[^ .,;:!?|]{0,12} ?[^ .,;:!?|]{0,12}[ .,;:!?|]*")
_CODE = 4  # characters of a phrase's hash: 24 bits
_DIGITS = string.ascii_letters + string.digits + "-_"
_PAIRS = [a + b for a in _DIGITS for b in _DIGITS]
_ROOT = 32  # characters of the root's hash


class Section(NamedTuple):
    node: str
    paragraphs: list[str]  # each the codes of its phrases in a row


def fingerprint(text: str | None) -> str:
    """``root;node=paragraph,paragraph;node=...`` of a text; null counts as empty."""
    text = text or ""
    sections, paragraphs, at = [], [], hashlib.blake2b(digest_size=16)
    for line in text.split("\n"):
        paragraphs.append("".join([_code(phrase) for phrase in _PHRASE.findall(line) if phrase]))
        if _digest(line, 1)[0] in "01":  # one paragraph in eight
            sections.append(paragraphs)
            paragraphs = []
        at.update(hashlib.blake2b(line.encode("utf-8", "surrogatepass"), digest_size=16).digest())
    sections.append(paragraphs)
    listed = (",".join(own) for own in sections)
    return ";".join([at.hexdigest(), *(f"{_digest(own, 4)}={own}" for own in listed)])


def _digest(text: str, size: int) -> str:
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=size).hexdigest()


def _code(phrase: str) -> str:
    value = crc32(phrase.encode("utf-8", "surrogatepass"))
    return _PAIRS[value & 4095] + _PAIRS[value >> 12 & 4095]


def sections_of(mark: str) -> Iterator[Section]:
    for section in mark.split(";")[1:]:
        node, _, paragraphs = section.partition("=")
        yield Section(node, paragraphs.split(","))


def edited_paragraphs(old: str, new: str) -> list[int]:
    """Paragraphs (lines, from 0) of the new text that the old text doesn't have; equal branches are skipped."""
    if old[:_ROOT] == new[:_ROOT]:
        return []
    before = {s.node: s for s in sections_of(old)}
    known = {p for s in before.values() for p in s.paragraphs}
    edited, line = [], 0
    for section in sections_of(new):
        if section.node not in before:
            edited += [line + i for i, p in enumerate(section.paragraphs) if p not in known]
        line += len(section.paragraphs)
    return edited


def _in_common(left: list[Section], right: list[Section]) -> int:
    """Phrases that both have, each as often as the one with fewer of it."""
    (a, n), (b, m) = (
        np.unique(np.frombuffer("".join([p for s in side for p in s.paragraphs]).encode(), dtype="<u4"), return_counts=True)
        for side in (left, right)
    )
    if not len(a) or not len(b):
        return 0
    at = np.searchsorted(a, b)
    at[at == len(a)] = 0
    return int(np.minimum(n[at], m)[a[at] == b].sum())


def likeness(a: str, b: str) -> float:
    """Share of phrases that two fingerprinted texts have in common: 1 for equal texts, 0 for unrelated ones."""
    if a[:_ROOT] == b[:_ROOT]:
        return 1.0
    left, right = list(sections_of(a)), list(sections_of(b))
    total = sum(len(p) for s in left + right for p in s.paragraphs) // _CODE
    if not total:
        return 0.0
    nodes = Counter(s.node for s in left) & Counter(s.node for s in right)
    same, rest = 0, []
    for side in (left, right):
        open_, own = Counter(nodes), []
        for s in side:
            if open_[s.node]:
                open_[s.node] -= 1
                same += sum(map(len, s.paragraphs)) // _CODE
            else:
                own.append(s)
        rest.append(own)
    return (same + 2 * _in_common(*rest)) / total


@partial(F.pandas_udf, returnType=DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([likeness(x or fingerprint(""), y or fingerprint("")) for x, y in zip(a, b)], dtype="float64")


def with_fingerprints(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprints; ``texts`` maps each fingerprint's name to its text column.

    A null text has the fingerprint of the empty text.  Other columns stay.
    """
    kept = [f for f in rows.schema if f.name not in texts.values()]
    schema = StructType([*kept, *(StructField(name, StringType()) for name in texts)])

    def run(batches: Iterator[pa.RecordBatch]):
        for part in slices(batches):
            marks = [pa.array(map(fingerprint, part[text].to_pylist()), pa.string()) for text in texts.values()]
            yield pa.RecordBatch.from_arrays([*(part[f.name] for f in kept), *marks], names=schema.names)

    return rows.mapInArrow(run, schema)


def likeness_column(a: str | Column, b: str | Column) -> Column:
    """Likeness, from 0 to 1, of two fingerprint columns."""
    return _likeness(a, b)
