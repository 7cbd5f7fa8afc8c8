"""Personal data in texts: generators propose spans, boosted trees and checks choose among them.

Four strict formats are always reported: e-mail and IP addresses, card numbers
and phone numbers.  Looser generators propose further, overlapping spans, such
as phone numbers without a country code or spelled-out addresses.  Boosted
trees judge these by their format and the characters and words around them;
they learn from the strict formats and from look-alikes that fail their checks,
in all texts.
The threshold is the lowest at which held-out proposals reach a set precision.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from circdesk.config import checkpointed
from circdesk.llm.hashing import on_texts, slices

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Addresses and numbers start at the first digit of a run: a later one can't match where the first doesn't.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(c) for c in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield Span("email", start, domain.end())
            done = domain.end()
        at = text.find("@", max(done, at + 1))


def strict_spans(text: str) -> list[Span]:
    """Matches of the strict formats, leftmost and not overlapping within a kind, that pass their checks."""
    out = list(_emails(text))
    if not re.search("[0-9][^A-Za-z\n]*[0-9]", text):
        return out
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            out.append(Span("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append(Span("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            out.append(Span("phone", *m.span()))
    return out


_PROPOSALS = {
    "email": re.compile(r"(?<![\w.])[\w.+-]{2,64}\x20?(?:@|\(at\)|\[at\]|\x20at\x20)\x20?[\w-]{2,64}\x20?(?:\.|\(dot\)|\[dot\]|\x20dot\x20)\x20?[A-Za-z]{2,12}\b"),
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3,}"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[\x20.-]?[0-9]){12,18}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,14}(?![0-9])"),
}
_CUES = {
    "email": ("mail", "contact", "write", "@"), "ip": ("ip", "host", "server", "addr"),
    "card": ("card", "visa", "pay", "account"), "phone": ("phone", "tel", "call", "fax", "mobile"),
}
# Every proposal has a digit or one of the signs for "at".
_MAY_HOLD = re.compile(r"[0-9]|@|\(at\)|\[at\]|\x20at\x20")


def proposals(text: str) -> list[Span]:
    """Spans that look like personal data in a wide sense; they may overlap each other and the strict ones."""
    if not _MAY_HOLD.search(text):
        return []
    return [Span(kind, *m.span()) for kind, pattern in _PROPOSALS.items() for m in pattern.finditer(text)]


def features(text: str, span: Span) -> list[float]:
    """Format and context of a span, without the outcome of the strict checks."""
    own = text[span.start : span.end]
    digits = _NOT_DIGIT.sub("", own)
    before, after = text[max(0, span.start - 24) : span.start], text[span.end : span.end + 12]
    groups = re.findall("[0-9]+", own)
    return [
        KINDS.index(span.kind), len(own), len(digits), len(groups), max(map(len, groups), default=0),
        min(map(len, groups), default=0), own.count("."), own.count(" "), own.count("-"), own.count("("), own.count("@"),
        before[-1:] == "+" or before[-2:] == "+1", before[-1:].isspace() or not before, after[:1].isspace() or not after,
        before[-1:].isalnum(), after[:1].isalnum(), int(luhn(digits)) if len(digits) > 11 else -1,
        max((int(g[:9]) for g in groups), default=0) <= 255, any(cue in before.lower() for cue in _CUES[span.kind]),
        sum(c in "0123456789" for c in before + after),
    ]


def codes(rows: list[list[float]]) -> np.ndarray:
    """Features as one byte each: all are whole numbers from -1 on, and those beyond 254 count as 254."""
    return np.clip(np.array(rows, dtype=float).reshape(len(rows), -1) + 1, 0, 255).astype(np.uint8)


class Examples(NamedTuple):
    """Judged proposals: coded features, whether each is personal data, and how often it occurs."""

    codes: np.ndarray
    right: np.ndarray
    times: np.ndarray


# Applies a function to all examples, wherever they are, and adds up the arrays that it returns.
Summed = Callable[[Callable[[Examples], np.ndarray]], np.ndarray]


@dataclass
class BoostedTrees:
    """Gradient boosting of depth-two trees for the logistic loss, from sums over the examples alone."""

    rounds: int = 40
    rate: float = 0.3
    start: float = 0.0
    trees: list[tuple] = field(default_factory=list)

    def sums(self, of: Examples, first: tuple[int, int] | None = None) -> np.ndarray:
        """Gradient, curvature and number of examples on each side of the ``first`` cut, by feature and code."""
        p = self.probability(of.codes)
        side = np.zeros(len(p), dtype=int) if first is None else (of.codes[:, first[0]] > first[1]) * 256
        values = [of.times * (of.right - p), of.times * p * (1 - p), of.times]
        return np.array([[np.bincount(side + column, v, 512) for column in of.codes.T] for v in values]).reshape(3, -1, 2, 256)

    def _split(self, sums: np.ndarray) -> tuple[int, int] | None:
        """The cut that gains most; ``sums`` are by value, feature and code."""
        below = np.cumsum(sums, axis=2)
        above = below[:, :, -1:] - below
        (g, h, n), (g_above, h_above, n_above) = below, above
        gain = g**2 / (h + 1.0) + g_above**2 / (h_above + 1.0) - (g[:, -1:] ** 2 / (h[:, -1:] + 1.0))
        gain = np.where((n > 0.5) & (n_above > 0.5), gain, 0.0)
        best = np.unravel_index(np.argmax(gain), gain.shape)
        return (int(best[0]), int(best[1])) if gain[best] > 1e-6 else None

    def _leaf(self, sums: np.ndarray) -> float:
        gradient, curvature, _ = sums[:, 0].sum(axis=1)
        return float(self.rate * gradient / (curvature + 1.0))

    def fit(self, summed: Summed) -> BoostedTrees:
        self.start, self.trees = 0.0, []
        gradient, _, number = summed(self.sums)[:, 0].sum(axis=(1, 2))
        rate = (gradient + number / 2 + 1) / (number + 2)
        self.start = float(np.log(rate / (1 - rate)))
        for _ in range(self.rounds):
            first = self._split(summed(self.sums)[:, :, 0])
            if first is None:
                break
            sides = summed(partial(self.sums, first=first))
            tree: tuple = first
            for own in (sides[:, :, 0], sides[:, :, 1]):
                cut = self._split(own)
                if cut is None:
                    tree += (self._leaf(own),)
                    continue
                column, code = cut
                low, high = own[:, column : column + 1, : code + 1], own[:, column : column + 1, code + 1 :]
                tree += ((*cut, self._leaf(low), self._leaf(high)),)
            self.trees.append(tree)
        return self

    def _of(self, tree, x: np.ndarray) -> np.ndarray:
        if not isinstance(tree, tuple):
            return np.full(len(x), tree)
        column, cut, low, high = tree
        return np.where(x[:, column] <= cut, self._of(low, x), self._of(high, x))

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for tree in self.trees:
            total += self._of(tree, x)
        return 1 / (1 + np.exp(-total))


@dataclass
class SpanChooser:
    """Trees and the threshold at which a proposal is taken for personal data."""

    trees: BoostedTrees
    threshold: float

    def chosen(self, text: str) -> list[Span]:
        strict = strict_spans(text)
        known = set(strict)
        open_ = [s for s in proposals(text) if not any(k.start < s.end and s.start < k.end for k in strict)]
        if open_ and self.threshold <= 1:
            p = self.trees.probability(codes([features(text, s) for s in open_]))
            known.update(s for s, take in zip(open_, p >= self.threshold) if take)
        return sorted(known, key=lambda s: (KINDS.index(s.kind), s.start, s.end))


def examples(texts: Iterable[str]) -> Counter:
    """How often each proposal occurs, as its coded features, whether a strict format confirms it, and whether it is held out.

    The proposals of one text in three are held out.
    """
    found: Counter = Counter()
    for text in texts:
        spans = proposals(text)
        if not spans:
            continue
        strict = strict_spans(text)
        held = zlib.crc32(text.encode("utf-8", "surrogatepass")) % 3 == 2
        for span, code in zip(spans, codes([features(text, s) for s in spans])):
            right = any(s.start < span.end and span.start < s.end and s.kind == span.kind for s in strict)
            found[code.tobytes(), right, held] += 1
    return found


def _as_examples(keys: list[bytes], right: list[bool], times: list[int]) -> Examples:
    found = np.frombuffer(b"".join(keys), dtype=np.uint8).reshape(len(keys), -1)
    return Examples(found, np.array(right, dtype=float), np.array(times, dtype=float))


def _scores(trees: BoostedTrees, of: Examples) -> np.ndarray:
    """Number of examples, and of right ones, by thousandths of their probability."""
    thousandths = (trees.probability(of.codes) * 1000).astype(int)
    return np.array([np.bincount(thousandths, v, 1001) for v in (of.times, of.times * of.right)])


def _chooser(learned: Summed, held_out: Summed, precision: float) -> SpanChooser:
    """Fit trees, then take the lowest threshold at which held-out proposals reach the precision."""
    trees = BoostedTrees().fit(learned)
    number, right = np.cumsum(held_out(partial(_scores, trees))[:, ::-1], axis=1)[:, ::-1]
    reached = np.flatnonzero((number > 0) & (right >= precision * number))
    return SpanChooser(trees, max(0.5, reached[0] / 1000) if len(reached) else 2.0)


def train_chooser(texts: list[str], precision: float = 0.97) -> SpanChooser:
    """Learn from proposals that a strict format confirms (1) or that fail it (0).

    If no threshold reaches the precision, only strict spans are reported.
    """
    found = examples(texts)
    if len({right for _, right, _ in found}) < 2 or len({held for *_, held in found}) < 2:
        return SpanChooser(BoostedTrees(), 2.0)

    def summed(held: bool) -> Summed:
        own = [(key, right, n) for (key, right, out), n in found.items() if out == held]
        return lambda function: function(_as_examples(*map(list, zip(*own))))

    return _chooser(summed(False), summed(True), precision)


def learn_chooser(documents: DataFrame, precision: float = 0.97) -> SpanChooser:
    """Learn as ``train_chooser`` does, from the texts of all documents.

    Equal examples are counted and stored.  Each step of the training adds up
    sums over them in parallel, so only tables of one size reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]):
        for part in slices(batches, 2000):
            found = examples(t.as_py() for t in part["text"])
            rows = [(*key, n) for key, n in found.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    schema = pa.schema([("codes", pa.binary()), ("is_right", pa.bool_()), ("held", pa.bool_()), ("times", pa.int64())])
    texts = documents.select(F.col("text").cast("string").alias("text")).where("text is not null")
    found = texts.mapInArrow(run, "codes binary, is_right boolean, held boolean, times long")
    stored = checkpointed(found.groupBy("codes", "is_right", "held").agg(F.sum("times").alias("times")), "examples")
    kinds = {tuple(r) for r in stored.select("held", "is_right").distinct().collect()}
    if len({right for _, right in kinds}) < 2 or len({held for held, _ in kinds}) < 2:
        return SpanChooser(BoostedTrees(), 2.0)

    def summed(held: bool) -> Summed:
        own = stored.where(F.col("held") == held).select("codes", "is_right", "times").coalesce(64)

        def over_all(function: Callable[[Examples], np.ndarray]) -> np.ndarray:
            def add(batches: Iterator[pa.RecordBatch]):
                total = None
                for b in batches:
                    if b.num_rows:
                        part = function(_as_examples(*(c.to_pylist() for c in b.columns)))
                        total = part if total is None else total + part
                if total is not None:
                    yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()], "shape": [list(total.shape)]})

            parts = own.mapInArrow(add, "sums binary, shape array<long>").collect()
            return sum(np.frombuffer(bytes(r["sums"])).reshape(r["shape"]) for r in parts)

        return over_all

    return _chooser(summed(False), summed(True), precision)


def find_personal_data(documents: DataFrame, chooser: SpanChooser) -> DataFrame:
    """``doc_id, spans`` for every row; a null text counts as empty.

    A span has ``kind``, ``start`` and ``end`` in code points, and ``strict``:
    whether it has one of the strict formats.  They go by kind and start.
    """
    shared = documents.sparkSession.sparkContext.broadcast(chooser)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]):
        for part in slices(batches):
            spans = []
            for text in part["text"].to_pylist():
                strict = set(strict_spans(text))
                spans.append([{**s._asdict(), "strict": s in strict} for s in shared.value.chosen(text)])
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(spans, pa.list_(span))], names=["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: long, end: long, strict: boolean>>"
    )


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by the first one's kind in brackets."""
    out, at = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            out += [text[at : span.start], f"[{span.kind.upper()}]"]
        at = max(at, span.end)
    return "".join([*out, text[at:]])


def redactor(spark: SparkSession, chooser: SpanChooser) -> Callable[[Column | str], Column]:
    """A column function: the text with all personal data redacted; null stays null."""
    shared = spark.sparkContext.broadcast(chooser)

    def run(texts: list[str | None]) -> list[str | None]:
        return [t and redacted(t, shared.value.chosen(t)) for t in texts]

    return on_texts(run, StringType())


def personal_data_report(documents: DataFrame) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` for every row.

    Counts and the hash are of the strict formats, listed as
    ``kind:start:end`` and joined by commas; ``spans`` lists all spans so.
    """

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["strict"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    found = find_personal_data(documents, learn_chooser(documents))
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(listed(F.filter("spans", lambda s: s["strict"])), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
