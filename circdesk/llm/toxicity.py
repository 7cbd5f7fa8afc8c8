"""Toxicity scores from a small recurrent network over all overlapping windows of a text.

Each word enters as four numbers: how much its character 5-grams (the most
telling one and their mean) and the word itself speak for toxic text in the
labelled sample, and whether there is a word at all.  A gated recurrent layer
reads a window of words forwards and another backwards, attention pools their
states, and a logistic unit scores the window.  A document's score is that of
its worst window, calibrated on whole documents.

Everything is trained in numpy on the Spark driver from a bounded sample of
labelled documents; scoring runs over whole texts in the tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from circdesk.llm.hashing import Words, mix, on_texts, words_of

WINDOW, STRIDE, HIDDEN, INPUTS = 32, 24, 8, 4
_BITS = 18
_GRAM = 5
_GRAM_BASE = 0x2545F4914F6CDD1D
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


def _gram_rows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Table row of the 5-gram at each byte, and whether it lies within one word."""
    raw = _LOWER[np.frombuffer(words.data, dtype=np.uint8)]
    size = max(0, len(raw) - _GRAM + 1)
    gram = np.zeros(size, dtype=np.uint64)
    for k in range(_GRAM):
        gram = gram * np.uint64(_GRAM_BASE) + raw[k : k + size]
    left = np.zeros(len(raw) + 1, dtype=np.int32)  # words that ended before each byte
    left[words.ends] = 1
    left = np.cumsum(left)
    inside = np.zeros(size, dtype=bool)
    if size and len(words.starts):
        own = np.minimum(left[:size], len(words.starts) - 1)
        inside = (words.starts[own] <= np.arange(size)) & (np.arange(size) + _GRAM <= words.ends[own])
    return (mix(gram) >> np.uint64(64 - _BITS)).astype(np.int64), inside


def _word_rows(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - _BITS)).astype(np.int64)


@dataclass
class Evidence:
    """Documents of each class that hold a character 5-gram or a word, by hashed table row."""

    grams: np.ndarray
    words: np.ndarray
    documents: np.ndarray

    @staticmethod
    def of(texts: list[str], toxic: np.ndarray) -> Evidence:
        grams, held = np.zeros((2, 1 << _BITS)), np.zeros((2, 1 << _BITS))
        for text, label in zip(texts, toxic):
            words = words_of([text])
            rows, inside = _gram_rows(words)
            grams[label][np.unique(rows[inside])] += 1
            held[label][np.unique(_word_rows(words))] += 1
        return Evidence(grams, held, np.bincount(toxic, minlength=2))

    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Log odds for toxic text; what few documents hold says nothing."""
        out = []
        for counts in (self.grams, self.words):
            odds = np.log((counts[1] + 0.5) / (self.documents[1] + 1)) - np.log((counts[0] + 0.5) / (self.documents[0] + 1))
            out.append(np.where(counts.sum(axis=0) >= 3, odds, 0).astype(np.float32))
        return out[0], out[1]


def word_inputs(words: Words, weights: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The network's inputs, a row for each word and one of zeros at the end for windows that run over."""
    out = np.zeros((len(words.starts) + 1, INPUTS), dtype=np.float32)
    if len(words.starts):
        rows, inside = _gram_rows(words)
        telling = np.zeros(len(words.data) + 1, dtype=np.float32)
        telling[: len(rows)] = np.where(inside, weights[0][rows], 0)
        out[:-1, 0] = np.maximum.reduceat(telling, words.starts)
        total = np.concatenate([[0], np.cumsum(telling, dtype=np.float64)])
        out[:-1, 1] = (total[words.ends] - total[words.starts]) / (words.ends - words.starts)
        out[:-1, 2] = weights[1][_word_rows(words)]
        out[:-1, 3] = 1
    return out


def windows(first: np.ndarray, blank: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the words in all overlapping windows of each text, and the text of each window.

    Every text has a window, and neighbouring windows share WINDOW - STRIDE words.
    """
    sizes = np.diff(first)
    count = np.maximum(1, -(-(sizes - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    rows = (first[text] + number * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(rows < first[text + 1][:, None], rows, blank), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class WindowNetwork:
    """Two gated recurrent layers, attention pooling and a logistic unit, with gradients by hand."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (rng.normal(size=shape) * scale).astype(np.float32)

        self.p: dict[str, np.ndarray] = {}
        for way in "fb":
            self.p |= {
                f"x{way}": normal(INPUTS, 3 * HIDDEN, scale=0.3), f"h{way}": normal(HIDDEN, 3 * HIDDEN, scale=0.3),
                f"c{way}": np.zeros(3 * HIDDEN, np.float32),
            }
        self.p |= {"attend": normal(2 * HIDDEN, scale=0.3), "out": normal(2 * HIDDEN, scale=0.3), "bias": np.zeros(1, np.float32)}

    def _layer(self, way: str, inputs: np.ndarray, rows: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each word: (word, window, unit)."""
        gates = inputs @ self.p[f"x{way}"] + self.p[f"c{way}"]
        inner, h = self.p[f"h{way}"], np.zeros((len(rows), HIDDEN), np.float32)
        states = np.empty((WINDOW, len(rows), HIDDEN), np.float32)
        for t in range(WINDOW) if way == "f" else reversed(range(WINDOW)):
            x, u = gates[rows[:, t]], h @ inner
            zr = _sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            n = np.tanh(x[:, 2 * HIDDEN :] + r * u[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, h, z, r, n, u[:, 2 * HIDDEN :]))
            h = n + z * (h - n)
            states[t] = h
        return states

    def logits(self, inputs: np.ndarray, rows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Score of each window of rows of ``inputs``."""
        trace: dict[str, list | None] = {way: None if keep is None else [] for way in "fb"}
        states = np.concatenate([self._layer(way, inputs, rows, trace[way]) for way in "fb"], axis=2)
        weight = np.exp(np.clip(states @ self.p["attend"], -30, 30))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if keep is not None:
            keep |= {"states": states, "weight": weight, "pooled": pooled, "trace": trace}
        return pooled @ self.p["out"] + self.p["bias"][0]

    def gradients(self, inputs: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss."""
        kept: dict = {}
        error = ((_sigmoid(self.logits(inputs, rows, kept)) - labels) / len(labels)).astype(np.float32)
        states, weight, pooled = kept["states"], kept["weight"], kept["pooled"]
        grad = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.p["out"]
        to_weight = np.einsum("nh,tnh->tn", to_pooled, states)
        to_score = weight * (to_weight - (weight * to_weight).sum(axis=0))
        grad["attend"] = np.einsum("tn,tnh->h", to_score, states)
        to_states = weight[:, :, None] * to_pooled + to_score[:, :, None] * self.p["attend"]
        for way, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            inner = self.p[f"h{way}"]
            gx, gh, gc = (np.zeros_like(self.p[f"{k}{way}"]) for k in "xhc")
            back = np.zeros((len(rows), HIDDEN), np.float32)
            for t, h, z, r, n, u in reversed(kept["trace"][way]):
                back = back + to_states[t][:, part]
                to_n = back * (1 - z) * (1 - n * n)
                to_z = back * (h - n) * z * (1 - z)
                to_r = to_n * u * r * (1 - r)
                to_u = np.concatenate([to_z, to_r, to_n * r], axis=1)
                to_x = np.concatenate([to_z, to_r, to_n], axis=1)
                gx += inputs[rows[:, t]].T @ to_x
                gc += to_x.sum(axis=0)
                gh += h.T @ to_u
                back = back * z + to_u @ inner.T
            grad |= {f"x{way}": gx, f"h{way}": gh, f"c{way}": gc}
        return grad

    def train(self, inputs: np.ndarray, rows: np.ndarray, labels: np.ndarray, steps: int = 250, batch: int = 256) -> None:
        """Adam over batches with as many toxic as other windows."""
        rng, moment, square = np.random.default_rng(3), {}, {}
        sides = [np.flatnonzero(labels == y) for y in (0, 1)]
        for step in range(1, steps + 1):
            own = np.concatenate([rng.choice(side, batch // 2) for side in sides])
            used = rows[own]
            for name, g in self.gradients(inputs[used.ravel()], np.arange(used.size).reshape(used.shape), labels[own]).items():
                moment[name] = 0.9 * moment.get(name, 0) + 0.1 * g
                square[name] = 0.99 * square.get(name, 0) + 0.01 * g * g
                change = moment[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7)
                self.p[name] -= (0.01 * min(1, 2 * (1 - step / steps)) * change).astype(np.float32)


@dataclass
class ToxicityModel:
    weights: tuple[np.ndarray, np.ndarray]
    network: WindowNetwork
    scale: float
    shift: float

    def worst(self, texts: list[str | None]) -> np.ndarray:
        """Highest window logit of each text."""
        if not texts:
            return np.empty(0)
        words = words_of(texts)
        inputs = word_inputs(words, self.weights)
        rows, text = windows(words.first, len(inputs) - 1)
        logits = np.concatenate([self.network.logits(inputs, rows[i : i + 2048]) for i in range(0, len(rows), 2048)])
        return np.maximum.reduceat(logits, np.searchsorted(text, np.arange(len(texts))))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return _sigmoid(self.scale * self.worst(texts).astype(np.float64) + self.shift)


def train_toxicity(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fit on labelled texts (1: toxic).  Without both labels every text gets the same score.

    The network learns on texts that the evidence of words wasn't taken from,
    so it meets words as it will in new texts.
    """
    network, toxic = WindowNetwork(), np.asarray(toxic, dtype=np.int64)
    empty = np.zeros(1 << _BITS, np.float32)
    if len(np.unique(toxic)) < 2:
        return ToxicityModel((empty, empty), network, 0.0, 4.0 if len(toxic) and toxic[0] else -4.0)
    fold = np.zeros(len(toxic), dtype=np.int64)
    for label in (0, 1):
        own = np.flatnonzero(toxic == label)
        fold[own] = np.arange(len(own)) % 2
    # Windows of both halves, each with the evidence of the other half.
    parts, rows, labels, at = [], [], [], 0
    for half in (0, 1):
        weights = Evidence.of([t for t, f in zip(texts, fold) if f != half], toxic[fold != half]).weights()
        for text, label in ((t, y) for t, y, f in zip(texts, toxic, fold) if f == half):
            words = words_of([text])
            inputs = word_inputs(words, weights)
            own, _ = windows(words.first, len(inputs) - 1)
            # The most suspicious window stands for a toxic text; of the others, several do.
            order = np.argsort(-inputs[own, 0].clip(0).sum(axis=1), kind="stable")
            chosen = own[order[:1] if label else np.unique([*order[:3], *order[-1:]])]
            used = np.unique(chosen)
            parts.append(inputs[used])
            rows.append(np.searchsorted(used, chosen) + at)
            labels += [label] * len(chosen)
            at += len(used)
    network.train(np.concatenate(parts), np.concatenate(rows), np.array(labels, dtype=np.float32))
    # Calibrate whole documents: logistic regression on the worst window, for 15 % toxic documents.
    model = ToxicityModel((empty, empty), network, 1.0, 0.0)
    worst = np.zeros(len(toxic))
    for half in (0, 1):
        model.weights = Evidence.of([t for t, f in zip(texts, fold) if f != half], toxic[fold != half]).weights()
        own = np.flatnonzero(fold == half)
        for i in range(0, len(own), 200):
            worst[own[i : i + 200]] = model.worst([texts[k] for k in own[i : i + 200]])
    scale, shift, side = 1.0, 0.0, np.where(toxic == 1, 0.15 / toxic.sum(), 0.85 / (1 - toxic).sum())
    for _ in range(500):
        error = (_sigmoid(scale * worst + shift) - toxic) * side
        scale -= 0.3 * ((error * worst).sum() + 0.001 * (scale - 1))
        shift -= 0.3 * error.sum()
    return ToxicityModel(Evidence.of(texts, toxic).weights(), network, scale, shift)


def labelled_sample(documents: DataFrame, labels: DataFrame, usable: Column, per_label: int) -> tuple[list[str], np.ndarray]:
    """At most ``per_label`` toxic and twice as many other documents, chosen by a hash of the id among ``usable`` ones."""
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where(usable & F.col("toxic").isin(0, 1))
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = labels.where("toxic = 1").orderBy(F.xxhash64("doc_id")).limit(per_label).unionByName(
        labels.where("toxic = 0").orderBy(F.xxhash64("doc_id")).limit(2 * per_label)
    )
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    # Three times per_label rows at most are sent to the tasks.
    found = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas()
    return found["text"].tolist(), found["toxic"].to_numpy(dtype=np.int64)


def toxicity_scorer(spark: SparkSession, model: ToxicityModel) -> Callable[[Column | str], Column]:
    """A column function: the score of a text, 0 to 1 and higher for toxic ones; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)
    return on_texts(lambda texts: shared.value.scores(texts).tolist(), DoubleType())


def toxicity_report(documents: DataFrame, labels: DataFrame, per_label: int = 1000, reject: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``documents``.

    A quarter of the documents, by a checksum of the id, is held out: their
    labels are never read for training, so they measure the scores.
    ``predicted`` is 1 from a score of ``reject`` on.
    """
    held_out = held_out_ids(F.col("doc_id").cast("long"))
    model = train_toxicity(*labelled_sample(documents, labels, ~held_out, per_label))
    score = toxicity_scorer(documents.sparkSession, model)
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), score(F.col("text").cast("string")).alias("score")
    ).withColumn("predicted", (F.col("score") >= reject).cast("int"))


def held_out_ids(doc_id: Column) -> Column:
    """Whether a document is kept for measuring; one without an id isn't."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
