"""Token alignment, byte-pair encoding and ranked search against plain versions.  All texts are made up for the tests."""

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest

from circdesk.llm import byte_pairs, lexical_search, token_alignment

PARTS = ["ab", "a", "é", "日本", "𠮷", "z", " ", " ", "\n", "▁", "1", "th", "ing", "er", "<s>", "<|endoftext|>", "\x00", "\t", "\xa0", "　",
         "\x1c", "'s", "!", "՘", "٣"]


def file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def rows():
    """Random texts, nulls, empty texts, a very long word, and rows and ids that repeat."""
    rng = random.Random(3)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 30))) for _ in range(250)]
    texts += [" ".join(rng.choice(["river", "stone", "Cloud", "lamp", "river2"]) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    texts += [None, "", "ab" * 30_000, "river " * 9000]
    return [*enumerate(texts), (3, texts[3]), (3, "another text"), (None, "river stone")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Further columns with names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, ids string, terms int").repartition(3)


def bag(df):
    return collections.Counter(map(tuple, df.collect()))


def test_byte_pairs_equal_the_usual_encoder(docs, rows):
    import tiktoken

    text = file("byte_bpe_multi_50k.tiktoken").decode()
    usual = tiktoken.Encoding("usual", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.read_ranks(text), special_tokens={})
    expected = collections.Counter()
    for doc, t in rows:
        ids = usual.encode_ordinary(t or "")
        digests = [hashlib.sha256(x).hexdigest() for x in (",".join(map(str, ids)).encode(), (t or "").encode())]
        expected[doc, len(ids), *digests] += 1
    assert bag(byte_pairs.encoding_report(docs, text)) == expected


def test_tokens_that_no_merge_makes_stand_for_equal_words_only():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"bc": 257, b"abc": 258, b"xyz": 259}
    encoder = byte_pairs.BytePairEncoder(ranks)
    assert encoder.encode("xyz") == [259]
    assert encoder.encode("xyzab") == [120, 121, 122, 256]
    assert encoder.encode("abcbc") == [258, 257]


def alignment_of(a, a_bytes, b, b_bytes, text):
    """Whole-text ids, groups and links by adding up the tokens' bytes."""
    if not text:
        return [], [], [], []
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    ends = []
    for tokens, known in zip(ids, (a_bytes, b_bytes)):
        if b"".join(known[i] for i in tokens) != (" " + text).encode():
            return [], [], [], []
        ends.append(np.cumsum([len(known[i]) for i in tokens]).tolist())
    shared = sorted(set(ends[0]) & set(ends[1]))
    cuts = [[0, *(e.index(s) + 1 for s in shared)] for e in ends]
    runs = [[",".join(map(str, i[x:y])) for x, y in zip(c, c[1:])] for i, c in zip(ids, cuts)]
    links = [(ids[0][x - 1], ids[1][y - 1]) for x, y in zip(*(c[1:] for c in cuts))]
    return *ids, ["|".join(r) for r in zip(*runs)], links


def test_alignment_matches_whole_texts(docs, rows):
    json, model = file("byte_bpe_50k.json").decode(), file("piece_bpe_32k.model")
    aligner = token_alignment.Aligner(json, model)
    rows = [r for r in rows if len(r[1] or "") < 10_000] + [(-1, "é" * 3000)]
    found = [alignment_of(aligner.a, aligner.a_bytes, aligner.b, aligner.b_bytes, t) for _, t in rows]
    count = collections.Counter(link for *_, links in found for link in links)
    highest = collections.Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    expected = collections.Counter(
        (doc, len(a), len(b), len(groups), len(links), sum(count[p] == highest[p[1]] for p in links), sum(count[p] for p in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
        for (doc, _), (a, b, groups, links) in zip(rows, found)
    )
    docs = docs.sparkSession.createDataFrame(rows, "doc_id long, text string")
    assert bag(token_alignment.alignment_report(docs, json, model)) == expected


class Counting:
    """A tokenizer that counts the texts it encodes."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode(self, text, **options):
        self.texts += 1 if isinstance(text, str) else len(text)
        return self.tokenizer.encode(text, **options)

    def encode_batch(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch(texts, **options)


def test_new_words_are_encoded_together():
    files = file("byte_bpe_50k.json").decode(), file("piece_bpe_32k.model")
    together, single = token_alignment.Aligner(*files), token_alignment.Aligner(*files)
    together.a, together.b = Counting(together.a), Counting(together.b)
    # Made-up words, some of which would share a token with the next word or don't come back from the piece model.
    words = [f"{a}{n}{b}" for n in range(400) for a, b in (("river", ""), ("é", "日本"), (" ", "x"))]
    words += ["end ", "end\n", " ", "\u3000", "a▁", "▁", "▁b", "ab" * 300]
    together.learn(words)
    for word in words:
        single.learn([word])
    assert together == single and together["a▁"] is None and len(together) == len(words)
    assert max(together.a.texts, together.b.texts) < 30


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def best_documents(rows, items, top):
    def terms(t):
        return collections.Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))

    found = [(doc, terms(t)) for doc, t in rows]
    n, length = sum(1 for _, c in found if c), sum(c.total() for _, c in found)
    holding = collections.Counter(t for _, c in found for t in c)
    for item, text in items:
        wanted, scores = terms(text), []
        for doc, c in found:
            m = 75 + 25 * c.total() * n // length
            score = sum(
                k * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t, k in wanted.items() if t in c
            )
            if score:
                scores.append((-score, doc is None, doc))
        for rank, (score, _, doc) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:top], 1):
            yield item, rank, doc, -score


@pytest.mark.parametrize("per_pass,leaf", [(500, 48), (2, 1)])
def test_search_matches_a_full_scan(spark, docs, rows, monkeypatch, per_pass, leaf):
    monkeypatch.setattr(lexical_search, "ITEMS", per_pass)
    monkeypatch.setattr(lexical_search, "_LEAF", leaf)
    items = [(1, "River stone, stone!"), (2, "日本 ab1 th"), (3, None), (4, "nowhere"), (5, "lamp river2 cloud river"), (5, "zab")]
    table = spark.createDataFrame(items, "item_id long, text string")
    assert bag(lexical_search.search_documents(docs, table, 7)) == collections.Counter(best_documents(rows, items, 7))


def test_empty_tables(spark, docs):
    none, text = docs.limit(0), file("byte_bpe_50k.tiktoken").decode()
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert byte_pairs.encoding_report(none, text).count() == 0
    assert token_alignment.alignment_report(none, file("byte_bpe_50k.json").decode(), file("piece_bpe_32k.model")).count() == 0
    assert lexical_search.search_documents(none, items).count() == 0
    assert lexical_search.search_documents(docs, items.limit(0)).count() == 0
