"""Secret scan over a trigram inverted index, with DataFrame functions only.

Every rule is a regular expression.  Its pattern gives a Boolean query over
trigrams that any match must hold.  The index keeps, for each trigram that some
rule names, the documents holding it; intersecting these postings leaves a
rule's candidates, and only they are matched against the pattern.  A rule
without mandatory trigrams is matched against every document.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import product
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SecretRule(NamedTuple):
    """Matches of ``pattern`` count when its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, least=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Published formats of keys and tokens.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("repository_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

_ITEM = re.compile(r"\\x([0-9a-f]{2})|\\(.)|\[(\^?(?:\\.|[^\]\\])+)\]|(\((?:\?i?:)?)|([|)])|([^\\\[(|)])", re.S)
_REPEAT = re.compile(r"([?*+]|\{\d+(?:,\d*)?\})[+?]?")
_MOST = 64  # strings that a part may stand for before it counts as unknown

# A text known only in part: strings of known characters, with None between them for anything else.
_Known = list[tuple]


def _joined(left: _Known, right: _Known) -> _Known:
    return [a + b for a, b in product(left, right if len(left) * len(right) <= _MOST else [(None,)])]


def _known_texts(pattern: str) -> _Known:
    """What every text that matches ``pattern`` looks like, one entry for each alternative."""
    at = 0

    def alternatives() -> _Known:
        nonlocal at
        every: _Known = []
        current: _Known = [()]
        while at < len(pattern):
            m = _ITEM.match(pattern, at)
            if not m:
                raise ValueError(f"unsupported pattern at {pattern[at:at + 20]!r}")
            at = m.end()
            if m[5] == ")":
                break
            if m[5]:
                every, current = every + current, [()]
                continue
            if m[4]:
                item = alternatives()
            elif m[3]:
                plain = not re.search(r"[\^\\]|.-.", m[3]) and len(m[3]) <= 8
                item = [(c,) for c in m[3]] if plain else [(None,)]
            elif m[1]:
                item = [(chr(int(m[1], 16)),)]
            else:
                item = [(None,) if m[2] and m[2].isalnum() or m[6] == "." else (m[2] or m[6],)]
            if r := _REPEAT.match(pattern, at):
                at = r.end()
                if r[1] == "?":
                    item = [(), *item]
                elif r[1] == "*" or r[1].startswith("{0"):
                    item = [(None,)]
                else:
                    item = _joined(item, [(None,)])
            current = _joined(current, item)
        return every + current

    return alternatives()


def trigram_query(pattern: str) -> list[list[str]]:
    """Trigrams of lower-cased text that a match must hold: all of one of the lists.  Empty: there is no such query."""
    query: list[set[str]] = []
    for known in _known_texts(pattern):
        runs = "".join("\0" if c is None else c.lower() for c in known).split("\0")
        every = list(dict.fromkeys(run[i : i + 3] for run in runs for i in range(len(run) - 2)))
        if not every:
            return []
        # Three of them, spread over the text, let through hardly more than all do.
        trigrams = {every[0], every[len(every) // 2], every[-1]}
        if not any(held <= trigrams for held in query):  # else the other list already lets it through
            query = [held for held in query if not trigrams <= held] + [trigrams]
    return [sorted(held) for held in query]


def trigram_postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: ``trigram, row`` for each given trigram and each document that holds it.

    ``row`` names a document by its id and text; equal rows share a posting.
    """
    held = F.transform(F.array(F.lower("text")), lambda t: F.filter(F.array(*map(F.lit, trigrams)), lambda g: F.contains(t, g)))[0]
    return documents.select(F.xxhash64("doc_id", "text").alias("row"), F.explode(held).alias("trigram"))


def _matches(text: Column, rule: SecretRule, order: int) -> Column:
    """Spans of one rule in code points: the lengths of the matches and of the texts between them, added up."""

    def matched(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group))

    def spans(found: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            start = state["at"] + F.length(found["between"][i])
            end = start + F.length(found["matches"][i])
            span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
            return F.struct(
                end.alias("at"),
                F.when(F.length(found["values"][i]) >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
            )

        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(found["matches"]) - 1), start, step)["spans"]

    # An array of one element gives its lambda a value that is computed once.
    found = F.struct(matched(0).alias("matches"), F.split(text, rule.pattern, -1).alias("between"), matched(rule.group).alias("values"))
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), F.transform(F.array(found), spans)[0])


SPANS = "array<struct<start: int, `order`: int, end: int, kind: string>>"


def find_secrets(documents: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + FORMAT_RULES) -> DataFrame:
    """``doc_id, spans`` for every document: secrets by start, then in the order of the rules.

    A span has ``start``, ``end`` (exclusive, in code points) and ``kind``; a
    rule's matches are leftmost and do not overlap.  Texts that are null or
    empty have none.  Repeated rows stay.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    trigrams = sorted({t for query in queries.values() for held in query for t in held})
    with_row = documents.withColumn("row", F.xxhash64("doc_id", "text"))
    if trigrams:
        held = trigram_postings(documents, trigrams).groupBy("row").agg(F.collect_set("trigram").alias("held"))
        asked = [
            reduce(or_, (F.size(F.array_except(F.array(*map(F.lit, needed)), "held")) == 0 for needed in query)).alias(f"is_{kind}")
            for kind, query in queries.items() if query
        ]
        candidates = held.select("row", *asked)
        some = reduce(or_, (F.col(f"is_{kind}") for kind, query in queries.items() if query))
        with_row = with_row.join(candidates.where(some), "row", "left")
    found = [
        F.when(F.col(f"is_{r.kind}"), _matches(F.col("text"), r, i)) if queries[r.kind] else _matches(F.col("text"), r, i)
        for i, r in enumerate(rules)
    ]
    none = F.array().cast(SPANS)
    return with_row.select("doc_id", F.array_sort(F.concat(*(F.coalesce(f, none) for f in found))).alias("spans"))


def secret_report(documents: DataFrame) -> DataFrame:
    """Counts and spans per document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    ``spans`` lists ``kind:start:end`` of every rule, joined by commas;
    ``base_sha256`` is the hash of the same list for the base rules alone.
    """
    base = [r.kind for r in BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(documents).select(
        "doc_id", *map(count, base),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
