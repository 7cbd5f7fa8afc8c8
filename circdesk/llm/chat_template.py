"""Chat formatting: a small sandboxed template language compiled to Python closures.

A template is text with ``{{ expression }}`` and the statements ``for``, ``if``
/ ``elif`` / ``else`` and ``generation``.  It is parsed to a syntax tree,
constant parts are folded, and each remaining node becomes one closure.
Rendering yields pieces of text with a flag that tells whether the piece lies
between ``generation`` markers, that is, whether a model is trained on it.

The sandbox: expressions reach only the variables passed in, the keys of
mappings, literals, ``== != + and or not`` and the filters in ``FILTERS``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Strings that mark turns in a formatted conversation.
CONTROLS = ("[INST]", "[/INST]", "<s>", "</s>", "[ROLE]", "[TEXT]", "[/ROLE]")

CHAT_TEMPLATE = (
    "{% for message in messages %}"
    "{% if message.role == 'user' %}[INST]{{ message.text | escape }}[/INST]"
    "{% elif message.role == 'assistant' %}<s>{% generation %}{{ message.text | escape }}{% endgeneration %}</s>"
    "{% else %}[ROLE]{{ message.role | escape }}[TEXT]{{ message.text | escape }}[/ROLE]{% endif %}"
    "{% endfor %}"
)

_LOOKALIKE = re.compile("|".join(f"{re.escape(c[0])}\\\\*{re.escape(c[1:])}" for c in CONTROLS))
_ESCAPED = re.compile("|".join(f"{re.escape(c[0])}\\\\+{re.escape(c[1:])}" for c in CONTROLS))
_CONTROL = re.compile("(" + "|".join(map(re.escape, CONTROLS)) + ")")


def escape(text: str) -> str:
    """Add a backslash after the first character of each control string, already escaped ones included."""
    return _LOOKALIKE.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower,
}


# -- syntax tree -------------------------------------------------------------------

@dataclass(frozen=True)
class Const:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Key:
    of: object
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter applied to its operands."""

    op: str
    args: tuple


@dataclass(frozen=True)
class Output:
    value: object


@dataclass(frozen=True)
class If:
    test: object
    then: tuple
    other: tuple


@dataclass(frozen=True)
class For:
    name: str
    items: object
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


class TemplateError(ValueError):
    """The template is not in the language."""


_OPS: dict[str, Callable] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: f"{a}{b}" if isinstance(a, str) or isinstance(b, str) else a + b,
    "not": lambda a: not a,
    **{f"|{name}": (lambda f: lambda v: f(str(v)))(f) for name, f in FILTERS.items()},
}
_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKEN = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[+|.()]))""")


class _Expression:
    """Recursive descent over the tokens of one expression."""

    def __init__(self, source: str):
        self.tokens: list[tuple[str, str]] = []
        at, source = 0, source.rstrip()
        while at < len(source):
            m = _TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"unexpected text in expression: {source[at:at + 20]!r}")
            self.tokens.append((("text", "number", "name", "sign")[m.lastindex - 1], m[m.lastindex]))
            at = m.end()

    def take(self, *values: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "text" and self.tokens[0][1] in values:
            return self.tokens.pop(0)[1]
        return None

    def whole(self):
        value = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return value

    def either(self):
        left = self.both()
        while self.take("or"):
            left = Apply("or", (left, self.both()))
        return left

    def both(self):
        left = self.negated()
        while self.take("and"):
            left = Apply("and", (left, self.negated()))
        return left

    def negated(self):
        return Apply("not", (self.negated(),)) if self.take("not") else self.compared()

    def compared(self):
        left = self.joined()
        while op := self.take("==", "!="):
            left = Apply(op, (left, self.joined()))
        return left

    def joined(self):
        left = self.operand()
        while self.take("+"):
            left = Apply("+", (left, self.operand()))
        return left

    def operand(self):
        if not self.tokens:
            raise TemplateError("an expression ends too early")
        if self.take("("):
            value = self.either()
            if not self.take(")"):
                raise TemplateError("a parenthesis is not closed")
        else:
            kind, token = self.tokens.pop(0)
            if kind == "text":
                value = Const(re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), token[1:-1]))
            elif kind == "number":
                value = Const(int(token))
            elif kind == "name":
                value = Const(token == "true") if token in ("true", "false") else Name(token)
            else:
                raise TemplateError(f"unexpected {token!r}")
        while op := self.take(".", "|"):
            kind, name = self.tokens.pop(0) if self.tokens else ("", "")
            if kind != "name" or op == "|" and name not in FILTERS:
                raise TemplateError(f"unknown {'filter' if op == '|' else 'key'} {name!r}")
            value = Key(value, name) if op == "." else Apply(f"|{name}", (value,))
        return value


def parse(source: str) -> tuple:
    """The template's syntax tree."""
    parts = [p for p in _TAG.split(source) if p]

    def block(*ends: str) -> tuple[tuple, str]:
        """Nodes up to a statement whose first word is in ``ends``, and that statement."""
        nodes: list = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                nodes.append(Output(_Expression(part[2:-2]).whole()))
            elif not part.startswith("{%"):
                nodes.append(Output(Const(part)))
            else:
                statement = part[2:-2].strip()
                word, _, rest = statement.partition(" ")
                if word in ends:
                    return tuple(nodes), statement
                if word == "if":
                    nodes.append(branch(rest))
                elif word == "for" and (m := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest.strip(), re.S)):
                    nodes.append(For(m[1], _Expression(m[2]).whole(), block("endfor")[0]))
                elif statement == "generation":
                    nodes.append(Generation(block("endgeneration")[0]))
                else:
                    raise TemplateError(f"unknown or misplaced statement {statement!r}")
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return tuple(nodes), ""

    def branch(test: str) -> If:
        then, end = block("elif", "else", "endif")
        if end.startswith("elif"):
            other: tuple = (branch(end[4:]),)
        else:
            other = block("endif")[0] if end == "else" else ()
        return If(_Expression(test).whole(), then, other)

    return block()[0]


def fold(node):
    """Replace what does not depend on variables by its value, and join adjacent constant text."""
    if isinstance(node, tuple):
        out: list = []
        for x in node:
            x = fold(x)
            for y in x if isinstance(x, tuple) else (x,):
                if isinstance(y, Output) and isinstance(y.value, Const):
                    if out and isinstance(out[-1], Output) and isinstance(out[-1].value, Const):
                        y = Output(Const(f"{out.pop().value.value}{y.value.value}"))
                    if y.value.value == "":
                        continue
                out.append(y)
        return tuple(out)
    if isinstance(node, Apply):
        args = tuple(map(fold, node.args))
        if node.op in _OPS and all(isinstance(a, Const) for a in args):
            return Const(_OPS[node.op](*(a.value for a in args)))
        if node.op in ("and", "or") and isinstance(args[0], Const):
            return args[1] if bool(args[0].value) == (node.op == "and") else args[0]
        return Apply(node.op, args)
    if isinstance(node, If):
        test = fold(node.test)
        if isinstance(test, Const):
            return fold(node.then if test.value else node.other)
        return If(test, fold(node.then), fold(node.other))
    if isinstance(node, Output):
        return Output(fold(node.value))
    if isinstance(node, Key):
        return Key(fold(node.of), node.name)
    if isinstance(node, For):
        return For(node.name, fold(node.items), fold(node.body))
    if isinstance(node, Generation):
        return replace(node, body=fold(node.body))
    return node


# -- closures ----------------------------------------------------------------------

def _value(node) -> Callable[[dict], object]:
    if isinstance(node, Const):
        return lambda env, v=node.value: v
    if isinstance(node, Name):
        return lambda env, n=node.name: env.get(n, "")
    if isinstance(node, Key):
        of = _value(node.of)

        def key(env, name=node.name):
            found = of(env)
            return found.get(name, "") if isinstance(found, Mapping) else ""

        return key
    args = tuple(map(_value, node.args))
    if node.op == "and":
        return lambda env: args[0](env) and args[1](env)
    if node.op == "or":
        return lambda env: args[0](env) or args[1](env)
    op = _OPS[node.op]
    return lambda env: op(*(a(env) for a in args))


def _render(node, marked: bool = False) -> Callable[[dict], Iterator[tuple[str, bool]]]:
    if isinstance(node, tuple):
        steps = tuple(_render(x, marked) for x in node)

        def all_of(env):
            for step in steps:
                yield from step(env)

        return all_of
    if isinstance(node, Generation):
        return _render(node.body, True)
    if isinstance(node, Output):
        value = _value(node.value)

        def output(env):
            yield str(value(env)), marked

        return output
    if isinstance(node, If):
        test, then, other = _value(node.test), _render(node.then, marked), _render(node.other, marked)
        return lambda env: (then if test(env) else other)(env)
    items, body = _value(node.items), _render(node.body, marked)

    def loop(env, name=node.name):
        found = items(env)
        for item in found if isinstance(found, Iterable) and not isinstance(found, (str, Mapping)) else ():
            yield from body({**env, name: item})

    return loop


def compile_template(source: str) -> Callable[[Iterable[Mapping]], Iterator[tuple[str, bool]]]:
    """A function that renders messages to (text, is generated) pieces, reading them one at a time."""
    render = _render(fold(parse(source)))
    return lambda messages: render({"messages": messages})


# -- DataFrames --------------------------------------------------------------------

def format_conversations(conversations: DataFrame, template: str = CHAT_TEMPLATE, part_chars: int = 4_000_000) -> DataFrame:
    """Format each conversation (``conv_id, turn, role, text``) with a template.

    Returns ``conv_id, part, n_turns, formatted, loss_spans``: the text of a
    conversation and the code-point ranges in it that a model is trained on.
    A conversation longer than ``part_chars`` comes in several parts, cut
    between turns, so that no task holds one whole; parts follow each other.
    Turns go by ``turn``, then role and text; a null role or text counts as
    empty, repeated rows stay, and rows without an id form one conversation.
    """

    def parts(conv, rows, render):
        state = {"turns": 0}

        def messages():
            for row in rows:
                state["turns"] += 1
                yield row

        part, text, spans, at, before, seen = 0, [], [], 0, 0, 0
        for piece, generated in render(messages()):
            if state["turns"] != seen:  # the first piece of a turn
                seen = state["turns"]
                if at >= part_chars:
                    yield conv, part, seen - 1 - before, "".join(text), spans
                    part, text, spans, at, before = part + 1, [], [], 0, seen - 1
            if generated:
                spans.append({"start": at, "end": at + len(piece)})
            text.append(piece)
            at += len(piece)
        yield conv, part, state["turns"] - before, "".join(text), spans

    schema = pa.schema([
        ("conv_id", pa.int64()), ("part", pa.int32()), ("n_turns", pa.int32()), ("formatted", pa.string()),
        ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ])

    def run(batches):
        render = compile_template(template)
        rows = (row for b in batches for at in range(0, b.num_rows, 500) for row in b.slice(at, 500).to_pylist())
        held, size = [], 0
        for conv, own in groupby(rows, key=lambda r: r["conv_id"]):
            for row in parts(conv, own, render):
                held.append(row)
                size += len(row[3])
                if size >= part_chars or len(held) >= 2000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)

    ordered = (
        conversations.select(
            F.col("conv_id").cast("long"), F.col("turn").cast("long"),
            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.mapInArrow(
        run, "conv_id long, part int, n_turns int, formatted string, loss_spans array<struct<start: long, end: long>>"
    )


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The (role, text) turns of text formatted with ``CHAT_TEMPLATE``, as they were before formatting."""
    pieces = _CONTROL.split(formatted)
    at = 1
    while at < len(pieces):
        if pieces[at] == "[ROLE]":
            yield unescape(pieces[at + 1]), unescape(pieces[at + 3])
            at += 6
        else:
            yield "user" if pieces[at] == "[INST]" else "assistant", unescape(pieces[at + 1])
            at += 4


def read_back(formatted: DataFrame) -> DataFrame:
    """Digest of what the formatted conversations say, to compare with their source.

    Takes ``format_conversations`` of ``CHAT_TEMPLATE`` and returns ``conv_id,
    n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``: hashes of
    role, line break, text, line break of each turn, and of the text that a
    model is trained on, both unescaped.
    """
    types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(conv: int | None, parts: Iterator[dict]) -> tuple:
        turns, loss = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = chars = 0
        for part in parts:
            text = part["formatted"]
            chars += len(text)
            for role, said in read_turns(text):
                n_turns += 1
                turns.update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
            for span in part["loss_spans"]:
                said = unescape(text[span["start"] : span["end"]])
                loss_chars += len(said)
                loss.update(said.encode("utf-8", "surrogatepass"))
        return conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    def run(batches: Iterator[pa.RecordBatch]):
        # Parts of a conversation follow each other within a partition.
        rows = (row for b in batches for at in range(0, b.num_rows, 100) for row in b.slice(at, 100).to_pylist())
        found = (digest(conv, parts) for conv, parts in groupby(rows, key=lambda r: r["conv_id"]))
        while block := list(islice(found, 5000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block), types)], names=names)

    return formatted.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
