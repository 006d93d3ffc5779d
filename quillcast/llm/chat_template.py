"""Compile chat templates and render conversations with a loss mask.

The template language is a small, closed one: text, ``{{ expression }}``,
``{% for x in messages %}``, ``{% if %} / {% elif %} / {% else %}`` and
``{% generation %}`` blocks, whose output a model is trained to produce.
Expressions know strings, numbers, names, fields of a message (``m.role``),
``loop.first`` and ``loop.index0``, ``+``, ``==``, ``!=``, ``and``, ``or``, ``not`` and the filters
``escape``, ``trim``, ``upper`` and ``lower``.  Nothing else can be reached from a template:
no attributes of Python objects, no calls, no imports.

A template is parsed into a syntax tree, constant parts are folded, and the rest
becomes nested Python closures that yield text as the messages arrive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillcast.session import ship_package

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
DEFAULT_TEMPLATE = (
    "{% for m in messages %}{{ '" + TURN + "' }}{{ m.role | escape }}{{ '" + BODY + "' }}"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}{{ '" + END + "' }}\n{% endfor %}")
PART_CHARS = 1 << 20

# What must not stand in a text as it is: "<|" opens every marker of the default
# template; the others mark turns in widespread chat formats.
_CONTROL = re.compile(r"(?:<(?=\||/?s>)|\[(?=/?INST\]))|\\")
_TOKEN = re.compile(r"""\s*(?:'((?:[^'\\]|\\.)*)'|"((?:[^"\\]|\\.)*)"|(\d+)|(==|!=|[-+|.()])|([A-Za-z_]\w*))""")


def escape(text: str) -> str:
    """Break up control strings with a backslash and double the backslashes already there."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"\\(\\?)", r"\1", text)


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


class TemplateError(ValueError):
    """A template uses something outside the language."""


class _Expression:
    """Recursive-descent parser of one expression; nodes are tuples, constants ``("const", value)``."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.strip()
        while at < len(source):
            m = _TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"cannot read {source[at:]!r}")
            single, double, number, sign, name = m.groups()
            text = single if single is not None else double
            if text is not None:
                self.tokens.append(("const", re.sub(r"\\(.)", lambda x: {"n": "\n", "t": "\t"}.get(x[1], x[1]), text)))
            elif number:
                self.tokens.append(("const", int(number)))
            else:
                self.tokens.append(("sign", sign) if sign else ("name", name))
            at = m.end()

    def take(self, *wanted: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "const" and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def parse(self) -> tuple:
        node = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return node

    def either(self) -> tuple:
        node = self.both()
        while self.take("or"):
            node = fold("or", node, self.both())
        return node

    def both(self) -> tuple:
        node = self.negated()
        while self.take("and"):
            node = fold("and", node, self.negated())
        return node

    def negated(self) -> tuple:
        return fold("not", self.negated()) if self.take("not") else self.compared()

    def compared(self) -> tuple:
        node = self.joined()
        while sign := self.take("==", "!="):
            node = fold(sign, node, self.joined())
        return node

    def joined(self) -> tuple:
        node = self.filtered()
        while self.take("+"):
            node = fold("+", node, self.filtered())
        return node

    def filtered(self) -> tuple:
        node = self.value()
        while self.take("|"):
            name = self.tokens.pop(0)[1] if self.tokens else None
            if name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            node = fold(name, node)
        return node

    def value(self) -> tuple:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
            return node
        if not self.tokens or self.tokens[0][0] == "sign":
            raise TemplateError("an expression is missing")
        kind, text = self.tokens.pop(0)
        if kind == "const":
            return kind, text
        node = ("name", text)
        while self.take("."):
            if not self.tokens or self.tokens[0][0] != "name":
                raise TemplateError("a field name is missing")
            node = ("field", node, self.tokens.pop(0)[1])
        return node


OPERATIONS: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "and": lambda a, b: a and b, "or": lambda a, b: a or b,
    "+": lambda a, b: f"{a}{b}", "not": lambda a: not a,
    **{name: lambda a, f=f: f(str(a)) for name, f in FILTERS.items()}}


def fold(operation: str, *parts: tuple) -> tuple:
    """An operation's node, or its value if all parts are constant."""
    if all(p[0] == "const" for p in parts):
        return "const", OPERATIONS[operation](*(p[1] for p in parts))
    return "apply", operation, *parts


def parse(source: str) -> list[tuple]:
    """The syntax tree of a template: text, output, for, if and generation nodes."""
    pieces = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.S)
    at = 0

    def block(*until: str) -> tuple[list[tuple], str]:
        nonlocal at
        nodes: list[tuple] = []
        while at < len(pieces):
            piece, at = pieces[at], at + 1
            if piece.startswith("{{"):
                nodes.append(("out", _Expression(piece[2:-2]).parse()))
            elif not piece.startswith("{%"):
                nodes.append(("out", ("const", piece)))
            else:
                word, _, rest = piece[2:-2].strip().partition(" ")
                if word in until:
                    return _merged(nodes), f"{word} {rest}"
                if word == "for" and (m := re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+messages\s*", rest)):
                    nodes.append(("for", m[1], block("endfor")[0]))
                elif word == "generation":
                    nodes.append(("generation", block("endgeneration")[0]))
                elif word == "if":
                    nodes.append(branch(rest))
                else:
                    raise TemplateError(f"unexpected {piece}")
        if until:
            raise TemplateError(f"{until[-1]} is missing")
        return _merged(nodes), ""

    def branch(condition: str) -> tuple:
        test = _Expression(condition).parse()
        then, ended = block("elif", "else", "endif")
        word, _, rest = ended.partition(" ")
        otherwise = [branch(rest)] if word == "elif" else block("endif")[0] if word == "else" else []
        return "if", test, then, otherwise

    return block()[0]


def _merged(nodes: list[tuple]) -> list[tuple]:
    """Resolve constant conditions and join neighbouring constant text."""
    out: list[tuple] = []
    for node in nodes:
        chosen = (node[2] if node[1][1] else node[3]) if node[0] == "if" and node[1][0] == "const" else [node]
        for n in chosen:
            if n[0] == "out" and n[1][0] == "const" and out and out[-1][0] == "out" and out[-1][1][0] == "const":
                out[-1] = ("out", ("const", f"{out[-1][1][1]}{n[1][1]}"))
            else:
                out.append(n)
    return [n for n in out if n != ("out", ("const", ""))]


def _evaluator(node: tuple) -> Callable[[dict], object]:
    if node[0] == "const":
        return lambda scope, v=node[1]: v
    if node[0] == "name":
        return lambda scope, k=node[1]: scope.get(k, "")
    if node[0] == "field":
        of = _evaluator(node[1])
        return lambda scope, k=node[2]: v.get(k, "") if isinstance(v := of(scope), dict) else ""
    parts, operation = [_evaluator(p) for p in node[2:]], OPERATIONS[node[1]]
    return lambda scope: operation(*(p(scope) for p in parts))


def _renderer(nodes: list[tuple], learned: bool = False) -> Callable[[dict], Iterator[tuple[str, bool]]]:
    steps = []
    for node in nodes:
        if node[0] == "out":
            def step(scope, value=_evaluator(node[1])):
                yield str(value(scope)), learned
        elif node[0] == "generation":
            step = _renderer(node[1], True)
        elif node[0] == "if":
            def step(scope, test=_evaluator(node[1]), a=_renderer(node[2], learned), b=_renderer(node[3], learned)):
                yield from (a if test(scope) else b)(scope)
        else:
            def step(scope, name=node[1], body=_renderer(node[2], learned)):
                for i, message in enumerate(scope["messages"]):
                    yield from body({**scope, name: message, "loop": {"first": i == 0, "index0": i}})
        steps.append(step)

    def run(scope: dict) -> Iterator[tuple[str, bool]]:
        for step in steps:
            yield from step(scope)
    return run


def compile_template(source: str) -> Callable[[Iterable[dict]], Iterator[tuple[str, bool]]]:
    """A function from messages (dicts with ``role`` and ``text``) to ``(text, learned)`` pieces."""
    run = _renderer(parse(source))
    return lambda messages: run({"messages": messages})


_PARTS = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("formatted", pa.string()),
                    ("learned", pa.list_(pa.list_(pa.int64())))])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _format(batches: Iterator[pa.RecordBatch], source: str) -> Iterator[pa.RecordBatch]:
    render, out, held = compile_template(source), [], 0
    for conv, turns in groupby(_rows(batches), key=lambda r: r[0]):
        part, text, spans, size = 0, [], [], 0
        for piece, learned in render({"role": role or "", "text": body or ""} for _, _, role, body in turns):
            if learned and piece:
                if spans and spans[-1][1] == size and text:
                    spans[-1][1] += len(piece)
                else:
                    spans.append([size, size + len(piece)])
            text.append(piece)
            size += len(piece)
            if size > PART_CHARS and not learned:
                out.append((conv, part, "".join(text), spans))
                part, text, spans, held, size = part + 1, [], [], held + size, 0
                if held > PART_CHARS:
                    yield pa.record_batch([*zip(*out, strict=True)], schema=_PARTS)
                    out, held = [], 0
        out.append((conv, part, "".join(text), spans))
        held += size
        if held > PART_CHARS:
            yield pa.record_batch([*zip(*out, strict=True)], schema=_PARTS)
            out, held = [], 0
    if out:
        yield pa.record_batch([*zip(*out, strict=True)], schema=_PARTS)


def format_chats(conversations: DataFrame, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Render each conversation ``(conv_id, turn, role, text)`` with ``template``.

    Returns ``conv_id, part, formatted, learned``: the text, cut into parts of about a
    million characters between pieces of output so that a conversation may have any length, and the
    ``[start, end)`` ranges of each part that a model learns.  Turns are ordered by
    ``turn``, then role and text (nulls first), so ties and repeated rows keep one order.
    A null role or text counts as empty; turns with a null ``conv_id`` are one
    conversation; other columns are ignored.  Parts of a conversation follow each
    other within one partition.
    """
    ship_package(conversations.sparkSession)
    rows = (conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return rows.mapInArrow(lambda b: _format(b, template),
                           "conv_id long, part long, formatted string, learned array<array<long>>")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    out = [[] for _ in names]
    for conv, parts in groupby(_rows(batches), key=lambda r: r[0]):
        turns, loss, n_turns, loss_chars, chars, rest = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, ""
        for _, _, text, spans in parts:
            chars += len(text)
            for lo, hi in spans:
                said = unescape(text[lo:hi])
                loss_chars += len(said)
                loss.update(said.encode())
            *whole, rest = (rest + text).split(END)
            for turn in whole:
                role, _, body = turn.partition(TURN)[2].partition(BODY)
                turns.update(f"{unescape(role)}\n{unescape(body)}\n".encode())
                n_turns += 1
        for column, value in zip(out, (conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars), strict=True):
            column.append(value)
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    yield pa.record_batch([pa.array(c, t) for c, t in zip(out, types, strict=True)], names)


def chat_digests(parts: DataFrame) -> DataFrame:
    """Read conversations back from the output of ``format_chats`` with the default template.

    Per conversation: number of turns, SHA-256 of all ``role \\n text \\n``, and length and SHA-256
    of the text under the loss mask, all unescaped, plus the formatted length.
    """
    return parts.mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, "
                                     "loss_chars long, loss_sha256 string, formatted_chars long")
