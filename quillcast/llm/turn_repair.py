"""Repair of conversations whose turns are missing, blank, repeated, cut off or given to the wrong speaker.

A repaired conversation is empty, or an optional system turn and then user and assistant turns in alternation.  The
cheapest edits are found over sequences of symbols, one per turn: its speaker and its fault.  Neighbouring symbols
that often stand together are replaced by new ones (Re-Pair), for all conversations of a batch at once.  Each symbol has one
table of the cheapest edits from any state to any other; the table of a new symbol is the min-plus product
of its two parts' tables, so a passage that many conversations share is worked out once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillcast.session import ship_package
from quillcast.sources.sinks import materialize

SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: States of a repaired conversation: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}
BATCH_TURNS = 50_000
MAX_SYMBOLS = 50_000

#: The letters of a row of edits: a string, or two parts that share what they hold with other rows.
Rope = str | tuple
Table = dict[tuple[int, int], tuple[int, Rope]]


def join_ropes(a: Rope, b: Rope) -> Rope:
    return a + b if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= 256 else (a, b)


def rope_pieces(rope: Rope) -> Iterator[str]:
    stack = [rope]
    while stack:
        top = stack.pop()
        if isinstance(top, str):
            yield top
        else:
            stack += (top[1], top[0])


def comes_first(a: Rope, b: Rope) -> bool:
    """Whether ``a`` is less than ``b`` in ASCII order."""
    left, right = rope_pieces(a), rope_pieces(b)
    x = y = ""
    while True:
        x, y = x or next(left, ""), y or next(right, "")
        n = min(len(x), len(y))
        if not n or x[:n] != y[:n]:
            return x < y
        x, y = x[n:], y[n:]


def multiply(first: Table, second: Table) -> Table:
    """The cheapest edits through both parts; equal costs go to the edits that are least in ASCII order."""
    out: Table = {}
    for (start, middle), (cost, edits) in first.items():
        for end in range(4):
            if (middle, end) in second:
                more, then = second[middle, end]
                old = out.get((start, end))
                if old is None or cost + more < old[0]:
                    out[start, end] = cost + more, join_ropes(edits, then)
                elif cost + more == old[0] and comes_first(joined := join_ropes(edits, then), old[1]):
                    out[start, end] = old[0], joined
    return out


def turn_table(role: str, fault: str) -> Table:
    """The edits of one turn by its role's initial and fault (``-``: none, ``t``: cut off, ``x``: must go).

    A turn may be inserted before one that stays.  Two in a row never pay, nor does one before a deleted turn.  So all
    edits of a passage end with the letter of its last turn: none starts another, and parts can be compared on their own.
    """
    table: Table = {(state, state): (DELETE, "D") for state in range(4)}
    starts = [(state, state, 0, "") for state in range(4)]
    starts += [(a, b, INSERT, "I") for (a, initial), b in NEXT.items() if initial != "s"]
    for start, state, cost, edits in starts if fault != "x" else ():
        for (before, initial), end in NEXT.items():
            if before == state and (initial == role or initial != "s"):
                total = cost + (initial != role) * REROLE + (fault == "t") * CUT_OFF
                option = total, edits + ("K" if initial == role else "R")
                table[start, end] = min(option, table.get((start, end), option))
    return table


class Grammar:
    """Symbols with their tables, kept from batch to batch."""

    def __init__(self) -> None:
        self.tables: list[Table] = []
        self.numbers: dict[tuple, int] = {}
        self.repairs: dict[bytes, tuple[int, str]] = {}

    def turn(self, role: str, fault: str) -> int:
        key = ("", fault) if fault == "x" else (role, fault)
        if key not in self.numbers:
            self.numbers[key] = len(self.tables)
            self.tables.append(turn_table(role, fault))
        return self.numbers[key]

    def pair(self, left: int, right: int) -> int:
        if (left, right) not in self.numbers:
            self.numbers[left, right] = len(self.tables)
            self.tables.append(multiply(self.tables[left], self.tables[right]))
        return self.numbers[left, right]

    def compress(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace pairs that occur more than once, most frequent first, until none is left.

        ``owner`` tells the conversation of each symbol.  Pairs that are more frequent than those which overlap them are replaced together.
        """
        while len(symbols) > 1:
            inner = owner[1:] == owner[:-1]
            codes, which, counts = np.unique(symbols[:-1][inner] << 32 | symbols[1:][inner], return_inverse=True, return_counts=True)
            ranks = np.empty(len(codes), dtype=np.int64)
            ranks[np.lexsort((codes, counts))] = np.arange(1, len(codes) + 1)
            ranks[counts < 2] = 0
            if not ranks.any():
                break
            rank = np.zeros(len(symbols) + 1, dtype=np.int64)  # of the pair that starts at a symbol, with a zero at both ends
            rank[1:-1][inner] = ranks[which]
            starts = np.flatnonzero(rank[1:] != rank[:-1]) + 1  # runs of one pair, as in a, a, a
            run = np.searchsorted(starts, np.arange(1, len(symbols)), "right") - 1
            before, after = rank[starts - 1], rank[np.append(starts[1:], len(rank) - 1)]
            own = rank[1:-1]
            at = np.flatnonzero((own > 0) & (own > before[run]) & (own > after[run]) & ((np.arange(1, len(symbols)) - starts[run]) % 2 == 0))
            pairs, which = np.unique(symbols[at] << 32 | symbols[at + 1], return_inverse=True)
            symbols = symbols.copy()
            symbols[at] = np.array([self.pair(int(p >> 32), int(p & 0xFFFFFFFF)) for p in pairs])[which]
            symbols, owner = np.delete(symbols, at + 1), np.delete(owner, at + 1)
        return symbols, owner

    def repair(self, symbols: np.ndarray) -> tuple[int, str]:
        """Cost and letters of the cheapest edits of a whole conversation."""
        key = symbols.tobytes()
        if key not in self.repairs:
            table: Table = {(START, START): (0, "")}
            for symbol in symbols:
                table = multiply(table, self.tables[symbol])
            ends: Table = {(START, START): (0, ""), (ASSISTANT, START): (0, ""), (USER, START): (INSERT, "I")}
            cost, edits = multiply(table, ends)[START, START]
            self.repairs[key] = cost, "".join(rope_pieces(edits))
        return self.repairs[key]


_PLAN = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                   ("audit", pa.string())])


def _plan_batch(grammar: Grammar, held: list[tuple]) -> pa.RecordBatch:
    symbols = np.concatenate([s for *_, s in held])
    owner = np.repeat(np.arange(len(held)), [len(s) for *_, s in held])
    symbols, owner = grammar.compress(symbols, owner)
    bounds = np.searchsorted(owner, np.arange(len(held) + 1))
    rows = [(*facts, *grammar.repair(symbols[lo:hi])) for (*facts, _), lo, hi in zip(held, bounds[:-1], bounds[1:], strict=True)]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PLAN.types, strict=True)], schema=_PLAN)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grammar, held, size = Grammar(), [], 0
    for conv, turns in groupby(_rows(batches), key=lambda r: r[0]):
        symbols, faults, numbers, illegal, last = [], {"b": 0, "d": 0, "t": 0, "-": 0}, [0, None, None], 0, None
        for _, turn, role, fault in turns:
            faults[fault] += 1
            symbols.append(grammar.turn(role, "x" if fault in "bd" else fault))
            illegal += last is not None and last + role not in ("su", "ua", "au")
            last = role
            if turn is not None and turn != numbers[2]:
                numbers = [numbers[0] + 1, turn if numbers[1] is None else numbers[1], turn]
        gaps = numbers[2] - numbers[1] + 1 - numbers[0] if numbers[0] else 0
        held.append((conv, gaps, faults["b"], faults["d"], faults["t"], illegal, np.array(symbols, dtype=np.int64)))
        size += len(symbols)
        if size >= BATCH_TURNS:
            yield _plan_batch(grammar, held)
            held, size = [], 0
            grammar = grammar if len(grammar.tables) < MAX_SYMBOLS and len(grammar.repairs) < MAX_SYMBOLS else Grammar()
    if held:
        yield _plan_batch(grammar, held)


def _turns(turns: DataFrame) -> DataFrame:
    """The four columns of each turn, and those that order turns with the same number: a text's start, then its digest."""
    def text(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    return rows.withColumns({"head": F.substring("text", 1, 64), "digest": F.md5("text")})


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``; ``gaps``, the numbers missing between the first and the last turn; how many turns are ``blank``, a
    ``duplicate`` of an earlier turn's role and text, or ``truncated`` before their last sentence ends, where only the first of these
    faults counts; ``illegal``, the pairs of neighbours whose roles can't follow each other; and ``cost`` and ``audit`` of the edits.
    ``audit`` has one letter per edit: Keep, Rerole, Delete and Insert.

    Turns are ordered by number, nulls first, then by role and text.  Null roles and texts count as empty; turns with a null
    ``conv_id`` are one conversation; other columns are ignored.  An empty table has no plans.
    """
    ship_package(turns.sparkSession)
    rows = _turns(turns)
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    rows = rows.select("conv_id", "turn", "role", "head", "digest", end.alias("end")).repartition("conv_id").selectExpr(
        "*", "row_number() over (partition by conv_id, role, digest order by turn nulls first) > 1 as repeated")
    fault = F.expr("case when end = '' then 'b' when repeated then 'd' when end in ('.', '!', '?') then '-' else 't' end")
    facts = (rows.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "head", "digest")
             .select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault"))
    return facts.mapInArrow(_plan, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, out, size = ["conv_id", "position", "role", "text", "edit"], [], 0
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    for conv, turns in groupby(_rows(batches), key=lambda r: r[0]):
        state, position = START, 0
        _, _, _, audit = next(turns)
        for edit in audit:
            _, _, role, text = next(turns) if edit != "I" else (None, None, "", "")
            if edit == "D":
                continue
            initial = role[:1] if edit == "K" else "a" if state == USER else "u"
            state = NEXT[state, initial]
            out.append((conv, position, role if edit == "K" else ROLES[initial], text, edit))
            position, size = position + 1, size + len(text)
            if size > 1 << 22 or len(out) >= 10_000:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)
                out, size = [], 0
    if out:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id, position, role, text, edit``.

    Turns are read one by one, so a conversation may have any length.  Those of one conversation follow each other within one partition.
    """
    rows = _turns(turns).withColumn("kind", F.lit(1))
    audits = plans.select("conv_id", F.col("audit").alias("text"), F.lit(0).alias("kind"))
    both = rows.unionByName(audits, allowMissingColumns=True).repartition("conv_id")
    both = both.sortWithinPartitions("conv_id", "kind", "turn", "role", "head", "digest").select("conv_id", "turn", "role", "text")
    return both.mapInArrow(_edit, "conv_id long, position long, role string, text string, edit string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    convs, digests = [], []
    for conv, turns in groupby(_rows(batches), key=lambda r: r[0]):
        digest = hashlib.sha256()
        for _, position, role, text, _ in turns:
            digest.update(f"{chr(10) * (position > 0)}{role}:{text}".encode())
        convs.append(conv)
        digests.append(digest.hexdigest())
    yield pa.record_batch([pa.array(convs, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The plan of every ``conv_id`` in ``conversations`` with the SHA-256 of its repaired ``role:text`` lines.

    A conversation without any turn has no faults, no edits and the digest of an empty text.
    """
    spark = turns.sparkSession
    plans = materialize(plan_repairs(turns), spark, "repair-plans")
    digests = apply_repairs(turns, plans).mapInArrow(_digest, "conv_id long, repaired_sha256 string")
    every = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    plans, digests = plans.withColumnRenamed("conv_id", "p"), digests.withColumnRenamed("conv_id", "d")
    out = every.join(plans, F.col("conv_id").eqNullSafe(F.col("p")), "left").join(digests, F.col("conv_id").eqNullSafe(F.col("d")), "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return out.drop("p", "d").fillna(0, counts).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
