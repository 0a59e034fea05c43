"""Repair of conversations whose turns are lost, empty, repeated or mislabelled.

A well-formed conversation has roles ``(s?(ua)+)?``: perhaps a system turn, then
user and assistant in turn.  Turns are kept, given another role, deleted or
inserted, and the cheapest way to a well-formed conversation is found by
weighted interval parsing.  The grammar is in Chomsky normal form: a symbol
``(p, q)`` stands for turns that lead from state p to state q of that pattern,
and is either ``(p, r) (r, q)``, one edited turn, or an inserted one.  The cell of
a span of turns holds the least (cost, audit) of each symbol, where the audit is
the first letters of the edits.  Neighbouring spans are joined from
single turns upwards.  Where a span is cut does not change its cell, because
every symbol names both of its states, so one cut a span is enough.

A turn has at most one fault: ``blank`` (no visible character), ``duplicate`` (role
and text as in an earlier turn) or ``truncated`` (no full stop, exclamation or
question mark at its end).  Blank and duplicate turns are always deleted.

Turns without a number come first; turns of equal number are taken in the order
of role and text.  Null roles and texts count as one space, so such texts are
blank.  Roles other than system, user and assistant (by first letter) must change.
A null conversation id is a conversation of its own.  An empty table gives an
empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain, groupby, tee
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What edits cost; keeping a turn is free.
RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# Turns parsed as one span.
SPAN = 256

START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
# From which state to which a turn of each role leads.
STEPS = {"s": [(START, SYSTEM)],
         "u": [(START, USER), (SYSTEM, USER), (ASSISTANT, USER)],
         "a": [(USER, ASSISTANT)]}
NAMES = {"u": "user", "a": "assistant"}

Cell = dict[tuple[int, int], tuple[int, str]]


def _least(found: Iterable[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for symbol, value in found:
        if symbol not in cell or value < cell[symbol]:
            cell[symbol] = value
    return cell


def join_cells(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans taken as one."""
    return _least(((p, q), (cost + more, audit + rest)) for (p, r), (cost, audit) in left.items()
                  for (s, q), (more, rest) in right.items() if r == s)


def _insertions() -> Cell:
    """All that inserted turns alone can do: nothing, one turn, or one after another."""
    cell = _least([((s, s), (0, "")) for s in range(4)]
                  + [(step, (INSERT, "I")) for role in NAMES for step in STEPS[role]])
    while (further := join_cells(cell, cell)) != cell:
        cell = further
    return cell


INSERTIONS = _insertions()


@lru_cache(maxsize=None)
def turn_cell(code: str) -> Cell:
    """The cell of one turn, before which others may be inserted.

    ``code`` is ``x`` for a turn that must go, else the role's first letter (``o``
    for other roles), in upper case when the turn is truncated."""
    ways = [((s, s), (DELETE, "D")) for s in range(4)]
    if code != "x":
        fault = TRUNCATED if code.isupper() else 0
        ways += [(step, (fault, "K")) for step in STEPS.get(code.lower(), [])]
        ways += [(step, (fault + RENAME, "R")) for role in NAMES for step in STEPS[role]]
    return join_cells(INSERTIONS, _least(ways))


@lru_cache(maxsize=1 << 14)
def span_cell(codes: str) -> Cell:
    """The cell of a span of turns, joined bottom-up by span length."""
    spans = [turn_cell(code) for code in codes]
    while len(spans) > 1:
        spans = [join_cells(*pair) if len(pair) == 2 else pair[0] for pair in batched(spans, 2)]
    return spans[0]


def edits(codes: Iterable[str]) -> Iterator[str]:
    """The letters of the cheapest audit of a conversation (the least of equally cheap ones).

    A long conversation is read span by span, and a letter is given as soon as
    all ways to go on share it."""
    best: Cell = {(START, START): (0, "")}
    for span in batched(codes, SPAN):
        best = join_cells(best, span_cell("".join(span)))
        certain = commonprefix([audit for _, audit in best.values()])
        yield from certain
        best = {symbol: (cost, audit[len(certain):]) for symbol, (cost, audit) in best.items()}
    ends = join_cells(best, INSERTIONS)
    yield from min(ends[START, state] for state in COMPLETE if (START, state) in ends)[1]


def _fault(text: Column, first: Column) -> Column:
    visible = F.rtrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return (F.when(visible == "", "blank").when(~first, "duplicate")
            .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated"))


def _repaired(conversation: object, turns: Iterator[tuple]) -> Iterator[tuple]:
    turns, waiting = tee(turns)
    last = ""
    for edit in edits(turn[-1] for turn in turns):
        number = was = fault = role = text = None
        cost = {"I": INSERT, "D": DELETE, "R": RENAME, "K": 0}[edit]
        if edit != "I":
            _, number, was, text, fault, _ = next(waiting)
        if edit == "D":
            text = None
        else:
            cost += TRUNCATED if fault else 0
            last = was[0] if edit == "K" else "a" if last == "u" else "u"
            role, text = was if edit == "K" else NAMES[last], text or ""
        yield conversation, number, was, fault, edit, cost, role, text


def _summary(conversation: object, turns: Iterator[tuple]) -> tuple:
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    lowest = highest = before = None
    distinct = illegal = total = 0
    audit, digest, joint = [], hashlib.sha256(), ""
    for _, number, was, fault, edit, cost, role, text in turns:
        if edit != "I":
            if number is not None and number != highest:
                lowest, highest, distinct = number if lowest is None else lowest, number, distinct + 1
            if fault:
                faults[fault] += 1
            illegal += before is not None and before + was[:1] not in ("su", "ua", "au")
            before = was[:1]
        if edit != "D":
            digest.update(f"{joint}{role}:{text}".encode())
            joint = "\n"
        audit.append(edit)
        total += cost
    gaps = highest - lowest + 1 - distinct if distinct else 0
    return conversation, gaps, *faults.values(), illegal, total, "".join(audit), digest.hexdigest()


def _by_conversation(batches: Iterator[pa.RecordBatch], treat: Callable[[object, Iterator[tuple]], Iterator[tuple]],
                     columns: list[pa.Field]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by conversation, treated one conversation at a time, however long it is."""
    batches = iter(batches)
    first = next(batches, None)
    if first is None:
        return
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in chain([first], batches))
    schema = pa.schema([pa.field("key", first.schema.field(0).type), *columns])
    treated = chain.from_iterable(treat(key, turns) for key, turns in groupby(rows, itemgetter(0)))
    for some in batched(treated, 1024):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def repair_turns(turns: DataFrame, key: str = "conv_id", number: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Every turn of every conversation with its edit, inserted ones included.

    Columns: ``key``; ``number`` and ``was`` (the role before), null for inserted
    turns; ``fault``; ``edit`` (K kept, R another role, D deleted, I inserted);
    ``cost``; ``role`` and ``text`` as repaired, null for deleted turns.  Rows of a conversation
    follow each other in order, in one partition.  They pass through one task as a
    stream, so a conversation need not fit in memory."""
    some = turns.select(F.col(key).alias("key"), F.col(number).cast("long").alias("number"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(a) for c, a in ((role, "was"), (text, "text"))))
    # copies are found inside the partitions of whole conversations, so texts are shuffled once
    copy = F.row_number().over(Window.partitionBy("key", "was", "text").orderBy("number"))
    judged = some.repartition("key").withColumn("fault", _fault(F.col("text"), copy == 1))
    letter = F.coalesce(F.regexp_extract("was", "^[sua]", 0), F.lit(""))
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "x")
            .when(F.col("fault").isNotNull(), F.upper(F.when(letter == "", "o").otherwise(letter)))
            .otherwise(F.when(letter == "", "o").otherwise(letter)))
    columns = [pa.field("number", pa.int64()), *(pa.field(c, pa.string()) for c in ("was", "fault", "edit")),
               pa.field("cost", pa.int64()), pa.field("role", pa.string()), pa.field("text", pa.string())]
    repaired = judged.withColumn("code", code).sortWithinPartitions("key", "number", "was", "text").mapInArrow(
        lambda batches: _by_conversation(batches, _repaired, columns),
        f"key {some.schema['key'].dataType.simpleString()}, number long, was string, fault string, edit string, "
        "cost long, role string, text string")
    return repaired.withColumnRenamed("key", key)


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_turns``, which must come straight from it.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbouring roles that cannot
    follow each other, both before the repair; ``repaired_sha256`` is the digest
    of the repaired turns as lines of role and text."""
    key = repaired.columns[0]
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    columns = [*(pa.field(c, pa.int64()) for c in counts), pa.field("audit", pa.string()), pa.field("repaired_sha256", pa.string())]
    return repaired.mapInArrow(
        lambda batches: _by_conversation(batches, lambda key, turns: [_summary(key, turns)], columns),
        f"`{key}` {repaired.schema[key].dataType.simpleString()}, {', '.join(f'{c} long' for c in counts)}, "
        "audit string, repaired_sha256 string")
