"""Chat records of different layouts as one training format.

A record is a JSON object.  Its fingerprint, a hash of the nested field paths
that any known layout uses, selects a declarative mapping to canonical turns of
role and text; other fields do not matter.  Turns are then written with
markers::

    <|turn|>user<|says|>Hello<|end|><|turn|>assistant<|says|>Hi<|end|>

Texts and roles may hold anything: a marker's opening ``<|`` inside them gets a
backslash, and one more if it already has some, which ``unescape`` takes back.
The loss mask lists where the assistant's texts stand, in code points.

A record that is null, no JSON object, or of an unknown layout gives null
results, so that it can be counted and its layout added.  Null texts and roles
count as empty.  A record without turns gives the empty text.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """How records with exactly these ``paths`` become turns.

    Either ``turns`` names a list whose items hold ``role`` and ``text``, or
    ``fields`` lists (role, path) in order.  ``roles`` renames roles."""

    paths: tuple[str, ...]
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    roles: tuple[tuple[str, str], ...] = ()


def listed(turns: str, role: str, text: str, **roles: str) -> list[Layout]:
    """Layouts of a list of turns, filled and empty."""
    paths = (f"{turns}[]", f"{turns}[].{role}", f"{turns}[].{text}")
    filled = Layout(paths, turns, role, text, roles=tuple(roles.items()))
    return [filled, Layout(paths[:1], turns, role, text)]


def single(**fields: str) -> Layout:
    """Layout with one field per turn: field name and its role, in order."""
    return Layout(tuple(fields), fields=tuple((role, path) for path, role in fields.items()))


LAYOUTS = [
    *listed("messages", "role", "content"),
    *listed("conversations", "from", "value", human="user", gpt="assistant"),
    *listed("dialog.turns", "speaker", "text"),
    single(instruction="user", output="assistant"),
    single(instruction="user", input="user", output="assistant"),
    single(prompt="user", completion="assistant"),
    single(system="system", prompt="user", response="assistant"),
    single(prompt="user", response="assistant"),
]


def field_paths(value: object, at: str = "") -> Iterator[str]:
    """Paths of all fields below a JSON value, list items written as ``[]``."""
    if isinstance(value, dict):
        for name, inner in value.items():
            path = f"{at}.{name}" if at else name
            if not isinstance(inner, (dict, list)):
                yield path
            yield from field_paths(inner, path)
    elif isinstance(value, list):
        yield f"{at}[]"
        for inner in value:
            yield from field_paths(inner, f"{at}[]")


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


class Canonical:
    """Turns records into canonical turns by the mapping their fingerprint selects."""

    def __init__(self, layouts: list[Layout]):
        self.mappings = {fingerprint(set(layout.paths)): layout for layout in layouts}
        self.paths = {path for layout in layouts for path in layout.paths}

    def turns(self, record: str | None) -> tuple[str | None, list[tuple[str, str]] | None]:
        """The record's fingerprint and its turns."""
        try:
            value = json.loads(record or "null")
        except ValueError:
            return None, None
        if not isinstance(value, dict):
            return None, None
        mark = fingerprint(self.paths.intersection(field_paths(value)))
        layout = self.mappings.get(mark)
        if layout is None:
            return mark, None
        if layout.fields:
            found = [(role, self._at(value, path)) for role, path in layout.fields]
        else:
            names = dict(layout.roles)
            items = [t for t in self._at(value, layout.turns) if isinstance(t, dict)]
            found = [(names.get(t.get(layout.role), t.get(layout.role)), t.get(layout.text)) for t in items]
        return mark, [(self._text(role), self._text(text)) for role, text in found]

    @staticmethod
    def _at(value: dict, path: str) -> object:
        for name in path.split("."):
            value = value[name]
        return value

    @staticmethod
    def _text(value: object) -> str:
        if isinstance(value, str):
            return value
        return "" if value is None else json.dumps(value, ensure_ascii=False)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def write_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and start and end of each text to learn."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head, body = TURN + escape(role) + SAYS, escape(text)
        at += len(head)
        if role == LEARNED_ROLE:
            mask.append((at, at + len(body)))
        at += len(body) + len(END)
        parts += [head, body, END]
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text."""
    turns = [piece.split(SAYS) for piece in formatted.replace(END, "").split(TURN)[1:]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def format_records(df: DataFrame, record: str = "record", layouts: list[Layout] | None = None) -> DataFrame:
    """Add ``layout`` (the fingerprint), ``formatted`` and ``loss_mask``."""
    known = layouts or LAYOUTS

    @F.pandas_udf("layout string, formatted string, loss_mask array<struct<start: int, end: int>>")
    def convert(records: pd.Series) -> pd.DataFrame:
        canonical, rows = Canonical(known), []
        for text in records:
            mark, turns = canonical.turns(text)
            formatted, mask = (None, None) if turns is None else write_turns(turns)
            rows.append((mark, formatted, mask and [{"start": a, "end": b} for a, b in mask] or mask))
        return pd.DataFrame(rows, columns=["layout", "formatted", "loss_mask"])

    result = df.withColumn("__chat", convert(F.col(record)))
    for name in ("layout", "formatted", "loss_mask"):
        result = result.withColumn(name, F.col("__chat")[name])
    return result.drop("__chat")


def digest_formatted(df: DataFrame) -> DataFrame:
    """Add counts and digests of what the formatted text and its mask hold once
    read back: ``n_turns``, ``turns_sha256``, ``loss_chars``, ``loss_sha256`` and
    ``formatted_chars``."""
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(formatted: pd.Series, masks: pd.Series) -> pd.DataFrame:
        rows = []
        for text, mask in zip(formatted, masks):
            if text is None:
                rows.append((None,) * 5)
                continue
            turns = read_turns(text)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            learned = "".join(unescape(text[m["start"]:m["end"]]) for m in mask)
            rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                         hashlib.sha256(learned.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=names).astype(
            {"n_turns": "Int64", "loss_chars": "Int64", "formatted_chars": "Int64"})

    result = df.withColumn("__digest", digest("formatted", "loss_mask"))
    for name in names:
        result = result.withColumn(name, F.col("__digest")[name])
    return result.drop("__digest")
