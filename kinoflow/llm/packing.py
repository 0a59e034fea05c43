"""Packing of tokenised documents into sequences of a fixed length.

Pieces are packed by patterns fitted with non-negative least squares (Krell et
al., 2021).  A pattern is a way to fill a sequence with up to three pieces,
such as 1200 + 600 + 248 tokens.  How often each pattern repeats is fitted to
the histogram of piece lengths and rounded down; the pieces left over are
packed best-fit, longest first.  All of this works on the histogram, which has
one entry per possible length, so planning takes the same time for any number
of documents.  The plan gives each length runs of sequence places, and every
piece finds its place from its number among the pieces of its length.

Null texts count as empty.  A document without tokens still has its end token.
Repeated keys are packed as separate documents.  An empty table gives an empty
result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoflow.llm.numbering import number_in_groups
from kinoflow.llm.scratch import materialise
from kinoflow.sources.tables import read_table

CAPACITY = 2048
END_TOKEN = 0
TOKENIZER_FILE = "word_bpe_49k.json"
# Patterns kept after the first fit.
PATTERNS = 4096
# Most chunks whose tokens a worker remembers.
CHUNKS = 500_000
# Texts whose tokens a worker holds before it passes them on.
TEXTS_TOGETHER = 200
# Parts in which the pieces of one length are numbered.
LENGTH_PARTS = 64


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


# A full stop or comma that ends a word is a token of its own whatever the word.  Behind other letters than
# these it may not be: some turn into a letter and a mark, which joins it.
_WORD_END = re.compile(r"(?<=[0-9A-Za-zÀ-ÖØ-öø-ÿ])([.,])(?=[ \n]|\Z)")


# Words of composed Latin letters only: lower-casing is all the text pipeline does to them.
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def _byte_symbols() -> dict[int, int]:
    """The characters by which byte-level vocabularies write bytes: bytes that do
    not print as themselves are numbered on from 256."""
    printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in printed)}


_BYTE_SYMBOLS = _byte_symbols()


class ChunkEncoder:
    """Token ids of whole texts as little-endian 32-bit numbers.

    The vocabulary's rules never look across a space or line break, nor from a
    Latin letter to a following full stop or comma, so a text's ids are those of its
    chunks in order.  Most chunks recur: the first ``CHUNKS`` different ones are
    tokenised once, others once per group of texts."""

    def __init__(self, definition: str, group_chars: int = 1_000_000):
        self.tokenizer = _tokenizer(definition)
        self.known: dict[str, bytes] = {"": b""}
        self.group_chars = group_chars

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        group, size = [], 0
        for text in texts:
            group.append(_WORD_END.sub(r" \1", text).replace("\n", " ").split(" "))
            size += len(text)
            if size >= self.group_chars:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> Iterator[bytes]:
        new = set().union(*group) - self.known.keys()
        found, other, split = {}, [], self.tokenizer.model.tokenize
        for chunk in new:
            if _PLAIN_WORD.fullmatch(chunk):
                symbols = chunk.lower()
                if not chunk.isascii():
                    symbols = symbols.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
                found[chunk] = b"".join([t.id.to_bytes(4, "little") for t in split(symbols)])
            else:
                other.append(chunk)
        for chunk, ids in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            found[chunk] = np.array(ids.ids, dtype="<u4").tobytes()
        if len(self.known) < CHUNKS:
            self.known.update(found)
            found = self.known
        else:
            found.update((c, self.known[c]) for c in set().union(*group) if c in self.known)
        for chunks in group:
            yield b"".join(map(found.__getitem__, chunks))


def tokenise(df: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
             capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: key, ``piece``, ``start``,
    ``length`` and ``ids`` (32-bit little-endian).

    An end token closes each document; only longer documents are cut.  The
    tokenizer's definition is sent along, so workers need no copy of the file."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())
    end, width = np.array([END_TOKEN], dtype="<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(definition.value)
        parts = (whole.slice(i, TEXTS_TOGETHER) for whole in batches for i in range(0, len(whole), TEXTS_TOGETHER))
        for batch in parts:
            docs, texts = (column.to_pylist() for column in batch.columns)
            rows = {key: [], "piece": [], "start": [], "length": [], "ids": []}
            for doc, ids in zip(docs, encoder.encode([t or "" for t in texts])):
                ids += end
                for i, at in enumerate(range(0, len(ids), width)):
                    piece = ids[at:at + width]
                    for column, value in zip(rows.values(), (doc, i, i * capacity, len(piece) // 4, piece)):
                        column.append(value)
            yield pa.RecordBatch.from_pydict(rows, pa.schema([
                batch.schema.field(0).with_name(key), ("piece", pa.int32()), ("start", pa.int64()),
                ("length", pa.int64()), ("ids", pa.binary())]))

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(
        cut, f"`{key}` {kind}, piece int, start long, length long, ids binary")


def _patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All ways to fill ``capacity`` exactly with one, two or three of the
    lengths, longest first, padded with 0."""
    present = np.zeros(capacity + 1, dtype=bool)
    present[lengths] = True
    present[0] = True  # an unused place
    a, b = np.meshgrid(np.append(lengths, 0), np.append(lengths, 0), indexing="ij")
    c = capacity - a - b
    fits = (a >= b) & (b >= c) & (c >= 0)
    a, b, c = a[fits], b[fits], c[fits]
    return np.column_stack([a, b, c])[present[c]]


def _fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int) -> np.ndarray:
    """Non-negative least squares of pattern repeats to the histogram, by
    multiplicative updates, which never leave the positive range."""
    places = histogram.copy()
    places[0] = 0
    used = patterns > 0
    wanted = (places[patterns] * used).sum(axis=1)
    # no pattern can repeat more often than its rarest length occurs
    repeats = np.where(used, places[patterns], np.inf).min(axis=1) / np.sqrt(len(patterns))
    for _ in range(steps):
        made = np.bincount(patterns.ravel(), np.repeat(repeats, 3), len(histogram))
        repeats *= wanted / np.maximum((made[patterns] * used).sum(axis=1), 1e-9)
    return repeats


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[tuple[int, int]]]]:
    """Fillings of sequences as (repeats, [(length, times), ...]), which use up
    the histogram exactly."""
    left = np.zeros(capacity + 1)
    for length, count in histogram.items():
        left[length] = count
    plan: list[tuple[int, list[tuple[int, int]]]] = []
    patterns = _patterns(np.flatnonzero(left), capacity)
    if len(patterns):
        repeats = _fit_repeats(patterns, left, 60)
        patterns = patterns[np.argsort(-repeats, kind="stable")[:PATTERNS]]
        repeats = _fit_repeats(patterns, left, 300)
        # scale down where a length is overdrawn, then round down
        made = np.bincount(patterns.ravel(), np.repeat(repeats, 3), capacity + 1)
        room = np.minimum(1, left / np.maximum(made, 1e-9))
        room[0] = 1
        repeats = np.floor(repeats * room[patterns].min(axis=1) + 1e-9).astype(int)
        for pattern, times in zip(patterns[repeats > 0].tolist(), repeats[repeats > 0].tolist()):
            runs = [(n, pattern.count(n)) for n in sorted(set(pattern) - {0}, reverse=True)]
            plan.append((times, runs))
            for length, each in runs:
                left[length] -= times * each
    return plan + _best_fit(left.astype(int), capacity)


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Best-fit decreasing on counts: sequences filled alike are one entry."""
    open_by_room: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    for length in range(capacity, 0, -1):
        count = int(left[length])
        room = length
        while count and room < capacity:
            if not open_by_room.get(room):
                room += 1
                continue
            times, runs = open_by_room[room].pop()
            each = min(room // length, max(1, count // times))
            filled = min(times, count // each)
            if filled < times:
                open_by_room[room].append((times - filled, runs))
            open_by_room.setdefault(room - each * length, []).append((filled, runs + [(length, each)]))
            count -= filled * each
        if count:
            each = capacity // length
            for times, held in ((count // each, each), (1, count % each)):
                if times and held:
                    open_by_room.setdefault(capacity - held * length, []).append((times, [(length, held)]))
    return [entry for entries in open_by_room.values() for entry in entries]


def _places(plan: list[tuple[int, list[tuple[int, int]]]]) -> dict[str, np.ndarray]:
    """The plan as runs of places: for each length and first number the first
    sequence, pieces of the run in each sequence, and offset there."""
    next_number: dict[int, int] = {}
    rows, sequence = [], 0
    for times, runs in plan:
        offset = 0
        for length, each in runs:
            number = next_number.get(length, 0)
            rows.append((length, number, sequence, each, offset))
            next_number[length] = number + times * each
            offset += length * each
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return dict(zip(("length", "number", "sequence", "each", "offset"), table.T))


def pack(pieces: DataFrame, key: str = "doc_id", length: str = "length",
         capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, where the piece starts in its sequence.

    ``pieces`` is read twice, so it should be stored.  The histogram that
    reaches the driver has at most ``capacity`` rows."""
    histogram = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_sequences(histogram, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        table = places.value
        order = lambda size, number: size * (1 << 50) + number
        run = np.searchsorted(order(table["length"], table["number"]),
                              order(lengths.to_numpy(), numbers.to_numpy()), side="right") - 1
        ahead = numbers.to_numpy() - table["number"][run]
        return pd.DataFrame({"sequence_id": table["sequence"][run] + ahead // table["each"][run],
                             "offset": table["offset"][run] + ahead % table["each"][run] * lengths.to_numpy()})

    numbered = number_in_groups(pieces, length, key, "__number", LENGTH_PARTS)
    return (numbered.withColumn("__place", place(F.col(length).cast("long"), F.col("__number")))
            .withColumn("sequence_id", F.col("__place.sequence_id"))
            .withColumn("offset", F.col("__place.offset")).drop("__place", "__number"))


def assemble(packed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id``, its ``ids`` and where pieces start."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"),
        F.col("parts.offset").alias("starts"))


def pack_texts(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Pieces of all documents with their checksums and places in sequences."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    pieces = tokenise(docs, os.path.join(folder, TOKENIZER_FILE))
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(materialise(narrow, "token-pieces"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in as few sequences as possible."""
    return pack_texts(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
