"""Near-duplicate texts by an exact join on rare shingles, after a chosen-path join.

Two texts are linked when the Jaccard similarity of their sets of 5-word
shingles is at least 0.8.  With all shingles in one order, two such sets share one
of their first fifth, so only texts that do are looked at.  Rare shingles come
first in that order, which keeps the texts that share one few.

Where many texts share a shingle, a chosen-path join (Christiani, Pagh and Sivertsen,
2018) finds most groups among them first.  Each set is embedded in 64 min-wise tokens.  A run starts with all sets in one
bucket and splits it on sampled tokens: sets that share the sampled token go on
together.  Small buckets are compared by brute force, larger ones are split again.
Runs are repeated until a further round merges hardly any groups.

All texts that share a rare shingle and are not yet in one group are then compared, so
no link is missed.  All members of each group are compared exactly with each other.

Texts with the same words form a class and are compared once.  Texts of fewer
than five words have one shingle of all their words.  Texts without a word, null
included, are linked with nothing.

Rows are told apart by a number of their own: ids may be repeated or null.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinoflow.llm.links import components, exact_links, spanning_labels, whole_buckets
from kinoflow.llm.scratch import materialise
from kinoflow.llm.text import words
from kinoflow.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
TOKENS = 64
# Estimated similarity from which texts in a bucket are taken for candidates:
# four standard deviations of the estimate below SIMILARITY.
CANDIDATE = 0.6
RUNS = 4
TARGET_RECALL = 0.99
BUCKET = 512
LEVELS = 4
# Texts converted at once, which bounds a worker's memory.
BATCH = 500
# Texts that tell which shingles are common, and how many of those are kept.  They
# only decide the order of the shingles, never which links are found.
ORDER_TEXTS = 20_000
ORDER_SHINGLES = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of the SplitMix generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


# Odd factors, one for each token's hash.
_HASHES = _mix(np.arange(1, TOKENS + 1, dtype=np.uint64) * _ODD) | np.uint64(1)


def shingle_set(codes: np.ndarray, n: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the n-word shingles of a text given as word hashes."""
    codes = codes.astype(np.uint64)
    length = max(1, len(codes) - n + 1)
    total = np.zeros(length, dtype=np.uint64)
    for i in range(min(n, len(codes))):
        total = total * _ODD + codes[i:i + length]
    return np.unique(_mix(total))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The least shingle under each of 64 hashes.  Every token is drawn from the whole
    set, so the share of equal tokens spreads no more for short texts than for long ones."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        least = np.minimum(least, (_HASHES[:, None] * shingles[start:start + 4096]).min(axis=1))
    return _mix(least).astype(np.uint32)


def common_shingles(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """The shingles found most often in some of the texts, sorted, and how often."""
    some = docs.sample(min(1.0, ORDER_TEXTS / max(1, docs.count())), seed=1)
    coded = some.select(F.transform(words(text), lambda w: F.xxhash64(w)).alias("codes")).filter("size(codes) > 0")

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BATCH):
                sets = [shingle_set(c) for c in batch["codes"][start:start + BATCH]]
                yield pd.DataFrame({"shingle": np.concatenate(sets).astype(np.int64)})

    found = (coded.mapInPandas(shingles, "shingle long").groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
             .filter("n > 2").orderBy(F.desc("n"), "shingle").limit(ORDER_SHINGLES).toPandas())
    values, times = found["shingle"].to_numpy().astype(np.uint64), found["n"].to_numpy()
    order = np.argsort(values)
    return values[order], times[order]


def rarest(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The first shingles of a set, rare ones before common ones: so many that any set of
    at least SIMILARITY with it has one of them among its own."""
    needed = len(shingles) - int(np.ceil(SIMILARITY * len(shingles) - 1e-6)) + 1
    values, times = common
    place = np.searchsorted(values, shingles)
    known = np.append(values, np.uint64(0))[place] == shingles
    known &= place < len(values)
    rare, rest = shingles[~known][:needed], shingles[known]
    return np.concatenate([rare, rest[np.lexsort((rest, times[place[known]]))][:needed - len(rare)]])


def parity_map(shingles: np.ndarray) -> np.ndarray:
    """For each remainder of the shingles, whether an odd number of them has it.  There are
    as many remainders as shingles, rounded up to a power of two, and 8 at least."""
    width = max(8, 1 << (len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(width - 1)).astype(int), minlength=width) % 2 == 1)


def sketch_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: a number of its own, its id, the carried columns, and the
    class hash, sketch, shingle set, rarest shingles and parity map of its text, null
    without a word.  The numbers hold once the result is stored."""
    common = common_shingles(docs, text)
    coded = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(key).cast("long").alias("doc_id"), *carried,
                        F.transform(words(text), lambda w: F.xxhash64(w)).alias("codes"))
    schema = T.StructType([*coded.drop("codes").schema.fields,
                           *(T.StructField(c, T.BinaryType()) for c in ("class", "sketch", "content", "rarest", "parity"))])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(start, BATCH) for b in batches for start in range(0, b.num_rows, BATCH)):
            made = []
            for codes in batch.column("codes"):
                if not codes.is_valid or not len(codes):
                    made.append((None,) * 5)
                    continue
                codes = codes.values.to_numpy(zero_copy_only=False)
                shingles = shingle_set(codes)
                made.append((hashlib.blake2b(codes.tobytes(), digest_size=16).digest(), sketch(shingles).tobytes(),
                             (shingles >> np.uint64(32)).astype(np.uint32).tobytes(),
                             rarest(shingles, common).tobytes(), parity_map(shingles).tobytes()))
            own = [batch.column(c) for c in batch.schema.names if c != "codes"]
            yield pa.RecordBatch.from_arrays([*own, *(pa.array(c, pa.binary()) for c in zip(*made))], schema.names)

    return coded.mapInArrow(convert, schema)


def _children(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Split every node on one sampled token, and now and then on a second one,
    1 / SIMILARITY tokens on average."""
    for batch in batches:
        path = batch["path"].to_numpy().astype(np.uint64)
        tokens = np.frombuffer(b"".join(batch["sketch"]), dtype=np.uint32).reshape(-1, TOKENS)
        for turn in (1, 2):
            drawn = _mix(path + np.array([turn], dtype=np.uint64) * _ODD)
            goes = np.full(len(path), True) if turn == 1 else drawn < np.uint64(int((1 / SIMILARITY - 1) * 2 ** 64))
            place = (_mix(drawn) % np.uint64(TOKENS)).astype(int)
            child = _mix(drawn ^ (tokens[np.arange(len(path)), place].astype(np.uint64) * _ODD))
            yield pd.DataFrame({"path": child[goes].astype(np.int64), "id": batch["id"].to_numpy()[goes]})


def _alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Groups of texts in each bucket with similar sketches, unless all of a group are
    known to belong together.  Rows are sorted by bucket.  A group is numbered by its
    members, so it has the same number in every bucket that holds it."""
    for rows in whole_buckets(batches, "path"):
        path, ids, known = (rows[c].to_numpy() for c in ("path", "id", "known"))
        tokens = np.frombuffer(b"".join(rows["sketch"]), dtype=np.uint32).reshape(-1, TOKENS)
        starts = np.append(np.flatnonzero(np.append(True, path[1:] != path[:-1])), len(path))
        sizes, first = np.diff(starts), np.arange(len(path))
        pairs = starts[:-1][sizes == 2]  # most buckets hold two texts
        pairs = pairs[(tokens[pairs] == tokens[pairs + 1]).mean(axis=1) >= CANDIDATE]
        first[pairs + 1] = pairs
        for start, size in zip(starts[:-1][sizes > 2], sizes[sizes > 2]):
            equal = np.zeros((size, size), dtype=np.uint8)
            for column in tokens[start:start + size].T:
                equal += column[:, None] == column[None, :]
            first[start:start + size] = start + spanning_labels(equal >= CANDIDATE * TOKENS)
        apart = np.zeros(len(path), dtype=bool)
        apart[first[known != known[first]]] = True
        number = np.zeros(len(path), dtype=np.uint64)
        np.add.at(number, first, _mix(ids.astype(np.uint64) + _ODD))
        goes = apart[first]
        yield pd.DataFrame({"group": number[first][goes].astype(np.int64), "id": ids[goes]})


def _similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that hold the similar texts of each group together, compared on their whole
    sets; rows are sorted by group."""
    for rows in whole_buckets(batches, "group"):
        group, ids, content = (rows[c].to_numpy() for c in ("group", "id", "content"))
        starts = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group))
        first = np.concatenate([start + spanning_labels(jaccard_links(content[start:end]))
                                for start, end in zip(starts[:-1], starts[1:])])
        moved = first != np.arange(len(ids))
        yield pd.DataFrame({"a": ids[moved], "b": ids[first[moved]]})


def similar_links(groups: DataFrame, contents: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that hold the similar texts of each ``group`` together."""
    return (groups.join(contents, "id").select("group", "id", "content").repartition("group")
            .sortWithinPartitions("group", "id").mapInPandas(_similar, "a long, b long").distinct())


def sampled_links(sketches: DataFrame, contents: DataFrame, groups: DataFrame | None, first_run: int,
                  runs: int = RUNS, bucket: int = BUCKET) -> DataFrame:
    """Links (``a``, ``b``) of similar texts found by some runs over ``id`` and ``sketch``.

    ``contents`` has the ``id`` and shingle set of every text, ``groups`` the components
    known so far, whose texts are not compared with each other again."""
    seeds = F.explode(F.array(*[F.xxhash64(F.lit(r)) for r in range(first_run, first_run + runs)]))
    nodes, buckets = sketches.select(seeds.alias("path"), "id", "sketch"), None
    for level in range(1, LEVELS + 1):
        children = materialise(nodes.mapInPandas(_children, "path long, id long"), "join-buckets")
        sizes = children.groupBy("path").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        shared = children.join(sizes, "path")
        if level == LEVELS:
            # what splitting does not part is dealt out at random, anew in each run
            part = F.pmod(F.xxhash64("id", "path"), F.ceil(F.col("n") / bucket))
            ready = shared.withColumn("path", F.when(F.col("n") > bucket, F.xxhash64("path", part)).otherwise(F.col("path")))
        else:
            ready = shared.filter(F.col("n") <= bucket)
        buckets = ready.select("path", "id") if buckets is None else buckets.union(ready.select("path", "id"))
        large = sizes.filter(F.col("n") > bucket)
        if level == LEVELS or large.isEmpty():
            break
        nodes = children.join(large, "path").join(sketches, "id").select("path", "id", "sketch")
    known = sketches.withColumn("known", F.col("id")) if groups is None else sketches.join(groups, "id", "left").select(
        "id", "sketch", F.coalesce("component", "id").alias("known"))
    alike = (buckets.join(known, "id").select("path", "id", "sketch", "known").repartition("path")
             .sortWithinPartitions("path", "id").mapInPandas(_alike, "group long, id long").distinct())
    return similar_links(materialise(alike, "alike-texts"), contents)


def jaccard_links(sets: list[bytes], similarity: float = SIMILARITY) -> np.ndarray:
    """Which of the sets have at least that Jaccard similarity."""
    sets = [np.frombuffer(s, dtype=np.uint32) for s in sets]
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # shingles of one text only add nothing to any intersection
    number = np.cumsum(times > 1) - 1
    row, column = row[times[code] > 1], number[code[times[code] > 1]]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, 8192):
        part = slice(*np.searchsorted(column, [start, start + 8192]))
        table = np.zeros((len(sets), 8192), dtype=np.float32)
        table[row[part], column[part] - start] = 1
        common += table @ table.T
    return common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6


def _sharing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Groups of texts that share a shingle, numbered by their members.  Rows are sorted by
    shingle and size; a group ends where the next text is too large for a link."""
    for rows in whole_buckets(batches, "shingle"):
        shingle, size, ids = (rows[c].to_numpy() for c in ("shingle", "size", "id"))
        apart = (shingle[1:] != shingle[:-1]) | (size[:-1] < SIMILARITY * size[1:] - 1e-6)
        starts = np.flatnonzero(np.append(True, apart))
        n = np.diff(np.append(starts, len(ids)))
        group = np.repeat(np.add.reduceat(_mix(ids.astype(np.uint64) + _ODD), starts), n)
        n = np.repeat(n, n)
        yield pd.DataFrame({"group": group.astype(np.int64), "n": n, "id": ids})[n > 1]


def sharing_texts(texts: DataFrame) -> DataFrame:
    """``group``, its size ``n`` and ``id`` of all texts (``id``, ``size``, ``rarest``) that share
    one of their rarest shingles.  Every two similar texts are together in a group."""
    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"shingle": np.frombuffer(b"".join(batch["rarest"]), dtype=np.int64),
                                **{c: np.repeat(batch[c].to_numpy(), batch["rarest"].str.len() // 8) for c in ("size", "id")}})

    rows = texts.select("id", "size", "rarest").mapInPandas(shingles, "shingle long, size int, id long")
    return (rows.repartition("shingle").sortWithinPartitions("shingle", "size")
            .mapInPandas(_sharing, "group long, n long, id long").distinct())


def possible_links(parities: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """Which sets may have at least SIMILARITY, by their parity maps.

    Two maps differ in no more places than the sets do in shingles, so no similar
    pair is ruled out.  The map of a larger set is folded to the width of the smaller's."""
    possible = np.zeros((len(sizes), len(sizes)), dtype=bool)
    widths = np.array([len(p) for p in parities])
    allowed = (1 - SIMILARITY) / (1 + SIMILARITY) * (sizes[:, None] + sizes[None, :]) + 1e-3
    for width in np.unique(widths):
        # similar sets differ by less than a factor of two in size
        at = np.flatnonzero((widths == width) | (widths == 2 * width))
        maps = [np.frombuffer(parities[i], dtype=np.uint8).reshape(-1, width) for i in at]
        signs = 1 - 2 * np.unpackbits(np.array([np.bitwise_xor.reduce(m) for m in maps]), axis=1).astype(np.float32)
        differing = (8 * width - signs @ signs.T) / 2
        own = widths[at] == width
        possible[np.ix_(at, at)] |= (differing <= allowed[np.ix_(at, at)]) & (own[:, None] | own[None, :])
    return possible


def _possible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Groups of texts in each bucket that may be similar and are not known to belong
    together; rows are sorted by bucket."""
    for rows in whole_buckets(batches, "path"):
        path, ids, known, sizes = (rows[c].to_numpy() for c in ("path", "id", "known", "size"))
        starts = np.append(np.flatnonzero(np.append(True, path[1:] != path[:-1])), len(path))
        first = np.arange(len(path))
        for start, end in zip(starts[:-1], starts[1:]):
            linked = possible_links(list(rows["parity"][start:end]), sizes[start:end])
            linked &= known[start:end, None] != known[None, start:end]
            first[start:end] = start + spanning_labels(linked)
        number = np.zeros(len(path), dtype=np.uint64)
        np.add.at(number, first, _mix(ids.astype(np.uint64) + _ODD))
        goes = np.bincount(first, minlength=len(path))[first] > 1
        yield pd.DataFrame({"group": number[first][goes].astype(np.int64), "id": ids[goes]})


def possible_texts(sharing: DataFrame, texts: DataFrame, groups: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """``group`` and ``id`` of texts that may be similar although ``groups`` holds them apart.

    Groups of ``sharing`` texts are compared whole by their parity maps; those above
    ``bucket`` texts are cut into blocks, and every two blocks are compared."""
    placed = sharing.join(groups, "id", "left").withColumn("known", F.coalesce("component", "id")).drop("component")
    placed = materialise(placed, "placed-texts")
    several = placed.groupBy("group").agg(F.min("known").alias("least"), F.max("known").alias("most")).filter("least < most")
    blocks = F.when(F.col("n") > bucket, F.ceil(2 * F.col("n") / bucket)).otherwise(1).cast("int")
    dealt = placed.join(several.select("group"), "group").withColumn("blocks", blocks)
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select(F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("path"), "id", "known")
    return (dealt.join(texts.select("id", "size", "parity"), "id").repartition("path")
            .sortWithinPartitions("path", "id").mapInPandas(_possible, "group long, id long").distinct())


def similar_groups(sketches: DataFrame, contents: DataFrame, target_recall: float = TARGET_RECALL) -> DataFrame:
    """``id`` and ``component`` of all texts with links.

    Rounds go on until one merges so few texts or groups that, counted per group,
    they are within the share that may be missed; a group counts once, however
    many links it has."""
    groups, before = None, 0
    for round_ in count():
        links = sampled_links(sketches, contents, groups, round_ * RUNS)
        if groups is not None:
            links = links.union(groups.select("id", "component"))
        groups = components(links)
        merged, number = groups.agg(F.count_if(F.expr("id != component")), F.count_if(F.expr("id = component"))).head()
        if round_ and merged - before <= (1 - target_recall) * number:
            return groups
        before = merged


def join_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         target_recall: float = TARGET_RECALL, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``doc_id``, the carried columns, ``class_id`` (smallest id
    with the same words), ``n_links`` (other documents that similar), ``group_id``
    (smallest id reachable by links) and ``kept``, true for one row of each group, one
    with that id.  A null id counts as the largest."""
    texts = materialise(sketch_texts(docs, key, text, carried), "text-sketches")
    worded = texts.filter(F.col("class").isNotNull())
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    classes = materialise(worded.groupBy("class").agg(first.alias("first"), F.count(F.lit(1)).alias("weight"))
                          .withColumn("id", F.col("first._row")), "text-classes")
    size = (F.octet_length("content") / 4).cast("int").alias("size")
    chosen = materialise(worded.select(F.col("_row").alias("id"), size, "sketch", "rarest", "parity")
                         .join(classes.select("id"), "id"), "class-sketches")
    sharing = materialise(sharing_texts(chosen), "sharing-texts")
    contents = worded.select(F.col("_row").alias("id"), "content")
    # comparing all texts of a large group is dear, so what belongs together is found first
    crowded = sharing.filter(F.col("n") > BUCKET).select("id").distinct()
    sketches = materialise(chosen.select("id", "sketch").join(crowded, "id"), "crowded-sketches")
    groups = similar_groups(sketches, contents, target_recall)
    possible = materialise(possible_texts(sharing, chosen, groups), "possible-texts")
    near = possible.select("id").union(groups.select("id")).distinct()
    contents = materialise(contents.join(near, "id"), "near-contents")
    groups = components(similar_links(possible, contents).union(groups.select("id", "component")))
    # stored first: Spark then knows their size, and moves the sets of all texts only if they are many
    grouped = materialise(groups.join(classes.select("id", "weight"), "id"), "similar-texts")
    members = grouped.join(contents, "id").select("component", "id", "weight", "content")
    exact = materialise(exact_links(members, jaccard_links), "exact-links")
    counts = exact.groupBy("id").agg(F.sum("links").alias("links"))
    final = components(exact.select(F.col("id").alias("a"), F.col("low").alias("b")))
    grouped = materialise(final.join(classes.select("id", "first"), "id"), "class-groups")
    heads = grouped.groupBy("component").agg(F.min("first").alias("head"))
    heads = grouped.join(heads, "component").select("id", "head")
    named = materialise(classes.join(counts, "id", "left").join(heads, "id", "left").select(
        "class", F.col("first.doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("head", "first").alias("head")), "named-classes")
    found = worded.select("_row", "doc_id", *carried, "class").join(named, "class").select(
        "doc_id", *carried, "class_id", "n_links", F.col("head.doc_id").alias("group_id"),
        (F.col("_row") == F.col("head._row")).alias("kept"))
    alone = texts.filter(F.col("class").isNull()).select(
        "doc_id", *carried, F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"),
        F.col("doc_id").alias("group_id"), F.lit(True).alias("kept"))
    return found.union(alone)


def join_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return join_near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
