"""Near-duplicate embeddings by NN-descent (Dong, Moses and Li, 2011).

A graph of near neighbours starts from random buckets and is refined: the
neighbours of a vector are compared with each other, since a neighbour's
neighbour is likely a neighbour too.  A vector whose list is full of vectors
above the threshold is saturated, and its list doubles for the next round.
Every round also deals all vectors to fresh random buckets, which is how pairs far from
everything else are found.  The links above the threshold form groups, and in the end all
members of a group are compared exactly in double precision.

Rounds go on until a pair at the threshold has shared a bucket with the target
probability, and until an audit agrees: some vectors drawn from all and some drawn from those with
links are compared with all vectors, and the groups must hold the target share of each one's links.

Equal vectors form a class and are compared once.  Vectors that are null, zero
or hold null or non-finite components are linked with nothing, and vectors of
different lengths are not compared.  Rows are told apart by a number of their own: keys may be
repeated or null, and a null key counts as the largest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinoflow.llm.links import components, exact_links, whole_buckets
from kinoflow.llm.scratch import materialise
from kinoflow.sources.tables import read_table

COSINE = 0.95
NEIGHBOURS = 6
# Vectors in a random bucket on average, and those compared at once at most.
BUCKET = 256
LARGEST_BUCKET = 1024
TREES = 4
TARGET_RECALL = 0.99
# Rounds after which a missed target is an error.
MOST_ROUNDS = 50
# Query vectors of the audit, half of them with links.
AUDIT = 256


def unit_rows(contents: list[bytes]) -> np.ndarray:
    """Vectors of one length, scaled to length 1."""
    table = np.frombuffer(b"".join(contents), dtype=np.float64).reshape(len(contents), -1)
    # scaling by the largest component first keeps squares in range
    table = table / np.abs(table).max(axis=1, keepdims=True)
    return table / np.sqrt((table * table).sum(axis=1, keepdims=True))


def cosine_links(contents: list[bytes]) -> np.ndarray:
    rows = unit_rows(contents)
    return rows @ rows.T >= COSINE


def vector_classes(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Every row's number and key, and as ``content`` the 64-bit components of a usable vector.
    The numbers hold once the result is stored."""
    usable = F.col(vector).isNotNull() & (F.size(vector) > 0)
    usable &= F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable &= F.exists(vector, lambda x: x != 0)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # adding 0.0 turns negative zeros into zeros, so that equal vectors have equal bytes
            yield pa.RecordBatch.from_arrays([batch["_row"], batch["_key"], pa.array(
                [None if not v.is_valid else (v.values.to_numpy(zero_copy_only=False) + 0.0).tobytes() for v in batch["v"]],
                pa.binary())], ["_row", "_key", "content"])

    rows = df.select(F.monotonically_increasing_id().alias("_row"), F.col(key).cast("long").alias("_key"),
                     F.when(usable, F.col(vector).cast("array<double>")).alias("v"))
    return rows.mapInArrow(convert, "_row long, _key long, content binary")


def _closest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the members of each bucket: for each, those closer than the worst
    neighbour it has, ``wanted`` at most.  Rows are sorted by bucket."""
    for rows in whole_buckets(batches, "bucket"):
        bucket, ids = rows["bucket"].to_numpy(), rows["id"].to_numpy()
        worst, wanted = rows["worst"].to_numpy(), rows["wanted"].to_numpy()
        starts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(ids))
        a, b, score = [], [], []
        for start, end in zip(starts[:-1], starts[1:]):
            if end - start < 2:
                continue
            table = unit_rows(list(rows["content"][start:end]))
            cosine = table @ table.T
            cosine[ids[start:end, None] == ids[None, start:end]] = -2
            most = min(int(wanted[start:end].max()), end - start - 1)
            best = np.argpartition(-cosine, most - 1, axis=1)[:, :most]
            value = np.take_along_axis(cosine, best, axis=1)
            row, column = np.nonzero(value > np.maximum(worst[start:end, None], -1.5))
            a.append(ids[start + row])
            b.append(ids[start + best[row, column]])
            score.append(value[row, column])
        if a:
            yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b), "cosine": np.concatenate(score)})


def _compare(members: DataFrame, points: DataFrame, lists: DataFrame | None) -> DataFrame:
    """Compare vectors (``id``) that share a ``bucket``; buckets above ``LARGEST_BUCKET``
    members are dealt out at random."""
    sizes = members.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / LARGEST_BUCKET).alias("parts"))
    dealt = members.join(sizes, "bucket").withColumn("bucket", F.when(F.col("parts") > 1, F.xxhash64(
        "bucket", F.pmod(F.xxhash64("id", "bucket"), F.col("parts")))).otherwise(F.col("bucket")))
    known = points.select("id", "content")
    if lists is None:
        known = known.withColumn("worst", F.lit(-2.0)).withColumn("wanted", F.lit(NEIGHBOURS))
    else:
        known = known.join(lists, "id")
    return (dealt.select("bucket", "id").join(known, "id").repartition("bucket").sortWithinPartitions("bucket", "id")
            .mapInPandas(_closest, "a long, b long, cosine double"))


def _random_buckets(points: DataFrame, bits: int, round_: int) -> DataFrame:
    """Vectors by the sides of ``bits`` random hyperplanes on which they lie, ``TREES`` times anew each round."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby(batch["content"].map(len)):
                table = unit_rows(list(rows["content"]))
                for tree in range(TREES):
                    planes = np.random.default_rng([round_, tree, length]).standard_normal((length // 8, bits))
                    code = (table @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64))
                    yield pd.DataFrame({"bucket": (code * TREES + tree) * (1 << 20) + length // 8, "id": rows["id"]})

    return points.select("id", "content").mapInPandas(deal, "bucket long, id long")


def _refine(graph: DataFrame, points: DataFrame, more: DataFrame) -> DataFrame:
    """Compare the neighbours of every vector with each other and keep the best of them and of
    ``more``.  ``wanted`` is the length of a vector's list."""
    lists = graph.groupBy(F.col("a").alias("id")).agg(
        F.count(F.lit(1)).alias("n"), F.min("cosine").alias("worst"), F.max("wanted").alias("wanted"))
    saturated = (F.col("n") >= F.col("wanted")) & (F.col("worst") >= COSINE)
    lists = materialise(lists.select(
        "id", F.when(saturated | (F.col("n") < F.col("wanted")), F.lit(-2.0)).otherwise(F.col("worst")).alias("worst"),
        F.when(saturated, 2 * F.col("wanted")).otherwise(F.col("wanted")).alias("wanted")), "neighbour-lists")
    around = graph.select(F.col("a").alias("bucket"), F.col("b").alias("id"))
    around = around.union(graph.select("b", "a")).union(lists.select("id", "id")).distinct()
    found = _compare(around, points, lists)
    return _best(graph.select("a", "b", "cosine").union(found).union(more), lists)


def _best(edges: DataFrame, lists: DataFrame | None) -> DataFrame:
    """The closest neighbours of each vector, as many as its list is long."""
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    edges = edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine")).withColumn("rank", rank)
    edges = edges.withColumn("wanted", F.lit(NEIGHBOURS)) if lists is None else edges.join(
        lists.select(F.col("id").alias("a"), "wanted"), "a")
    return materialise(edges.filter("rank <= wanted").drop("rank"), "neighbour-graph")


def _audited_recall(points: DataFrame, groups: DataFrame) -> float:
    """Share of their links that the groups hold, averaged over the audit's vectors that have links."""
    drawn = F.xxhash64("id", F.lit("audit"))
    placed = materialise(points.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")), "audited")
    linked = groups.orderBy(drawn, "id").limit(AUDIT // 2).select("id")
    queries = placed.orderBy(drawn, "id").limit(AUDIT // 2).union(
        placed.join(F.broadcast(linked), "id", "left_semi").select(placed.columns)).collect()
    shared = points.sparkSession.sparkContext.broadcast(
        [(r.id, r.component, bytes(r.content)) for r in {r.id: r for r in queries}.values()])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby(batch["content"].map(len)):
                some = [q for q in shared.value if len(q[2]) == length]
                if some:
                    ids, components = (np.array([q[i] for q in some], dtype=np.int64) for i in (0, 1))
                    near = unit_rows([q[2] for q in some]) @ unit_rows(list(rows["content"])).T >= COSINE
                    near &= ids[:, None] != rows["id"].to_numpy()[None, :]
                    held = near & (components[:, None] == rows["component"].to_numpy()[None, :])
                    yield pd.DataFrame({"id": ids, "links": near.sum(axis=1), "held": held.sum(axis=1)})

    counts = placed.select("id", "component", "content").mapInPandas(count, "id long, links long, held long")
    shares = counts.groupBy("id").agg((F.sum("held") / F.sum("links")).alias("share"), F.sum("links").alias("links"))
    return shares.filter("links > 0").agg(F.coalesce(F.avg("share"), F.lit(1.0))).head()[0]


def candidate_groups(points: DataFrame, target_recall: float) -> DataFrame:
    """``id`` and ``component`` of all vectors with links."""
    bits = max(0, int(np.ceil(np.log2(max(1, points.count() / BUCKET)))))
    # how often a pair at the threshold shares none of a round's buckets
    parted = (1 - (1 - np.arccos(COSINE) / np.pi) ** bits) ** TREES
    missed = max(1 - target_recall, 1e-4)
    graph = groups = None
    for round_ in range(MOST_ROUNDS):
        near = _compare(_random_buckets(points, bits, round_), points, None)
        graph = _best(near, None) if graph is None else _refine(graph, points, near)
        links = graph.filter(F.col("cosine") >= COSINE - 1e-9).select("a", "b")
        # lists are limited, so groups known before are kept
        groups = components(links if groups is None else links.union(groups.select("id", "component")))
        if round_ and parted ** (round_ + 1) <= missed and _audited_recall(points, groups) >= target_recall:
            return groups
    raise RuntimeError(f"near-duplicate vectors: recall below {target_recall} after {MOST_ROUNDS} rounds")


def link_embeddings(df: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    target_recall: float = TARGET_RECALL) -> DataFrame:
    """One row per vector: its key, ``n_links`` (other vectors at or above the
    threshold), ``component_id`` (smallest key reachable by links) and ``kept``
    (whether its key is that one)."""
    rows = materialise(vector_classes(df, key, vector), "vectors")
    usable = rows.filter("content IS NOT NULL")
    first = F.min(F.struct(F.col("_key").isNull().alias("unnamed"), "_key", "_row"))
    points = materialise(usable.groupBy("content").agg(first.alias("first"), F.count(F.lit(1)).alias("weight")).withColumn(
        "id", F.col("first._row")), "vector-classes")
    groups = candidate_groups(points.select("id", "content"), target_recall)
    exact = materialise(exact_links(groups.join(points, "id").select("component", "id", "weight", "content"), cosine_links),
                        "exact-links")
    counts = exact.groupBy("id").agg(F.sum("links").alias("links"))
    final = materialise(components(exact.select(F.col("id").alias("a"), F.col("low").alias("b"))).join(
        points.select("id", "first"), "id"), "vector-groups")
    heads = final.join(final.groupBy("component").agg(F.min("first").alias("head")), "component").select("id", "head")
    named = materialise(points.join(counts, "id", "left").join(heads, "id", "left").select(
        "content", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("head", "first").getField("_key").alias("component_id")), "named-vectors")
    linked = usable.join(named, "content").select("_key", "n_links", "component_id")
    alone = rows.filter("content IS NULL").select("_key", F.lit(0).cast("long"), "_key")
    return linked.union(alone).select(F.col("_key").alias(key), "n_links", "component_id",
                                      F.col("_key").eqNullSafe(F.col("component_id")).alias("kept"))


def link_table(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_embeddings(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
