"""Groups of linked records: connected components, and exact links inside them.

Similarity joins first collect candidate links that hold every group together,
a few per record, and then compare all members of each group exactly.  Groups
of any size are compared in blocks, and no pair of records is ever a row."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinoflow.llm.scratch import materialise

# Members compared with each other at once.
BLOCK = 256


def whole_buckets(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup batches of rows sorted by ``key`` so that none ends inside a bucket."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        values = batch[key].to_numpy()
        if not len(values):
            continue
        cut = int(np.searchsorted(values, values[-1]))  # the last bucket may go on
        if held and (cut or held[-1][key].iloc[-1] != values[0]):
            yield pd.concat([*held, batch[:cut]], ignore_index=True)
            held = []
        elif cut:
            yield batch[:cut]
        held.append(batch[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def spanning_labels(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first member of each one's component."""
    labels = np.arange(len(linked))
    while True:
        lowest = np.where(linked, labels[None, :], len(labels)).min(axis=1, initial=len(labels))
        new = np.minimum(labels, lowest)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that links (``a``, ``b``) lead to.

    Alternates the large-star and small-star steps of Kiveris et al. (2014): every
    record's neighbours are linked to the smallest of them, until nothing
    changes.  Records without links are not listed."""
    edges = materialise(edges.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    # a record's smallest neighbour comes first when they are sorted, so neither step needs a join
    around = Window.partitionBy("a").orderBy("b")
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).withColumn("low", F.least("a", F.first("b").over(around)))
        # large star: larger neighbours move to the smallest one
        large = both.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # small star: a record and its smaller neighbours move to the smallest one
        small = large.withColumn("low", F.first("b").over(around))
        moved = F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
        edges = materialise(small.select(moved.alias("a"), F.col("low").alias("b")).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def exact_links(members: DataFrame, similar: Callable[[list], np.ndarray], block: int = BLOCK) -> DataFrame:
    """Compare all members of each ``component`` with each other.

    ``members`` has ``component``, ``id``, ``weight`` and ``content``;
    ``similar`` gives the matrix of links between a list of contents.  Returns
    rows of ``id``, ``links`` (the weight linked to it, to be summed) and
    ``low`` (a smaller or equal id that it is connected with).

    A component of n blocks is dealt to n * (n + 1) / 2 block pairs, which are
    compared one at a time, so that a worker never holds more than two blocks."""
    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = members.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("component", "id", "weight", "content", "own",
                         F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, own = rows["id"].to_numpy(), rows["own"].to_numpy()
        linked = similar(list(rows["content"]))
        np.fill_diagonal(linked, False)
        if own.min() != own.max():  # pairs inside a block belong to the block itself
            linked &= own[:, None] != own[None, :]
        order = np.argsort(ids, kind="stable")
        first = np.empty(len(ids), dtype=int)
        first[order] = order[spanning_labels(linked[np.ix_(order, order)])]
        return pd.DataFrame({"id": ids, "links": linked @ rows["weight"].to_numpy(), "low": ids[first]})

    return dealt.groupBy("component", "low", "high").applyInPandas(compare, "id long, links long, low long")
