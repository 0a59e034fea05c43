"""Co-occurrence pairs and pair statistics: the shared core of every
neighbourhood similarity (item-item, user-user, graph walks).

A self-join on the grouping key emits, per group, each unordered pair of its
members once (``a < b``).  The aggregate right after the join is planned with
a partial step in the same stage, so what crosses the shuffle is at most one
row per distinct pair per task, not one row per co-occurrence.

Skew: a group holding a large share of all rows would land in one join task
and make it do ``n^2`` work.  Groups with more than ``hot_threshold`` members
(default ``HOT_GROUP_MEMBERS``) are split: a group of ``n`` members gets
``ceil(n / hot_threshold)`` blocks, each member the block
``hash(member) % blocks``, and the group's join is re-keyed on (group, left
block, right block).  Each pair is still produced exactly once, and no task
joins more than ``hot_threshold`` members with ``hot_threshold`` others.
Finding the hot groups costs one count per group (combined map-side); the
table of hot groups has at most rows / threshold entries.  AQE's skew-join
splitting covers the remaining moderate skew.

Memory: a task combines its pairs before they are shuffled, so groups are dealt to as
many tasks as leave each about ``PAIRS_PER_TASK`` pairs, however large the table is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _sides(df: DataFrame, group: str, member: str, values: list[str]):
    left = df.select(F.col(group).alias("_g"), F.col(member).alias("a"),
                     *[F.col(v).alias(f"a_{v}") for v in values])
    right = df.select(F.col(group).alias("_g"), F.col(member).alias("b"),
                      *[F.col(v).alias(f"b_{v}") for v in values])
    return left, right


HOT_GROUP_MEMBERS = 2000
# Some 100 bytes a pair while a task combines them.
PAIRS_PER_TASK = 2 ** 22


def co_pairs(df: DataFrame, group: str, member: str, values: list[str] | None = None,
             hot_threshold: int | None = None) -> DataFrame:
    """All pairs ``a < b`` of members sharing a group, with both sides' values.

    ``df`` must hold each (group, member) at most once.  Output columns:
    ``_g, a, b, a_<v>..., b_<v>...``.  ``hot_threshold`` None means
    ``HOT_GROUP_MEMBERS``; 0 turns the splitting of hot groups off.
    """
    values = list(values or [])
    threshold = HOT_GROUP_MEMBERS if hot_threshold is None else hot_threshold
    if threshold <= 0:
        left, right = _sides(df, group, member, values)
        return (left.join(right, "_g").filter(F.col("a") < F.col("b"))
                .select("_g", "a", "b", *[f"a_{v}" for v in values],
                        *[f"b_{v}" for v in values]))

    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    hot_groups = sizes.filter(F.col("_n") > threshold).select(
        F.col(group), F.ceil(F.col("_n") / threshold).cast("int").alias("_blocks"))
    pairs = sizes.filter(F.col(group).isNotNull()).agg(F.sum(F.col("_n") * (F.col("_n") - 1.0) / 2)).head()[0] or 0
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(pairs / PAIRS_PER_TASK))
    tagged = df.repartition(tasks, group).join(hot_groups, group, "left")
    cold = tagged.filter(F.col("_blocks").isNull()).drop("_blocks")
    hot = tagged.filter(F.col("_blocks").isNotNull())

    cold_pairs = co_pairs(cold, group, member, values, hot_threshold=0)

    left, right = _sides(hot, group, member, values + ["_blocks"])
    others = F.explode(F.sequence(F.lit(0), F.col("a__blocks") - 1))
    left = left.select("*", F.pmod(F.xxhash64("a"), F.col("a__blocks")).cast("int").alias("_lb"),
                       others.alias("_rb"))
    others = F.explode(F.sequence(F.lit(0), F.col("b__blocks") - 1))
    right = right.select("*", F.pmod(F.xxhash64("b"), F.col("b__blocks")).cast("int").alias("_rb"),
                         others.alias("_lb"))
    blocks = ["_g", "_lb", "_rb"]
    hot_pairs = (left.repartition(tasks, *blocks).join(right.repartition(tasks, *blocks), blocks)
                 .filter(F.col("a") < F.col("b"))
                 .select("_g", "a", "b", *[f"a_{v}" for v in values],
                         *[f"b_{v}" for v in values]))
    return cold_pairs.unionByName(hot_pairs)


def pair_statistics(df: DataFrame, group: str, member: str, value: str | None = None,
                    hot_threshold: int | None = None) -> DataFrame:
    """Per unordered pair ``a < b`` over the groups they share: ``n`` and, when
    ``value`` is given, ``sx, sy, sxy, sxx, syy`` (x the value of ``a``, y of ``b``)."""
    values = [value] if value else []
    pairs = co_pairs(df, group, member, values, hot_threshold)
    aggs = [F.count(F.lit(1)).alias("n")]
    if value:
        x, y = F.col(f"a_{value}"), F.col(f"b_{value}")
        aggs += [F.sum(x).alias("sx"), F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"),
                 F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy")]
    return pairs.groupBy("a", "b").agg(*aggs)


def mirror(stats: DataFrame, left: str = "item_i", right: str = "item_j") -> DataFrame:
    """Both directions of unordered pair statistics: (a, b) and (b, a), with the
    x and y sums swapped for the reversed copy."""
    cols = stats.columns
    swap = {"sx": "sy", "sy": "sx", "sxx": "syy", "syy": "sxx"}
    forward = stats.select(F.col("a").alias(left), F.col("b").alias(right),
                           *[F.col(c) for c in cols if c not in ("a", "b")])
    backward = stats.select(F.col("b").alias(left), F.col("a").alias(right),
                            *[F.col(swap.get(c, c)).alias(c) for c in cols if c not in ("a", "b")])
    return forward.unionByName(backward)
