"""Ranking helpers: per-group top-k, global ranks and dense ids without a
single-task sort.

* ``top_k_per_group`` filters on ``row_number``; Spark plans it with a
  ``WindowGroupLimit`` before and after the shuffle, so each task keeps only
  k rows per group.
* ``dense_index`` numbers distinct keys 0..n-1: keys are spread over hash
  buckets, each bucket numbers its keys locally, and a tiny table of bucket
  sizes (one row per bucket) supplies the offsets.
* ``rank_by_count`` gives SQL ``rank()`` over a whole table of counts through
  the histogram of count values, which has at most sqrt(2 * total) rows.
* ``global_positions`` numbers a whole sorted table range by range.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinoflow.session import ensure_checkpoint_dir


def _order(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k_per_group(df: DataFrame, keys: list[str], order: list, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` and number them 1..k."""
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k))


def row_number_per_group(df: DataFrame, keys: list[str], order: list,
                         rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return df.withColumn(rank_col, F.row_number().over(w))


def top_k(df: DataFrame, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """Global top-k.  ``orderBy().limit(k)`` is planned as TakeOrderedAndProject:
    every task keeps its own k best rows and only those reach the final merge."""
    top = df.orderBy(*_order(order)).limit(k)
    # number the k survivors; k is small by definition of the report
    w = Window.orderBy(*_order(order))
    return top.withColumn(rank_col, F.row_number().over(w))


def dense_index(keys: DataFrame, key: str, index_col: str = "idx",
                buckets: int = 1024) -> DataFrame:
    """Map each distinct non-null value of ``key`` to a dense id 0..n-1."""
    distinct = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    bucketed = distinct.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # one row per bucket: the offsets table is bounded by ``buckets``
    offsets = sizes.withColumn(
        "_offset", F.sum("_size").over(Window.orderBy("_bucket")) - F.col("_size"))
    local = bucketed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1)
    return (local.join(F.broadcast(offsets.select("_bucket", "_offset")), "_bucket")
            .select(key, (F.col("_offset") + F.col("_local")).cast("long").alias(index_col)))


def rank_by_count(df: DataFrame, count_col: str, rank_col: str = "global_rank") -> DataFrame:
    """SQL ``rank()`` by ``count_col`` descending over the whole table.

    rank = 1 + number of rows with a greater count.  The histogram of counts
    has one row per distinct count value; since the counts sum to the number
    of counted events, there are at most sqrt(2 * events) distinct values, so
    the histogram is broadcast safely.
    """
    hist = df.groupBy(count_col).agg(F.count(F.lit(1)).alias("_rows"))
    hist = hist.withColumn(
        rank_col,
        (F.sum("_rows").over(Window.orderBy(F.col(count_col).desc())) - F.col("_rows") + 1)
        .cast("int"))
    return df.join(F.broadcast(hist.select(count_col, rank_col)), count_col)


def global_positions(df: DataFrame, value: str, key: str) -> tuple[DataFrame, int]:
    """Rows numbered from the greatest ``value`` to the least, ties by ``key``; and how many there are.

    Adds ``position`` (from 0, without gaps) and ``before`` (rows of greater value).  Rows are dealt to
    sorted ranges, which are numbered on their own; what lies before each is one small row a range."""
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/positions-{uuid4().hex}"
    dealt = df.repartitionByRange(F.desc(value), key).withColumn("_part", F.spark_partition_id())
    dealt.write.parquet(path)
    inside = Window.partitionBy("_part").orderBy(F.desc(value), key)
    numbered = df.sparkSession.read.parquet(path).withColumn("_number", F.row_number().over(inside) - 1).withColumn(
        "_rank", F.rank().over(
        Window.partitionBy("_part").orderBy(F.desc(value))) - 1)
    parts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.max(value).alias("top"), F.min(value).alias("low"),
                                          F.max("_rank").alias("last")).orderBy("_part").collect()
    starts, total, low, first = [], 0, None, 0  # where the rows of the value ``low`` begin
    for part in parts:
        top = first if part.top == low else total
        starts.append((part["_part"], total, part.top, top))
        first = top if part.low == part.top else total + part.last
        low, total = part.low, total + part.n
    kind = df.schema[value].dataType.simpleString()
    offsets = df.sparkSession.createDataFrame(starts, f"_part int, _offset long, _top {kind}, _first long")
    placed = numbered.join(F.broadcast(offsets), "_part")
    before = F.when(F.col(value) == F.col("_top"), F.col("_first")).otherwise(F.col("_offset") + F.col("_rank"))
    return placed.select(*df.columns, (F.col("_offset") + F.col("_number")).alias("position"), before.alias("before")), total


def dedup(df: DataFrame, keys: list[str], order_by: list | None = None) -> DataFrame:
    """One row per key: the first by ``order_by`` (ties are then broken by all
    remaining columns, so the choice is deterministic); without an order,
    any one row (``dropDuplicates``, which combines map-side)."""
    if not order_by:
        return df.dropDuplicates(keys)
    rest = [F.col(c) for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*_order(order_by), *rest)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
