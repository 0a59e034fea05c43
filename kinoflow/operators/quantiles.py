"""Exact order statistics without sorting the whole column in one task.

The value at rank r of n sorted values is found in three distributed steps:

1. approximate quantiles cut the value range into ``buckets`` ranges;
2. the rows per range are counted (one small row per range), which tells
   which range holds rank r and how many values come before it;
3. only the ranges holding a wanted rank are ordered, each in its own window
   partition, and the running count picks the exact value.

What reaches the driver is bounded by ``buckets`` (the range counts) and the
number of wanted ranks, never by the data.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinoflow.session import ensure_checkpoint_dir


def _histogram(df: DataFrame, col: str) -> DataFrame:
    """Distinct values ``_x`` and their counts ``_c``, stored once: every later step reads this."""
    values = df.select(F.col(col).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    ensure_checkpoint_dir(df.sparkSession)
    return values.groupBy("_x").agg(F.count(F.lit(1)).alias("_c")).checkpoint(eager=True)


def _rank_values(hist: DataFrame, ranks: list[int], buckets: int) -> dict[int, float]:
    """Values at the given 1-based ranks of the sorted values."""
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(v for v in hist.approxQuantile("_x", probs, 1.0 / (4 * buckets))
                      if v is not None and math.isfinite(v)))
    splits = [-math.inf] + cuts + [math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="_x", outputCol="_b").transform(hist)
    sizes = sorted((int(r["_b"]), int(r["_n"])) for r in
                   bucketed.groupBy("_b").agg(F.sum("_c").alias("_n")).collect())
    starts, running = {}, 0
    for b, n in sizes:
        starts[b] = running
        running += n
    where = {}
    for r in ranks:
        for b, n in sizes:
            if starts[b] < r <= starts[b] + n:
                where[r] = (b, r - starts[b])
                break
    wanted = sorted({b for b, _ in where.values()})
    if not wanted:
        return {}
    w = Window.partitionBy("_b").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    cum = (bucketed.filter(F.col("_b").isin(wanted))
           .withColumn("_cum", F.sum("_c").over(w)))
    aggs = [F.min(F.when((F.col("_b") == b) & (F.col("_cum") >= local), F.col("_x"))).alias(f"r{r}")
            for r, (b, local) in where.items()]
    row = cum.agg(*aggs).collect()[0]
    return {r: row[f"r{r}"] for r in where}


def exact_quantiles(df: DataFrame, col: str, probs: list[float], buckets: int = 2048) -> dict[float, float]:
    """Value at rank ceil(n * p) (at least 1) for each p."""
    hist = _histogram(df, col)
    n = hist.agg(F.sum("_c")).head()[0]
    if not n:
        return {p: None for p in probs}
    ranks = {p: max(1, math.ceil(n * p - 1e-12)) for p in probs}
    vals = _rank_values(hist, sorted(set(ranks.values())), buckets)
    return {p: vals.get(r) for p, r in ranks.items()}
