"""Mixing of sources to target weights by systematic sampling.

Every source gets a target size; each of its documents is then expected
``rate = target / source size`` times in the mix.  The expected copies are
summed up along the source's documents, one random offset is added, and a
document is emitted once for each whole number that its stretch of the sum
crosses: ``floor(rate)`` or ``ceil(rate)`` times.  Documents stand in order
of size class, so every class is thinned or repeated alike and the words taken
come close to the target.

The running sum needs only a document's position in its source.  Positions are
counted inside small cells (source, size class, hashed part) and shifted by
the sizes of the cells before, so a source of any size is spread over many
tasks.

A null source is a source of its own and stands last.  Documents of size 0
count as documents but have no words to take.  An empty table gives an empty
result.  Result columns replace input columns of the same name; all other
columns pass through, and repeated rows are counted one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinoflow.llm.scratch import materialise
from kinoflow.llm.text import word_count
from kinoflow.sources.tables import read_table

# Weights of the sources in code-point order, repeated; null comes last.
WEIGHTS = (5.0, 2.0, 1.0)
# Size of the whole mix, and the largest target of a source, relative to the input.
SHARE = 1.5
MOST = 2.0
# Parts of each size class of a source.
PARTS = 64

_CELL = ["__no_source", "__source", "__class", "__part"]


def source_targets(sources: DataFrame, source: str = "source", size: str = "source_size",
                   weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """Add ``target`` to a table of one row per source.

    Targets are in proportion to the weights and sum to ``share`` times all
    sizes, but none exceeds ``most`` times its source; what a source cannot
    take is shared out again by weight.  That ends with ``min(most x size,
    level x weight)`` for one common level, found by one ordered pass: sources
    that fill first come first."""
    turn = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (turn % len(weights) + 1).cast("int"))
    limit = F.col(size) * F.lit(float(most))
    table = sources.withColumn("__weight", weight).withColumn("__limit", limit)
    filling = Window.orderBy(F.col("__limit") / F.col("__weight"), F.col(source).asc_nulls_last())
    to_here = filling.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = (F.sum(size).over(everything) * F.lit(float(share))
            - (F.sum("__limit").over(to_here) - F.col("__limit")))
    table = table.withColumn("__level", left / F.sum("__weight").over(onwards))
    full = F.col("__limit") <= F.col("__level") * F.col("__weight")
    level = F.max(F.when(~full, F.col("__level"))).over(everything)
    target = F.when(full, F.col("__limit")).otherwise(
        F.least(F.col("__limit"), level * F.col("__weight")))
    return table.withColumn("target", target).drop("__weight", "__limit", "__level")


def mix(df: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size",
        weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST,
        seed: int = 7, parts: int = PARTS) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the times each row enters the mix."""
    cells = (df.withColumn("__no_source", F.col(source).isNull())
             .withColumn("__source", F.coalesce(F.col(source), F.lit("")))
             .withColumn("__class", F.coalesce(F.floor(F.log2(F.col(size) + 1) * 8), F.lit(0)))
             .withColumn("__part", F.coalesce(
                 F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(parts)), F.lit(0))))
    counted = cells.groupBy(*_CELL).agg(F.count(F.lit(1)).alias("__rows"),
                                        F.sum(size).alias("__words"))
    totals = counted.groupBy("__no_source", "__source").agg(F.sum("__words").alias("source_size"))
    named = totals.withColumn("__name", F.when(~F.col("__no_source"), F.col("__source")))
    targets = source_targets(named, "__name", "source_size", weights, share, most).drop("__name")
    before = Window.partitionBy("__no_source", "__source").orderBy("__class", "__part")
    placed = counted.withColumn("__first", F.sum("__rows").over(before) - F.col("__rows")).join(
        targets, ["__no_source", "__source"]).drop("__rows", "__words")

    inside = F.row_number().over(Window.partitionBy(*_CELL).orderBy(size, key)) - 1
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("__no_source", "__source", F.lit(seed)), F.lit(2 ** 20)) / 2.0 ** 20
    crossed = lambda rank: F.floor(rate * rank + offset)
    rank = F.col("__first") + F.col("__inside")
    copies = F.least(crossed(rank + 1) - crossed(rank), F.ceil(rate))
    result = cells.drop("source_size", "target", "copies").withColumn("__inside", inside).join(placed, _CELL)
    return result.withColumn("copies", copies.cast("long")).drop(*_CELL, "__inside", "__first")


def emit(mixed: DataFrame, copies: str = "copies") -> DataFrame:
    """The mix itself: each row as many times as its ``copies`` say."""
    return (mixed.filter(F.col(copies) > 0)
            .withColumn(copies, F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies))))
            .drop(copies))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources takes from every document."""
    # words are counted once; every step of the mix reads the three narrow columns
    docs = materialise(read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count("text").alias("size")), "document-sizes")
    return mix(docs).select("doc_id", "size", "source_size", "target",
                            (F.col("copies") * F.col("size")).alias("taken"))
