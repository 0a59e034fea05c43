"""Storage order for tables that are filtered on several columns.

Sorting by one column lets only filters on that column skip files.  Here every column
is cut into ranges of about as many rows, and rows are stored along a curve that
interleaves the bits of their range numbers, so each file covers a small stretch of
every column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each column is cut into 2 ** BITS ranges.
BITS = 6
# Rows whose values set the borders of the ranges; they decide on the order only.
SAMPLE = 10000


def _range_bits(column: str, borders: list, bits: int) -> list[Column]:
    """The bits, highest first, of the number of the range that a value lies in.
    Nulls lie in the first range."""
    if not borders:
        return [F.lit(0)] * bits

    def descend(low: int, high: int, level: int) -> Column:
        middle = (low + high) // 2
        above = F.col(column) >= F.lit(borders[min(middle * len(borders) >> bits, len(borders) - 1)])
        if level == 0:
            return F.when(above, 1).otherwise(0)
        return F.when(above, descend(middle, high, level - 1)).otherwise(descend(low, middle, level - 1))

    return [descend(0, 1 << bits, level) for level in range(bits)]


def curve_position(df: DataFrame, columns: tuple[str, ...], bits: int = BITS, sample: int = SAMPLE) -> Column:
    """Each row's place on the curve through the ranges of ``columns``."""
    drawn = df.select(*columns).orderBy(F.rand(0)).limit(sample).collect()
    ranges = [_range_bits(c, sorted(r[c] for r in drawn if r[c] is not None), bits) for c in columns]
    position = F.lit(0).cast("long")
    for level in range(bits):
        for of_column in ranges:
            position = position * 2 + of_column[level]
    return position


def write_along_curve(df: DataFrame, path: str, columns: tuple[str, ...], files: int, spread: tuple[str, ...] = ()) -> None:
    """Write ``df`` as about ``files`` Parquet files, each a small stretch of every one of ``columns``.

    ``spread`` names further columns that part rows with equal ``columns``, so that a very
    frequent value fills several files instead of one."""
    keys = ["_position", *columns, *spread]
    placed = df.withColumn("_position", curve_position(df, columns))
    placed.repartitionByRange(files, *keys).sortWithinPartitions(*keys).drop("_position").write.parquet(path)
