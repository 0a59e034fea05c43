"""Gapless numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_in_groups(df: DataFrame, group: str, key: str, out: str, parts: int) -> DataFrame:
    """Add ``out``: the rows of each ``group`` numbered from 0 without gaps.

    Rows are numbered inside ``parts`` hashed parts of each group, so no task
    holds a whole group.  A table of part sizes gives each part its first
    number; it is broadcast, so ``group`` must have few values (shards or
    lengths, not documents): the table has at most groups x parts rows."""
    part, first, size = "__part", "__first", "__size"
    dealt = df.withColumn(part, F.coalesce(F.pmod(F.xxhash64(F.col(key), F.lit(part)), F.lit(parts)), F.lit(0)))
    sizes = dealt.groupBy(group, part).agg(F.count(F.lit(1)).alias(size))
    before = Window.partitionBy(group).orderBy(part)
    starts = sizes.select(group, part, (F.sum(size).over(before) - F.col(size)).alias(first))
    inside = F.row_number().over(Window.partitionBy(group, part).orderBy(key))
    return (dealt.withColumn(out, inside.cast("long") - 1)
            .join(F.broadcast(starts), [group, part])
            .withColumn(out, F.col(out) + F.col(first)).drop(part, first))
