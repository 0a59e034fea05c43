"""What changed between two versions of a table, read only where they differ.

A version is stored in ranges of its hashed keys, with a digest of each range beside the
rows.  Ranges of equal digest hold equal rows and are skipped, so comparing two
large versions that differ in few places reads few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ranges of a version; take more for large tables, some 100 MB a range.
RANGES = 64


def save_version(df: DataFrame, keys: list[str], path: str, ranges: int = RANGES) -> None:
    """Store ``df`` as one version under ``path``, replacing what is there.  Versions to be compared need equal
    ``ranges``."""
    dealt = df.withColumn("_range", F.pmod(F.xxhash64(*keys), F.lit(ranges)).cast("int"))
    dealt.repartition("_range").write.mode("overwrite").partitionBy("_range").parquet(f"{path}/rows")
    # sums don't depend on the order of rows; two hashes of 64 bits make equal sums of different rows unthinkable
    hashes = [F.sum(F.xxhash64(F.lit(i), *sorted(df.columns)).cast("decimal(38,0)")).alias(f"_digest{i}") for i in (0, 1)]
    df.limit(0).write.mode("overwrite").parquet(f"{path}/columns")  # known even if there are no rows
    _rows(df.sparkSession, path).groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), *hashes).coalesce(1).write.mode("overwrite").parquet(
        f"{path}/digests")


def _rows(spark: SparkSession, path: str) -> DataFrame:
    columns = spark.read.parquet(f"{path}/columns").schema
    return spark.read.schema(columns.add("_range", "integer")).parquet(f"{path}/rows")


def changed_ranges(spark: SparkSession, old_path: str, new_path: str) -> list[int]:
    """The ranges in which two versions differ."""
    old, new = (spark.read.parquet(f"{p}/digests") for p in (old_path, new_path))
    # a range that only one version has, or with another digest in each, appears once or twice here
    differing = old.exceptAll(new).union(new.exceptAll(old)).select("_range").distinct()
    return sorted(r[0] for r in differing.collect())  # as many as there are ranges at most


def changes(spark: SparkSession, old_path: str, new_path: str, keys: list[str]) -> DataFrame:
    """Rows of two versions with one row per ``keys`` that differ.

    ``change`` is added, removed or changed.  Other columns are those of the new
    version, and with the prefix ``old_`` those of the old one; null where a version has no row."""
    wanted = F.col("_range").isin(changed_ranges(spark, old_path, new_path))
    old, new = (_rows(spark, p).filter(wanted).drop("_range") for p in (old_path, new_path))
    values = [c for c in new.columns if c not in keys]
    old = old.select(*keys, F.struct(*values).alias("_old"))
    new = new.select(*keys, F.struct(*values).alias("_new"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return (new.join(old, keys, "full").filter(~F.col("_old").eqNullSafe(F.col("_new")))
            .select(*keys, change.alias("change"), *(F.col(f"_new.{c}").alias(c) for c in values),
                    *(F.col(f"_old.{c}").alias(f"old_{c}") for c in values)))
