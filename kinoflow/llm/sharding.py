"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard follows from its key and the number of shards alone, with no
table of ring positions.  The key draws a rising sequence of jump targets:
from shard ``b`` it jumps to ``floor((b + 1) / r)`` with ``r`` uniform in
(0, 1] and drawn from (key, b); the last target below the number of shards is
the row's shard.  With one shard more, only rows whose next jump lands exactly
on the new shard move, which is one row in ``shards + 1`` on average.

Rows with a null key share one shard.  Equal keys always share a shard.  An
empty table gives an empty result.  Result columns replace input columns of
the same name; all other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoflow.llm.numbering import number_in_groups
from kinoflow.llm.text import text_or_empty
from kinoflow.sources.tables import read_table

SHARDS = 24
# Bytes that a stored row takes besides its text.
ROW_BYTES = 8
# Each shard numbers its rows in this many parts, so that no task holds a whole shard.
SLOT_PARTS = 512


def jump_path(key: Column, shards: int) -> Column:
    """Struct of ``shard`` in [0, shards) and ``next``, the first jump target
    beyond it that is at least ``shards`` (targets above ``shards`` are given
    as ``shards + 1``)."""
    draw = lambda b: (F.shiftrightunsigned(F.xxhash64(key, b), 11) + 1) / F.lit(float(2 ** 53))
    far = F.lit(shards + 1).cast("long")

    def jump(state: Column, _step: Column) -> Column:
        target = F.least(F.floor((state["next"] + 1) / draw(state["next"])), far)
        return F.when(state["next"] < shards,
                      F.struct(state["next"].alias("shard"), target.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    # each jump moves up by one at least, so `shards` steps always reach the end
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump)


def assign_shards(df: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``grown_shard``, the shard after one more is appended."""
    path = "__path"
    placed = df.withColumn(path, jump_path(F.col(key), shards))
    grown = F.when(F.col(path)["next"] == shards, F.lit(shards)).otherwise(F.col(path)["shard"])
    return (placed.withColumn("shard", F.col(path)["shard"].cast("int"))
            .withColumn("grown_shard", grown.cast("int")).drop(path))


def number_slots(df: DataFrame, key: str = "doc_id", parts: int = SLOT_PARTS) -> DataFrame:
    """Add ``slot``: each shard's rows numbered from 0 without gaps.  Rows that
    share a key are numbered in any order."""
    return number_in_groups(df, "shard", key, "slot", parts)


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows that have a ``shard`` as one Parquet folder per shard."""
    df.write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, checksum, shard of 24, slot there, and shard of 25."""
    text = text_or_empty("text")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    placed = number_slots(assign_shards(docs, SHARDS))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         "grown_shard")
