"""The live play log stored as it arrives, with a count of invalid rows per micro-batch.

Counts are metrics observed while a batch is written, so no batch is read twice.  Rows
and counts lie in partitions named after the batch, which a repeated batch
replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinoflow.sources.files import overwrite_partitions
from kinoflow.sources.playlog import play_invalid_reason
from kinoflow.sources.tables import SCHEMAS

RULES = ("dur", "video_id", "name", "source")


def start_play_quality(spark: SparkSession, source_dir: str, rows_dir: str, monitor_dir: str, checkpoint_dir: str,
                       file_glob: str | None = None, interval: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start storing play-log files: once over those present, or every ``interval``.

    Valid and invalid rows go to ``rows_dir`` in separate partitions, and one row of counts per
    batch to ``monitor_dir``."""
    def store(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        judged = batch.withColumn("reason", play_invalid_reason())
        counted = judged.observe(seen, F.count(F.lit(1)).alias("rows"),
                                 *(F.count_if(F.col("reason") == r).alias(f"bad_{r}") for r in RULES))
        stored = counted.withColumn("valid", F.col("reason").isNull()).withColumn("batch_id", F.lit(batch_id))
        overwrite_partitions(stored, rows_dir, "batch_id", "valid")
        if seen.get["rows"]:
            counts = batch.sparkSession.range(1).select(
                F.lit(batch_id).alias("batch_id"), *(F.lit(n).cast("long").alias(name) for name, n in seen.get.items()))
            overwrite_partitions(counts, monitor_dir, "batch_id")

    reader = spark.readStream.schema(SCHEMAS["play_log"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source_dir).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def read_play_quality(spark: SparkSession, monitor_dir: str) -> DataFrame:
    """One row per micro-batch: rows that arrived, and those that break each rule first."""
    return spark.read.parquet(monitor_dir).select(
        F.col("batch_id").cast("long"), "rows", *(f"bad_{r}" for r in RULES))
