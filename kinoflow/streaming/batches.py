"""Word counts of each micro-batch of a text stream, keyed by batch id.

A streaming ``groupBy().count()`` would keep a running total in state; here
each micro-batch is counted on its own with ``foreachBatch``.  Every batch is
written into its own ``batch_id=N`` partition with dynamic partition
overwrite, so a batch replayed after a failure replaces its earlier output
instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinoflow.plans.documents import word_count
from kinoflow.sources.files import overwrite_partitions


def _writer(sink_dir: str, col: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = word_count(batch, col).withColumn("batch_id", F.lit(batch_id).cast("long"))
        overwrite_partitions(counts, sink_dir, "batch_id")

    return write_batch


def start_word_count_batches(spark: SparkSession, source_dir: str, sink_dir: str,
                             checkpoint_dir: str, file_glob: str | None = None,
                             col: str = "text", interval: str | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream Parquet files of ``source_dir`` (schema taken from the files'
    footers) and write per-batch word counts under ``sink_dir``."""
    probe = spark.read
    if file_glob:
        probe = probe.option("pathGlobFilter", file_glob)
    schema = probe.parquet(source_dir).schema
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source_dir).select(col).writeStream
              .foreachBatch(_writer(sink_dir, col)).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def read_batch_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.parquet(sink_dir).select(F.col("batch_id").cast("long"), "word", "count")
