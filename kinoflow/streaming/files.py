"""Play-log files as a stream: every new Parquet file in a folder is read with
the declared raw schema, typed, and appended to a Parquet sink.

The file source and the Parquet sink both keep logs in the checkpoint
folder, so a stopped and restarted query resumes where it was: no file is
read twice and no batch is committed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinoflow.functions.columns import full_timestamp, is_whole_number
from kinoflow.sources.tables import SCHEMAS


def typed_play_columns(df: DataFrame) -> DataFrame:
    """The raw columns unchanged plus dur_sec (whole-number dur, else null)
    and start_ts (start_time as a timestamp, null when unparsable)."""
    dur = F.when(is_whole_number("dur"), F.col("dur").try_cast("bigint"))
    return df.withColumn("dur_sec", dur).withColumn("start_ts", full_timestamp("start_time"))


def play_file_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["play_log"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return typed_play_columns(reader.parquet(source_dir))


def start_play_files(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                     file_glob: str | None = None, interval: str | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the copy: once over the files present (``interval`` None), or
    every ``interval`` (for example ``"4 seconds"``)."""
    stream = play_file_stream(spark, source_dir, file_glob, max_files_per_trigger)
    writer = (stream.writeStream.format("parquet").option("path", sink_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()
