"""Reports on who watches: unique visitors, heavy and light viewers, daily viewing per
device, how many devices watch at once, and an archive of the plays behind them.
"""

from __future__ import annotations

import math
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinoflow.functions.columns import full_timestamp
from kinoflow.operators.layout import write_along_curve
from kinoflow.operators.topk import global_positions
from kinoflow.session import ensure_checkpoint_dir
from kinoflow.sources.files import overwrite_partitions
from kinoflow.sources.playlog import valid_plays
from kinoflow.sources.tables import read_table

# Precision of the visitor sketches: a standard error of 0.8% at 16 KB a day and screen.
SKETCH_BITS = 14
RANGE_DAYS = (1, 7, 30)
LONGEST_PLAY = 86400
BUCKETS = 16
ROWS_PER_FILE = 5_000_000
FEWEST_FILES = 16


# ---------------------------------------------------------------- unique visitors


def write_visitor_summaries(play_log: DataFrame, path: str) -> None:
    """Store views and a sketch of the visitors per load day and entry screen.

    Days present in ``play_log`` are replaced.  Rows without a mac or a readable day drop out."""
    day = F.when(F.col("partition_day").rlike(r"^\d{4}-\d{2}-\d{2}\z"),
                 F.try_to_timestamp("partition_day", F.lit("yyyy-MM-dd")).cast("date"))
    seen = play_log.filter("mac IS NOT NULL").select("video_source", "mac", day.alias("day")).filter("day IS NOT NULL")
    summaries = seen.groupBy("day", "video_source").agg(
        F.count(F.lit(1)).alias("views"), F.hll_sketch_agg("mac", SKETCH_BITS).alias("visitors"))
    overwrite_partitions(summaries, path)


def visitors_of_ranges(summaries: DataFrame, lengths=RANGE_DAYS) -> DataFrame:
    """Views and unique visitors per entry screen in the ranges of ``lengths`` days that end on each stored day."""
    ends = summaries.select("day").distinct()
    # a day belongs to all ranges that end on it or up to length - 1 days later
    ranges = F.array(*(F.struct(F.lit(n).alias("days"), F.lit(later).alias("later")) for n in lengths for later in range(n)))
    parts = summaries.select("video_source", "views", "visitors", "day", F.inline(ranges))
    parts = parts.withColumn("day", F.date_add("day", F.col("later"))).join(ends, "day", "left_semi")
    return parts.groupBy("video_source", "day", "days").agg(
        F.sum("views").alias("views"), F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors"))


def unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Views and unique visitors per entry screen over 1, 7 and 30 days, from stored daily summaries."""
    store = f"{ensure_checkpoint_dir(spark)}/visitors-{uuid4().hex}"
    write_visitor_summaries(read_table(spark, folder, "play_log"), store)
    return visitors_of_ranges(spark.read.parquet(store))


# ---------------------------------------------------------------- deciles


def viewer_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Every device's watch seconds with its decile (1 watches most) and percent rank."""
    plays = valid_plays(read_table(spark, folder, "play_log"))
    placed, total = global_positions(plays.groupBy("did").agg(
        F.coalesce(F.sum("dur_sec"), F.lit(0)).alias("seconds")), "seconds", "did")
    size, larger = divmod(total, 10)
    at, border = F.col("position"), larger * (size + 1)
    decile = F.when(at < border, F.floor(at / (size + 1))).otherwise(larger + F.floor((at - border) / max(size, 1))) + 1
    return placed.select("did", "seconds", decile.cast("int").alias("decile"),
                         (F.col("before") / max(total - 1, 1)).alias("percent_rank"))


# ---------------------------------------------------------------- daily viewing per device


def load_device_days(plays: DataFrame, table: str, buckets: int = BUCKETS) -> None:
    """Replace the days of ``plays`` in a managed table of each device's daily viewing.

    The table is created if it is missing.  Each day is a partition and its devices lie in
    buckets, so a filter on a day reads that day, a filter on a device reads one bucket, and
    joins on the device need no shuffle of the table."""
    spark = plays.sparkSession
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {table} (did string, plays bigint, titles bigint, seconds bigint, day string)
        USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
        PARTITIONED BY (day) CLUSTERED BY (did) SORTED BY (did) INTO {buckets} BUCKETS""")
    days = plays.groupBy("did", F.col("partition_day").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("video_id").alias("titles"), F.sum("dur_sec").alias("seconds"))
    # dealt like the buckets, so every task writes one file a day
    days.select("did", "plays", "titles", "seconds", "day").repartition(buckets, "did").write.insertInto(table, overwrite=True)


def device_day_table(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Plays, titles and seconds per device and load day, kept in a managed table (by default a new one)."""
    table = table or f"device_days_{uuid4().hex}"
    load_device_days(valid_plays(read_table(spark, folder, "play_log")), table)
    return spark.table(table).select("did", "day", "plays", "titles", "seconds")


# ---------------------------------------------------------------- archive of plays


def write_play_archive(plays: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE, fewest_files: int = FEWEST_FILES) -> None:
    """Store plays so that a filter on the load day, on the device or on both reads few of the files."""
    files = max(fewest_files, math.ceil(plays.count() / rows_per_file))
    write_along_curve(plays, path, ("partition_day", "did"), files, spread=("start_time", "video_id"))


def play_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All valid plays, read back from an archive that serves filters on day and on device."""
    path = f"{ensure_checkpoint_dir(spark)}/plays-{uuid4().hex}"
    plays = valid_plays(read_table(spark, folder, "play_log")).select(
        "did", "partition_day", "video_id", "source", "start_time", "dur_sec")
    write_play_archive(plays.checkpoint(), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- concurrent viewers


def concurrent_viewers(plays: DataFrame) -> DataFrame:
    """The greatest number of devices watching a provider at one moment of each day, and the first such moment."""
    start = full_timestamp("start_time").cast("long")
    runs = plays.filter(F.col("dur_sec").between(1, LONGEST_PLAY)).select(
        "source", "did", start.alias("start"), (start + F.col("dur_sec")).alias("end")).filter("start IS NOT NULL")
    # a device's overlapping plays become one stretch
    before = Window.partitionBy("source", "did").orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(F.col("start") <= reached, 0).otherwise(1)
    stretches = runs.withColumn("fresh", fresh).withColumn("stretch", F.sum("fresh").over(
        before.rowsBetween(Window.unboundedPreceding, 0))).groupBy("source", "did", "stretch").agg(
        F.min("start").alias("start"), F.max("end").alias("end"))
    # cut at midnight, so that a day has at most one row per second
    last = F.floor((F.col("end") - 1) / 86400)
    daily = stretches.withColumn("day", F.explode(F.sequence(F.floor(F.col("start") / 86400), last)))
    steps = F.array(F.struct(F.greatest("start", F.col("day") * 86400).alias("at"), F.lit(1).alias("step")),
                    F.struct(F.least("end", (F.col("day") + 1) * 86400).alias("at"), F.lit(-1).alias("step")))
    moments = daily.select("source", "day", F.inline(steps)).groupBy("source", "day", "at").agg(F.sum("step").alias("step"))
    watching = F.sum("step").over(Window.partitionBy("source", "day").orderBy("at"))
    peaks = moments.withColumn("viewers", watching).groupBy("source", "day").agg(
        F.max(F.struct("viewers", (-F.col("at")).alias("at"))).alias("peak"))
    return peaks.select("source", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "peak.viewers",
                        F.timestamp_seconds(-F.col("peak.at")).alias("peak_at"))


def peak_concurrent_viewers(spark: SparkSession, folder: str) -> DataFrame:
    """Each provider's greatest number of devices watching at once, per day."""
    return concurrent_viewers(valid_plays(read_table(spark, folder, "play_log")))
