"""The raw play log: validity rules, typed plays, ingest with quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoflow.functions.columns import full_timestamp, is_whole_number, non_empty
from kinoflow.sources.tables import PLAY_LOG_COLUMNS


def play_is_valid() -> Column:
    """A play counts when its duration is a whole number, the title id and name are
    present and non-empty, and the provider is known."""
    return (is_whole_number("dur") & non_empty("video_id") & non_empty("name")
            & F.col("source").isNotNull())


def play_invalid_reason() -> Column:
    """The first column that breaks a validity rule; null for valid plays."""
    return (F.when(~is_whole_number("dur"), F.lit("dur"))
            .when(~non_empty("video_id"), F.lit("video_id"))
            .when(~non_empty("name"), F.lit("name"))
            .when(F.col("source").isNull(), F.lit("source")))


def valid_plays(play_log: DataFrame) -> DataFrame:
    """Distinct valid rows of the play log with ``dur_sec`` (bigint) added.

    Exact resends collapse here; the distinct is a hash aggregate with a
    map-side partial step, so resends are dropped before the shuffle.
    """
    return (play_log.filter(play_is_valid()).distinct()
            .withColumn("dur_sec", F.col("dur").try_cast("bigint")))


def typed_plays(play_log: DataFrame) -> DataFrame:
    """Valid plays with typed columns, one row per distinct raw row."""
    return valid_plays(play_log).select(
        "did", "mac", "uid", "video_id", "name", "category", "source", "video_source",
        "province", "city",
        full_timestamp("start_time").alias("start_time"),
        full_timestamp("stop_time").alias("stop_time"),
        F.col("dur_sec").alias("dur"),
        F.to_date("partition_day").alias("day"))


def quarantined_plays(play_log: DataFrame) -> DataFrame:
    """Invalid raw rows with the first reason that disqualifies them."""
    return (play_log.filter(~play_is_valid())
            .select(*PLAY_LOG_COLUMNS, play_invalid_reason().alias("reason")))


def engaged_plays(play_log: DataFrame, min_dur: int = 300) -> DataFrame:
    """Named plays longer than ``min_dur`` seconds, one per (did, video_id, start, stop).

    Of repeated sightings of one play the longest is kept, then the latest load
    day, name and category (a deterministic choice, resolved by one hash
    aggregate instead of a window sort).
    """
    plays = (play_log.filter(non_empty("name") & is_whole_number("dur"))
             .withColumn("dur_sec", F.col("dur").try_cast("bigint"))
             .filter(F.col("dur_sec") > min_dur))
    best = F.max(F.struct(F.col("dur_sec"), F.col("partition_day"), F.col("name"),
                          F.col("category"))).alias("best")
    return (plays.groupBy("did", "video_id", "start_time", "stop_time").agg(best)
            .select("did", "video_id", "start_time", "stop_time",
                    F.col("best.dur_sec").alias("dur_sec"),
                    F.col("best.partition_day").alias("partition_day"),
                    F.col("best.name").alias("name"),
                    F.col("best.category").alias("category")))
