"""Explicit movie ratings: validation, one current rating per pair, splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rating_is_valid() -> Column:
    r = F.col("rating")
    return (r.isNotNull() & ~F.isnan(r) & (r >= 1) & (r <= 5)
            & F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
            & F.col("ts").isNotNull())


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Valid ratings, one per (user_id, movie_id): the latest, ties to the higher rating.

    Resolved with ``max(struct(ts, rating))`` in a hash aggregate, which is
    combined map-side, rather than a window that sorts every pair's rows.
    """
    latest = F.max(F.struct(F.col("ts"), F.col("rating").cast("double").alias("rating")))
    return (ratings.filter(rating_is_valid())
            .groupBy("user_id", "movie_id").agg(latest.alias("m"))
            .select("user_id", "movie_id", F.col("m.rating").alias("rating"),
                    F.col("m.ts").alias("ts")))


def invalid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.filter(~F.coalesce(rating_is_valid(), F.lit(False)))


def split_by_modulus(clean: DataFrame) -> DataFrame:
    """Label each rating train (ts % 10 in 0-5), validation (6-7) or test (8-9)."""
    m = F.pmod(F.col("ts"), F.lit(10))
    return clean.withColumn(
        "split", F.when(m <= 5, "train").when(m <= 7, "validation").otherwise("test"))


def train_part(clean: DataFrame) -> DataFrame:
    return clean.filter(F.pmod(F.col("ts"), F.lit(10)) <= 5)


def validation_part(clean: DataFrame) -> DataFrame:
    m = F.pmod(F.col("ts"), F.lit(10))
    return clean.filter((m >= 6) & (m <= 7))


def test_part(clean: DataFrame) -> DataFrame:
    return clean.filter(F.pmod(F.col("ts"), F.lit(10)) >= 8)
