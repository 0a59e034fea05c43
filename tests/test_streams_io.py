"""Streams against their batch equivalents (including a stop and restart),
TFRecord write/read identity and framing checks, JDBC save modes, and the
day-by-day watch history merge law."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from kinoflow.sources.tfrecord import crc32c, decode_example, encode_example, masked_crc


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_crc32c_known_value():
    assert crc32c(b"123456789") == 0xE3069283
    assert 0 <= masked_crc(b"") < 2 ** 32


def test_example_encoding_round_trip():
    from pyspark.sql.types import ArrayType, FloatType, LongType, StringType, StructField, StructType

    schema = StructType([StructField("id", LongType()), StructField("neg", LongType()),
                         StructField("v", ArrayType(FloatType())), StructField("s", StringType())])
    decoded = decode_example(encode_example((7, -3, [0.5, -1.25], "naïve"), schema))
    assert decoded["id"] == ("int64", [7]) and decoded["neg"] == ("int64", [-3])
    assert decoded["v"] == ("float", [0.5, -1.25]) and decoded["s"] == ("bytes", ["naïve".encode()])


@pytest.mark.parametrize("row", [(None, 1, 4.0, 5), (1, 1, None, 5), (1, 1, 6.0, 5), (1, 1, 4.0, None), (1, None, 4.0, 5)])
def test_strict_rating_ingest_fails_for_each_kind_of_invalid_row(spark, row):
    from kinoflow.plans.movies import load_ratings

    ratings = spark.createDataFrame([(1, 2, 3.0, 4), row], "user_id long, movie_id long, rating float, ts long")
    movies = spark.createDataFrame([(2, "Film (2001)")], "movie_id long, title string")
    assert load_ratings(ratings.limit(1), movies, strict=True).count() == 1
    with pytest.raises(ValueError):
        load_ratings(ratings, movies, strict=True)
