"""Jobs over text: word counts of documents and page hits by site and page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoflow.sources.tables import read_table


def word_count(df: DataFrame, col: str = "text", sep: str = " ") -> DataFrame:
    """Occurrences of each word, words being the pieces of ``col`` split on
    every ``sep`` (empty pieces between repeated separators count as the
    empty word).  Counting happens map-side before the shuffle, so a very
    frequent word costs one row per task."""
    words = df.select(F.explode(F.split(F.col(col), _regex_literal(sep), -1)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in sep)


def document_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every space-separated word over all documents."""
    return word_count(read_table(spark, folder, "documents"), "text")


def url_hits(df: DataFrame, url: str = "url") -> DataFrame:
    """Hits per (subject, name): subject is the url's host up to its first dot,
    name the text after the url's last '/'.  Urls without a parsable,
    non-empty host are left out."""
    host = F.try_parse_url(F.col(url), F.lit("HOST"))
    parsed = df.select(host.alias("_host"), F.substring_index(F.col(url), "/", -1).alias("name"))
    kept = parsed.filter(F.col("_host").isNotNull() & (F.col("_host") != ""))
    return kept.groupBy(F.substring_index("_host", ".", 1).alias("subject"), "name").agg(
        F.count(F.lit(1)).alias("hits"))


def url_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Page hits per site subject (first host label) and page name (text after the last slash)."""
    return url_hits(read_table(spark, folder, "pages"), "url")
