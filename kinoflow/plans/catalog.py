"""Jobs over the title catalog: format blocklist, tag lists and embedding attachment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoflow.operators.vectors import attach_vectors
from kinoflow.sources.tables import read_table

# Format words that mark special editions of a title; a title containing any of
# them (case-sensitive substring) is not offered in ordinary lists.
BLOCKED_FORMAT_WORDS = ("3D", "HDR", "Dolby Vision", "DRM", "4K", "Atmos")


def contains_none(c: str | Column, words) -> Column:
    """True when the text is non-null and contains none of ``words`` (case-sensitive)."""
    c = F.col(c) if isinstance(c, str) else c
    hit = None
    for w in words:
        h = c.contains(F.lit(w))
        hit = h if hit is None else (hit | h)
    return c.isNotNull() & ~hit


def drop_containing(df: DataFrame, col: str, words=BLOCKED_FORMAT_WORDS) -> DataFrame:
    return df.filter(contains_none(col, words))


def catalog_blocklist_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog titles free of every blocked format word."""
    catalog = read_table(spark, folder, "media_catalog")
    return drop_containing(catalog, "title").select("media_id", "title", "category_name")


def title_tags(catalog: DataFrame, id_col: str = "media_id") -> DataFrame:
    """One row per title and distinct tag: the comma-separated tag text split,
    each piece trimmed of spaces, empty pieces dropped, case kept."""
    pieces = F.transform(F.split(F.col("tag"), ",", -1), lambda x: F.trim(x))
    tags = F.array_distinct(F.filter(pieces, lambda x: x != ""))
    return catalog.select(id_col, F.explode(tags).alias("tag"))


def catalog_tag_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per catalog title and distinct trimmed tag."""
    return title_tags(read_table(spark, folder, "media_catalog"))


def catalog_with_vectors(spark: SparkSession, folder: str, dim: int = 32) -> DataFrame:
    """Every catalog title with its embedding, or ``dim`` zeros when it has none."""
    catalog = read_table(spark, folder, "media_catalog").select("media_id", "title")
    vectors = read_table(spark, folder, "video_embeddings").select(
        F.col("vid").alias("media_id"), F.col("vid_embedding").alias("vector"))
    return attach_vectors(catalog, vectors, "media_id", "vector", dim).select(
        "media_id", "title", "vector", "has_vector")
