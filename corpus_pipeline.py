"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder), where
``docs`` is what the step before has kept, as read from its files, and returns the documents it keeps
with their columns unchanged; the last one returns token pieces and their places
in sequences.  ``run`` writes every step's result as Parquet and reads it back,
so a failed run repeats one step at most.

Rows with a null id or text are judged like any other: a null text is empty.
Documents of equal id are taken for different documents.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoflow.llm import mixing, ngram_join, packing, quality, toxicity
from kinoflow.llm.scratch import materialise
from kinoflow.llm.text import word_count
from kinoflow.sources.tables import read_table


def _beside(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """The named columns, and the whole row in ``document``, safe from columns that steps add."""
    return docs.select(*columns, F.struct(*docs.columns).alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose expected toxic severity is low."""
    model = toxicity.fit_on_tables(docs, read_table(spark, folder, "labels"))
    return toxicity.score(_beside(docs, "text"), model).filter(~F.col("toxic")).select("document.*")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    # stored, so that cutoffs and verdicts read the counts instead of deriving them again
    counted = materialise(quality.with_statistics(_beside(docs, "doc_id", "lang", "text")).drop("text"),
                          "text-statistics")
    judged = quality.judge(counted, read_table(spark, folder, "labels"))
    return judged.filter("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates.

    Ids may be repeated or null, so a row is known by its place in the stored files."""
    place = ("file_path", "row_index")
    try:
        rows = _beside(docs, "doc_id", "text", *(f"_metadata.{c}" for c in place))
    except AnalysisException:  # not read from files
        return drop_near_duplicates(spark, materialise(docs, "documents"), folder)
    groups = ngram_join.join_near_duplicates(rows, carried=place)
    # stored first, so that Spark knows its size: while it is small, texts are not shuffled
    surplus = materialise(groups.filter(~F.col("kept")).select(*place), "surplus-copies")
    return rows.join(surplus, list(place), "left_anti").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    sized = _beside(docs, "doc_id", "source", word_count("text").alias("size"))
    return mixing.emit(mixing.mix(sized)).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences."""
    return packing.pack_texts(docs.select("doc_id", "text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
