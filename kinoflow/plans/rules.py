"""Market-basket jobs over one day of film plays: baskets per device,
frequent itemsets, single-consequent association rules and rule-based
suggestions, on Spark's parallel FP-growth.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoflow.functions.columns import is_whole_number, non_empty
from kinoflow.sources.tables import read_table

FILM_CATEGORY = "电影"


def baskets(play_log: DataFrame, day: str = "2024-03-05", category: str = FILM_CATEGORY,
            min_dur: int = 300, min_chars: int = 10) -> DataFrame:
    """One basket per upper-cased device MAC: the sorted distinct titles it
    played for longer than ``min_dur`` seconds on load day ``day`` in
    ``category``, with spaces and commas removed from each title.  Baskets
    whose titles joined by '|' are shorter than ``min_chars`` are dropped.

    A basket holds one device-day of viewing, so its size is bounded by what
    a person watches in a day; the grouping is a plain hash aggregate."""
    plays = play_log.filter(
        (F.col("partition_day") == day) & (F.col("category") == category)
        & is_whole_number("dur") & F.col("video_id").isNotNull() & non_empty("name"))
    plays = plays.filter(F.col("dur").try_cast("bigint") > min_dur)
    cleaned = F.regexp_replace("name", "[ ,]", "")
    grouped = plays.groupBy(F.upper("mac").alias("basket_user")).agg(
        F.array_sort(F.collect_set(cleaned)).alias("items"))
    return grouped.filter(F.length(F.array_join("items", "|")) >= min_chars)


def _baskets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets(read_table(spark, folder, "play_log"))


def build_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """One basket of distinct film titles per device for one load day."""
    return _baskets(spark, folder)


def fit_fpgrowth(basket_df: DataFrame, min_support: float = 0.001,
                 min_confidence: float = 0.01) -> FPGrowthModel:
    return FPGrowth(itemsCol="items", minSupport=min_support,
                    minConfidence=min_confidence).fit(basket_df)


def itemsets(basket_df: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Every itemset in at least ``min_support`` of the baskets: items sorted,
    freq and support = freq / baskets."""
    model = fit_fpgrowth(basket_df, min_support)
    n = F.lit(basket_df.count()).cast("double")
    return model.freqItemsets.select(F.array_sort("items").alias("items"),
                                     F.col("freq").cast("long"), (F.col("freq") / n).alias("support"))


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Every set of titles watched together in at least 0.1% of the baskets."""
    return itemsets(_baskets(spark, folder))


def rules(basket_df: DataFrame, min_support: float = 0.001,
          min_confidence: float = 0.01) -> DataFrame:
    """Rules antecedent -> one consequent with confidence, support of the
    whole rule, support of the consequent alone and lift."""
    model = fit_fpgrowth(basket_df, min_support, min_confidence)
    n = F.lit(basket_df.count()).cast("double")
    singles = model.freqItemsets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), (F.col("freq") / n).alias("consequent_support"))
    r = model.associationRules.select(F.array_sort("antecedent").alias("antecedent"),
                                      F.col("consequent")[0].alias("consequent"),
                                      "confidence", "support")
    # one row per frequent single item: a bounded dimension of the rule table
    joined = r.join(F.broadcast(singles), "consequent")
    return joined.select("antecedent", "consequent", "confidence", "support",
                         "consequent_support",
                         (F.col("confidence") / F.col("consequent_support")).alias("lift"))


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Single-consequent association rules between titles with confidence, support and lift."""
    return rules(_baskets(spark, folder))


def suggest(basket_df: DataFrame, min_support: float = 0.001,
            min_confidence: float = 0.01) -> DataFrame:
    """Per basket, the sorted consequents of every rule whose antecedent it
    holds and whose consequent it lacks; empty when none.

    A rule meets the baskets that hold the rarest title of its antecedent, and
    the rest of the antecedent is checked there."""
    model = fit_fpgrowth(basket_df, min_support, min_confidence)
    title_freq = model.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("title"), "freq")
    antecedents = model.associationRules.groupBy("antecedent").agg(
        F.collect_set(F.col("consequent")[0]).alias("consequents"))
    keyed = antecedents.select("*", F.explode("antecedent").alias("title")).join(title_freq, "title").groupBy(
        "antecedent").agg(F.min_by("title", F.struct("freq", "title")).alias("title"),
                          F.first("consequents").alias("consequents"))
    held = basket_df.select("basket_user", "items", F.explode("items").alias("title"))
    matched = held.join(keyed, "title").filter(F.size(F.array_except("antecedent", "items")) == 0)
    offered = matched.select("basket_user", F.explode(F.array_except("consequents", "items")).alias("offer"))
    offers = offered.groupBy(F.col("basket_user").alias("user")).agg(F.array_sort(F.collect_set("offer")).alias("offers"))
    return basket_df.join(offers, F.col("basket_user").eqNullSafe(F.col("user")), "left").select(
        "basket_user", F.coalesce("offers", F.array().cast("array<string>")).alias("prediction"))


def rules_predict(spark: SparkSession, folder: str) -> DataFrame:
    """For each basket, the consequents of all matching rules it does not already hold."""
    return suggest(_baskets(spark, folder))
