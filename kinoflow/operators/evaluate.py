"""Offline evaluation of recommendations, rating predictions and classifiers.

All metrics are aggregations: per-user work is bounded by the list length k,
and the final means are global aggregates with map-side partial steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rating_error(pred: DataFrame, actual: str = "rating", predicted: str = "prediction") -> DataFrame:
    """n, MSE, RMSE, MAE and false positives (actual <= 1 but predicted >= 4)."""
    err = F.col(actual) - F.col(predicted)
    return (pred.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
                     F.avg(F.abs(err)).alias("mae"),
                     F.count_if((F.col(actual) <= 1) & (F.col(predicted) >= 4)).alias("false_positives"))
            .select("n", "mse", F.sqrt("mse").alias("rmse"), "mae", "false_positives"))


def pooled_recall(recs: DataFrame, test: DataFrame, user: str = "user_id",
                  item: str = "movie_id") -> DataFrame:
    """Distinct (user, item) pairs both recommended and in test, over test rows.

    ``test`` holds each (user, item) once, as clean ratings do."""
    flagged = recs.select(user, item).distinct().withColumn("_hit", F.lit(1))
    counts = (test.select(user, item).join(flagged, [user, item], "left")
              .agg(F.count_if(F.col("_hit") == 1).alias("hits"),
                   F.count(F.lit(1)).alias("test_rows")))
    return counts.select("hits", "test_rows", (F.col("hits") / F.col("test_rows")).alias("recall"))


def mean_average_precision(recs: DataFrame, truth: DataFrame, k: int = 50,
                           user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """Mean over users with recommendations of average precision at ``k``;
    a user with no truth scores 1.0."""
    t = truth.select(user, item).distinct().withColumn("_hit", F.lit(1))
    sizes = t.groupBy(user).agg(F.count(F.lit(1)).alias("_n_truth"))
    r = (recs.filter(F.col("rank") <= k).select(user, item, "rank")
         .join(t, [user, item], "left").fillna(0, ["_hit"]))
    w = Window.partitionBy(user).orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    r = r.withColumn("_cum", F.sum("_hit").over(w))
    per_user = r.groupBy(user).agg(
        F.sum(F.when(F.col("_hit") == 1, F.col("_cum") / F.col("rank")).otherwise(0.0)).alias("_s"))
    ap = (per_user.join(sizes, user, "left")
          .select(F.when(F.coalesce(F.col("_n_truth"), F.lit(0)) == 0, F.lit(1.0))
                  .otherwise(F.col("_s") / F.least(F.col("_n_truth"), F.lit(k))).alias("_ap")))
    return ap.agg(F.avg("_ap").alias("map"), F.count(F.lit(1)).alias("users"))


def precision_recall_at_k(recs: DataFrame, test: DataFrame, k: int = 5, user: str = "user_id",
                          item: str = "movie_id", value: str = "rating") -> DataFrame:
    """Mean per-user precision and recall at ``k`` and their F1.  A test item is
    relevant when rated at least the user's mean plus one (population) standard
    deviation of their test ratings."""
    stats = test.groupBy(user).agg(F.avg(value).alias("_m"), F.stddev_pop(value).alias("_sd"))
    # the threshold is rounded to 9 decimals so that a rating equal to it in exact
    # arithmetic counts whatever the summation order of the mean and deviation
    relevant = (test.join(stats, user).filter(F.col(value) >= F.round(F.col("_m") + F.col("_sd"), 9))
                .select(user, item))
    n_rel = relevant.groupBy(user).agg(F.count(F.lit(1)).alias("_n_rel"))
    top = recs.filter(F.col("rank") <= k).select(user, item)
    n_top = top.groupBy(user).agg(F.count(F.lit(1)).alias("_n_top"))
    hits = (top.join(relevant, [user, item], "left_semi").groupBy(user)
            .agg(F.count(F.lit(1)).alias("_hits")))
    per_user = (n_rel.join(n_top, user).join(hits, user, "left").fillna(0, ["_hits"])
                .select((F.col("_hits") / F.col("_n_top")).alias("_p"),
                        (F.col("_hits") / F.col("_n_rel")).alias("_r")))
    agg = per_user.agg(F.avg("_p").alias("precision"), F.avg("_r").alias("recall"),
                       F.count(F.lit(1)).alias("users"))
    f1 = F.when((F.col("precision") + F.col("recall")) > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
                ).otherwise(F.lit(0.0))
    return agg.select("precision", "recall", f1.alias("f1"), "users")


def classification_report(pred: DataFrame, label: str = "label", prediction: str = "prediction",
                          classes=(0, 1)) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1, in one pass."""
    lab, prd = F.col(label), F.col(prediction)
    aggs = [F.count(F.lit(1)).alias("_total"), F.count_if(lab == prd).alias("_correct")]
    for c in classes:
        aggs += [F.count_if((lab == c) & (prd == c)).alias(f"_tp{c}"),
                 F.count_if(prd == c).alias(f"_pred{c}"),
                 F.count_if(lab == c).alias(f"_true{c}")]
    counts = pred.agg(*aggs)
    wp = wr = wf = F.lit(0.0)
    for c in classes:
        tp, pc, tc = F.col(f"_tp{c}"), F.col(f"_pred{c}"), F.col(f"_true{c}")
        p = F.when(pc > 0, tp / pc).otherwise(0.0)
        r = F.when(tc > 0, tp / tc).otherwise(0.0)
        f = F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(0.0)
        weight = tc / F.col("_total")
        wp, wr, wf = wp + weight * p, wr + weight * r, wf + weight * f
    return counts.select((F.col("_correct") / F.col("_total")).alias("accuracy"),
                         wp.alias("weighted_precision"), wr.alias("weighted_recall"),
                         wf.alias("weighted_f1"))
