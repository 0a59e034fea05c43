"""Item-item and user-user similarity measures over explicit ratings.

Every measure is an expression over one table of pair statistics (see
``kinoflow.operators.pairs``) joined to per-item totals; no measure makes its
own pass over the ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoflow.operators.pairs import mirror, pair_statistics
from kinoflow.operators.topk import top_k_per_group

ZERO_ROOT = 1e-9


def item_totals(ratings: DataFrame, item: str = "movie_id", value: str = "rating") -> DataFrame:
    """Per item: rater count ``N`` and the rating vector's squared norm ``ss``."""
    return ratings.groupBy(item).agg(F.count(F.lit(1)).alias("N"),
                                     F.sum(F.col(value) * F.col(value)).alias("ss"))


def _with_totals(pairs: DataFrame, totals: DataFrame, item: str) -> DataFrame:
    ti = totals.select(F.col(item).alias("item_i"), F.col("N").alias("N_i"), F.col("ss").alias("ss_i"))
    tj = totals.select(F.col(item).alias("item_j"), F.col("N").alias("N_j"), F.col("ss").alias("ss_j"))
    return pairs.join(ti, "item_i").join(tj, "item_j")


def rating_pair_stats(ratings: DataFrame, user: str = "user_id", item: str = "movie_id",
                      value: str = "rating", hot_threshold: int | None = None) -> DataFrame:
    """Ordered pair statistics (both directions) of items over their common raters."""
    stats = pair_statistics(ratings, user, item, value, hot_threshold=hot_threshold)
    return mirror(stats)


def item_cosine(ratings: DataFrame, user: str = "user_id", item: str = "movie_id",
                value: str = "rating", hot_threshold: int | None = None) -> DataFrame:
    """Cosine of item rating vectors, numerator over common raters, norms over
    all raters of each item; both directions, no self pairs."""
    pairs = rating_pair_stats(ratings, user, item, value, hot_threshold)
    joined = _with_totals(pairs, item_totals(ratings, item, value), item)
    sim = F.col("sxy") / (F.sqrt("ss_i") * F.sqrt("ss_j"))
    return joined.select("item_i", "item_j", sim.alias("sim"))


def item_cooccurrence(ratings: DataFrame, user: str = "user_id", item: str = "movie_id",
                      hot_threshold: int | None = None) -> DataFrame:
    """n / sqrt(N_i * N_j) over common raters n; rating values do not matter."""
    pairs = mirror(pair_statistics(ratings, user, item, None, hot_threshold=hot_threshold))
    joined = _with_totals(pairs, item_totals(ratings.withColumn("_one", F.lit(1.0)), item, "_one"), item)
    return joined.select("item_i", "item_j", "n",
                         (F.col("n") / F.sqrt(F.col("N_i") * F.col("N_j"))).alias("sim"))


def item_jaccard(ratings: DataFrame, user: str = "user_id", item: str = "movie_id",
                 hot_threshold: int | None = None) -> DataFrame:
    """n / (N_i + N_j - n): overlap of the two rater sets."""
    pairs = mirror(pair_statistics(ratings, user, item, None, hot_threshold=hot_threshold))
    joined = _with_totals(pairs, item_totals(ratings.withColumn("_one", F.lit(1.0)), item, "_one"), item)
    return joined.select("item_i", "item_j",
                         (F.col("n") / (F.col("N_i") + F.col("N_j") - F.col("n"))).alias("sim"))


def pearson_expr(n="n", sx="sx", sy="sy", sxy="sxy", sxx="sxx", syy="syy"):
    """Pearson correlation from pair sums, with the two roots for the zero test."""
    n, sx, sy, sxy, sxx, syy = (F.col(c) for c in (n, sx, sy, sxy, sxx, syy))
    root_x = F.sqrt(F.greatest(n * sxx - sx * sx, F.lit(0.0)))
    root_y = F.sqrt(F.greatest(n * syy - sy * sy, F.lit(0.0)))
    return (n * sxy - sx * sy) / (root_x * root_y), root_x, root_y


def item_pearson(ratings: DataFrame, virtual: float = 10.0, prior: float = 0.0,
                 user: str = "user_id", item: str = "movie_id", value: str = "rating",
                 hot_threshold: int | None = None) -> DataFrame:
    """Pearson correlation over common raters shrunk to ``prior``:
    ``w * rho + (1 - w) * prior`` with ``w = n / (n + virtual)``."""
    pairs = rating_pair_stats(ratings, user, item, value, hot_threshold)
    rho, root_x, root_y = pearson_expr()
    w = F.col("n") / (F.col("n") + F.lit(float(virtual)))
    return (pairs.filter((root_x > ZERO_ROOT) & (root_y > ZERO_ROOT))
            .select("item_i", "item_j", "n", (w * rho + (1 - w) * F.lit(float(prior))).alias("sim")))


def centre_on_user_mean(ratings: DataFrame, user: str = "user_id", value: str = "rating",
                        out: str = "x") -> DataFrame:
    means = ratings.groupBy(user).agg(F.avg(value).alias("_mean"))
    return ratings.join(means, user).withColumn(out, F.col(value) - F.col("_mean")).drop("_mean")


def adjusted_cosine_stats(ratings: DataFrame, user: str = "user_id", item: str = "movie_id",
                          value: str = "rating", hot_threshold: int | None = None) -> DataFrame:
    """Unordered pairs (a < b) with the adjusted cosine ``sim`` and support ``n``;
    pairs with a zero root are left out."""
    centred = centre_on_user_mean(ratings, user, value)
    stats = pair_statistics(centred, user, item, "x", hot_threshold=hot_threshold)
    root_a, root_b = F.sqrt("sxx"), F.sqrt("syy")
    return (stats.filter((root_a > ZERO_ROOT) & (root_b > ZERO_ROOT))
            .select("a", "b", "n", (F.col("sxy") / (root_a * root_b)).alias("sim")))


def item_adjusted_cosine(ratings: DataFrame, **kw) -> DataFrame:
    """Cosine of user-mean-centred ratings, sums over common raters; pairs i < j."""
    return adjusted_cosine_stats(ratings, **kw).select(
        F.col("a").alias("item_i"), F.col("b").alias("item_j"), "sim")


def item_improved_cosine(ratings: DataFrame, user: str = "user_id", item: str = "movie_id",
                         value: str = "rating", hot_threshold: int | None = None) -> DataFrame:
    """Adjusted cosine scaled by support and popularity,
    ``a * n / (N_i * log10(10 + N_j))``; asymmetric, both directions."""
    adj = mirror(adjusted_cosine_stats(ratings, user, item, value, hot_threshold))
    joined = _with_totals(adj, item_totals(ratings, item, value), item)
    sim = F.col("sim") * F.col("n") / (F.col("N_i") * F.log10(F.lit(10) + F.col("N_j")))
    return joined.select("item_i", "item_j", sim.alias("sim"))


def item_loglikelihood(ratings: DataFrame, k: int = 5, user: str = "user_id",
                       item: str = "movie_id", hot_threshold: int | None = None) -> DataFrame:
    """Top ``k`` neighbours per item by ``1 - 1 / (1 + G2)``, G2 the
    log-likelihood ratio of the 2x2 co-rating table."""
    # the number of distinct users is one scalar, fetched once
    n_users = ratings.select(user).distinct().count()
    pairs = mirror(pair_statistics(ratings, user, item, None, hot_threshold=hot_threshold))
    totals = item_totals(ratings.withColumn("_one", F.lit(1.0)), item, "_one")
    t = _with_totals(pairs, totals, item)
    n, ni, nj = (F.col(c).cast("double") for c in ("n", "N_i", "N_j"))
    u = F.lit(float(n_users))
    cells = [(n, ni, nj), (ni - n, ni, u - nj), (nj - n, u - ni, nj), (u - ni - nj + n, u - ni, u - nj)]
    terms = [F.when(kk > 0, kk * F.log(kk * u / (row * col))).otherwise(F.lit(0.0))
             for kk, row, col in cells]
    g2 = 2 * (terms[0] + terms[1] + terms[2] + terms[3])
    sims = t.select("item_i", "item_j", (1 - 1 / (1 + g2)).alias("sim"))
    return top_k_per_group(sims, ["item_i"], [F.col("sim").desc(), "item_j"], k)
