"""Jobs over explicit movie ratings: ingest, summaries, splits, similarities,
neighbourhood recommenders and their offline evaluation.

Each job takes a Spark session and the folder that holds the tables and
returns one lazy DataFrame.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinoflow.operators import evaluate, lists, recommend, similarity
from kinoflow.operators.ml import fit_linear, rmse
from kinoflow.operators.neighbours import nearest_users, pearson
from kinoflow.operators.topk import top_k_per_group
from kinoflow.session import ensure_checkpoint_dir
from kinoflow.sources import ratings as R
from kinoflow.sources.tables import read_table


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean ratings, materialised once: the similarity and recommendation
    plans read them in several branches (pairs, norms, seen items), and
    without this each branch would repeat the de-duplicating shuffle."""
    ensure_checkpoint_dir(spark)
    return R.clean_ratings(read_table(spark, folder, "movie_ratings")).checkpoint(eager=True)


# ---------------------------------------------------------------- ingest


def load_ratings(ratings: DataFrame, movies: DataFrame, strict: bool = False) -> DataFrame:
    """Valid ratings, one current row per (user, movie), with the movie title.

    In strict mode the job fails when any row is invalid, a null id or time
    included; in lenient mode invalid rows are dropped (see
    ``invalid_rating_rows`` to count them).
    """
    if strict and not R.invalid_ratings(ratings).isEmpty():
        raise ValueError("invalid rating rows")
    clean = R.clean_ratings(ratings)
    titles = movies.select("movie_id", "title")
    return clean.join(titles, "movie_id", "left").select(
        "user_id", "movie_id", "rating", "ts", "title")


def invalid_rating_rows(ratings: DataFrame) -> DataFrame:
    return R.invalid_ratings(ratings)


def ingest_movie_ratings(spark: SparkSession, folder: str, output_path: str,
                         strict: bool = False) -> dict:
    """Validate ratings, write the clean table as Parquet and report counts."""
    raw = read_table(spark, folder, "movie_ratings")
    clean = load_ratings(raw, read_table(spark, folder, "movies"), strict)
    clean.write.mode("overwrite").parquet(output_path)
    written = spark.read.parquet(output_path).count()
    return {"clean_rows": written, "invalid_rows": invalid_rating_rows(raw).count()}


def movie_ratings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings, one current rating per user and movie, with the movie title."""
    return load_ratings(read_table(spark, folder, "movie_ratings"),
                        read_table(spark, folder, "movies"))


# ---------------------------------------------------------------- summaries and splits


def rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie: title, highest and lowest rating, distinct raters; most rated first."""
    clean = _clean(spark, folder)
    per_movie = clean.groupBy("movie_id").agg(
        F.max("rating").alias("max_rating"), F.min("rating").alias("min_rating"),
        F.count_distinct("user_id").alias("raters"))
    titled = per_movie.join(read_table(spark, folder, "movies").select("movie_id", "title"),
                            "movie_id", "left")
    ranked = lists.global_position(titled, "raters", "movie_id")
    return ranked.select("movie_id", "title", "max_rating", "min_rating", "raters", "position")


def rating_totals(clean: DataFrame) -> DataFrame:
    """One row: clean ratings, distinct users and distinct movies."""
    return clean.agg(F.count(F.lit(1)).alias("ratings"),
                     F.count_distinct("user_id").alias("users"),
                     F.count_distinct("movie_id").alias("movies"))


def ratings_modulus_split(spark: SparkSession, folder: str) -> DataFrame:
    """Clean ratings labelled train, validation or test by their time modulo 10."""
    return R.split_by_modulus(_clean(spark, folder)).select(
        "user_id", "movie_id", "rating", "ts", "split")


def random_split(df: DataFrame, keys: list[str], weights=(0.8, 0.2), seed: int = 42,
                 names=("train", "test"), out: str = "part") -> DataFrame:
    """Disjoint parts by weight, decided by a hash of (seed, keys): the same for
    every run and partitioning, different for another seed."""
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights:
        acc += w / total
        bounds.append(acc)
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(1 << 53)) / float(1 << 53)
    expr = None
    for bound, name in zip(bounds[:-1], names[:-1]):
        expr = F.when(u < bound, name) if expr is None else expr.when(u < bound, name)
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(names[-1])
    return df.withColumn(out, expr)


def ratings_random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Clean ratings split 80/20 at random, reproducibly by seed and (user, movie)."""
    return random_split(_clean(spark, folder), ["user_id", "movie_id"]).select(
        "user_id", "movie_id", "rating", "part")


def ratings_ranked_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's rated movies best first, as an array and as movie:rating text."""
    return lists.ranked_list(_clean(spark, folder), "user_id", "movie_id", "rating")


def user_genre_multi_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Per rater, counts of the genres of the movies they rated (sorted genre slots)."""
    clean = _clean(spark, folder)
    movies = read_table(spark, folder, "movies")
    movie_genres = movies.select("movie_id", F.explode("genres").alias("genre")).distinct()
    genres = movie_genres.select("genre").distinct()
    # the genre vocabulary is a small fixed dimension: numbered in one window
    slots = genres.withColumn("g", F.row_number().over(Window.orderBy("genre")) - 1)
    n_genres = genres.count()
    hits = clean.select("user_id", "movie_id").join(movie_genres, "movie_id").join(
        F.broadcast(slots), "genre")
    vectors = lists.count_vector(hits, "user_id", "g", n_genres)
    users = clean.select("user_id").distinct()
    empty = F.array_repeat(F.lit(0.0), n_genres)
    return users.join(vectors, "user_id", "left").select(
        "user_id", F.coalesce(F.col("vector"), empty).alias("vector"))


# ---------------------------------------------------------------- similarities


def item_sim_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine of movie rating vectors (norms over all raters), both directions."""
    return similarity.item_cosine(_clean(spark, folder))


def item_sim_adjusted_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine of user-mean-centred ratings over common raters, each pair once."""
    return similarity.item_adjusted_cosine(_clean(spark, folder))


def item_sim_improved_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted cosine scaled by common-rater support and popularity; asymmetric."""
    return similarity.item_improved_cosine(_clean(spark, folder))


def item_sim_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Common raters over the geometric mean of the two rater counts, both directions."""
    return similarity.item_cooccurrence(_clean(spark, folder))


def item_sim_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Jaccard similarity of the two movies' rater sets, both directions."""
    return similarity.item_jaccard(_clean(spark, folder))


def item_sim_pearson(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation over common raters, shrunk towards a prior for small supports."""
    return similarity.item_pearson(_clean(spark, folder), virtual=10, prior=0)


def item_sim_loglikelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's five best neighbours by log-likelihood ratio of co-rating."""
    return similarity.item_loglikelihood(_clean(spark, folder), k=5)


# ---------------------------------------------------------------- recommenders


def item_cf_for(ratings: DataFrame, neighbours: int = 40, min_sim: float = 0.05,
                min_term: float = 0.03, n: int = 50) -> DataFrame:
    sims = similarity.item_cosine(ratings)
    return recommend.item_cf_recommend(ratings, sims, neighbours, min_sim, min_term, n).select(
        "user_id", "movie_id", "score", "rank")


def item_cf_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Top 50 unseen movies per user from cosine item neighbours."""
    return item_cf_for(_clean(spark, folder))


def run_item_cf(spark: SparkSession, ratings_path: str, output_path: str,
                neighbours: int = 40, min_sim: float = 0.05, min_term: float = 0.03,
                n: int = 50, neighbours_path: str | None = None) -> None:
    """Batch entry point: read ratings Parquet, write recommendations (and
    optionally the neighbour lists used) as Parquet."""
    ratings = R.clean_ratings(spark.read.parquet(ratings_path))
    sims = similarity.item_cosine(ratings)
    nbrs = recommend.item_neighbours(sims, neighbours, min_sim)
    if neighbours_path:
        nbrs.select("item_i", "item_j", "sim", "nbr_rank").write.mode("overwrite").parquet(
            neighbours_path)
        nbrs = spark.read.parquet(neighbours_path)
    scores = recommend.item_cf_scores(ratings, nbrs, min_term)
    recs = top_k_per_group(scores, ["user_id"], [F.col("score").desc(), "movie_id"], n)
    recs.select("user_id", "movie_id", "score", "rank").write.mode("overwrite").parquet(output_path)


def _train_test(spark: SparkSession, folder: str):
    clean = _clean(spark, folder)
    return R.train_part(clean), R.test_part(clean)


def item_cf_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out ratings predicted from each user's 50 most similar train-rated movies."""
    train, test = _train_test(spark, folder)
    sims = similarity.item_cosine(train)
    return recommend.item_cf_predict(test, train, sims, k=50)


def item_cf_holdout_error(spark: SparkSession, folder: str) -> DataFrame:
    """MSE, RMSE, MAE and false positives of the item-neighbour rating predictions."""
    return evaluate.rating_error(item_cf_predict(spark, folder))


def item_cf_explained(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates from each user's ten best-rated movies, with the seeds that support each one."""
    clean = _clean(spark, folder)
    nbrs = recommend.item_neighbours(similarity.item_cosine(clean), 40, 0.05)
    return recommend.item_cf_explained(clean, nbrs, seeds=10)


def user_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's 100 most Pearson-similar users over co-rated movies."""
    return nearest_users(_clean(spark, folder), pearson, k=100).select(
        "user_id", "neighbour_id", "sim", "rank")


def user_cf_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Unseen movies from the similarity-weighted ratings of each user's nearest users, top 10."""
    clean = _clean(spark, folder)
    nbrs = nearest_users(clean, pearson, k=100)
    return recommend.user_cf_recommend(clean, nbrs, n=10)


def fit_rating_means(train: DataFrame, test: DataFrame) -> tuple[dict, DataFrame]:
    """Linear regression of a rating on the user's and the movie's mean train rating.

    Returns a report (``weights``: intercept, user mean, movie mean; ``test_rmse``)
    and the predicted test ratings of users and movies that occur in ``train``."""
    user_means = train.groupBy("user_id").agg(F.avg("rating").alias("user_mean"))
    movie_means = train.groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    inputs = VectorAssembler(inputCols=["user_mean", "movie_mean"], outputCol="features")

    def described(part: DataFrame) -> DataFrame:
        return inputs.transform(part.join(user_means, "user_id").join(movie_means, "movie_id"))

    model, _ = fit_linear(described(train), label="rating")
    predicted = model.transform(described(test)).select(
        "user_id", "movie_id", "rating", "user_mean", "movie_mean", "prediction")
    return {"weights": [model.intercept, *model.coefficients], "test_rmse": rmse(predicted)}, predicted


def rating_linear_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out ratings predicted by linear regression on the user's and the movie's mean rating."""
    return fit_rating_means(*_train_test(spark, folder))[1]


# ---------------------------------------------------------------- evaluation


def _holdout_recs(spark: SparkSession, folder: str):
    train, test = _train_test(spark, folder)
    return item_cf_for(train), test


def eval_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled recall of the top-50 item-CF recommendations on the test ratings."""
    recs, test = _holdout_recs(spark, folder)
    return evaluate.pooled_recall(recs, test)


def eval_map_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Mean average precision at 50 of train-fitted item-CF recommendations on the test ratings."""
    recs, test = _holdout_recs(spark, folder)
    return evaluate.mean_average_precision(recs, test, k=50)


def eval_precision_recall_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per-user precision and recall at 5, and F1, of item-CF recommendations."""
    recs, test = _holdout_recs(spark, folder)
    return evaluate.precision_recall_at_k(recs, test, k=5)


# ---------------------------------------------------------------- exports


def recs_json_lines(recs: DataFrame) -> DataFrame:
    """One JSON object per user: {"mytype":"u2a","uid":..,"aids":[[id, score], ...]}
    with pairs in rank order and scores rounded to 4 decimals."""
    entries = F.array_sort(F.collect_list(F.struct(
        F.col("rank").alias("_r"), F.col("movie_id").cast("string").alias("_id"),
        F.round("score", 4).alias("_s"))))
    grouped = recs.groupBy("user_id").agg(entries.alias("_e"))
    # ids are decimal digits, so they need no escaping inside the quotes
    pair_json = F.transform("_e", lambda e: F.concat(
        F.lit('["'), e["_id"], F.lit('",'), e["_s"].cast("string"), F.lit("]")))
    line = F.concat(F.lit('{"mytype":"u2a","uid":"'), F.col("user_id").cast("string"),
                    F.lit('","aids":['), F.array_join(pair_json, ","), F.lit("]}"))
    return grouped.select("user_id", line.alias("line"))


def recs_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's item-CF recommendation list as one JSON line."""
    return recs_json_lines(item_cf_recommend(spark, folder))


def write_recs_json(recs: DataFrame, path: str) -> None:
    """Write one JSON text line per user."""
    recs_json_lines(recs).select("line").write.mode("overwrite").text(path)
