"""Jobs over a rating set kept as raw text files of ratings, movies and raters."""

from __future__ import annotations

from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import FMRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoflow.operators.topk import dense_index
from kinoflow.session import ensure_checkpoint_dir
from kinoflow.sources.rating_files import invalid_lines, rating_set_tables
from kinoflow.sources.tables import read_table

# Weights of a factorisation machine are dense and pass through the driver.
MOST_FEATURES = 2 ** 20


def load_rating_set(lines: DataFrame, sep: str = "::", strict: bool = False) -> DataFrame:
    """Every distinct valid rating line with the details of its movie and rater.

    ``lines`` has ``file`` (ratings, movies or users) and ``line``.  Strict mode
    fails on any invalid line; otherwise such lines are left out (see
    ``write_rating_set`` for their quarantine)."""
    if strict and not invalid_lines(lines, sep).isEmpty():
        raise ValueError("invalid lines in the rating set")
    tables = rating_set_tables(lines, sep)
    joined = tables["ratings"].join(tables["movies"], "movie_id", "left").join(tables["users"], "user_id", "left")
    return joined.select("user_id", "movie_id", "rating", "ts", "title", "genres",
                         "gender", "age", "occupation", "zip")


def write_rating_set(lines: DataFrame, path: str, sep: str = "::") -> None:
    """Typed Parquet tables ``ratings``, ``movies`` and ``users`` in a new folder,
    and ``invalid_lines`` with the file and the reason of each."""
    for name, table in (*rating_set_tables(lines, sep).items(), ("invalid_lines", invalid_lines(lines, sep))):
        table.write.parquet(f"{path.rstrip('/')}/{name}")


def rating_set_load(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings from raw text lines with the details of their movie and rater."""
    return load_rating_set(read_table(spark, folder, "rating_set_lines"))


def _genres():
    return F.array_distinct(F.filter(F.split(F.coalesce("genres", F.lit("")), r"\|"), lambda g: g != ""))


def genre_audience(ratings: DataFrame, older_than: int = 20) -> DataFrame:
    """Per genre and gender: raters, ratings, mean age of the raters and mean rating.

    Ratings are summed per rater first, so no distinct count is needed and a
    popular genre is combined before the second shuffle."""
    known = ratings.filter((F.col("age") > older_than) & F.col("title").isNotNull() & F.col("gender").isNotNull())
    per_rater = known.select(F.explode(_genres()).alias("genre"), "gender", "user_id", "age", "rating").groupBy(
        "genre", "gender", "user_id").agg(F.first("age").alias("age"), F.count(F.lit(1)).alias("n"),
                                          F.sum("rating").alias("total"))
    return per_rater.groupBy("genre", "gender").agg(
        F.count(F.lit(1)).alias("raters"), F.sum("n").alias("ratings"), F.round(F.avg("age")).alias("mean_age"),
        F.round(F.sum("total") / F.sum("n"), 2).alias("mean_rating"))


def genre_audience_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raters over 20, their mean age and mean rating per movie genre and gender."""
    return genre_audience(rating_set_load(spark, folder))


def indicator_vectors(rows: DataFrame, keys: list[str], size: int = MOST_FEATURES) -> tuple[DataFrame, int]:
    """``features`` of rows with distinct ``keys``: the marks in the array ``marks`` as indicators, then ``age``.

    Also returns the number of indicators, ``size`` at most."""
    marked = rows.select(*keys, F.explode("marks").alias("mark"))
    index = dense_index(marked, "mark", "slot").checkpoint()
    slots = max(1, min(size, index.count()))

    @F.udf(VectorUDT())
    def vector(places, age):
        known = {} if age is None else {slots: age}
        return Vectors.sparse(slots + 1, {**dict.fromkeys(places, 1.0), **known})

    places = marked.join(index, "mark").groupBy(*keys).agg(
        F.collect_set(F.pmod("slot", F.lit(slots)).cast("int")).alias("places"))
    return rows.join(places, keys).withColumn("features", vector("places", "age")).drop("places", "marks", "age"), slots


def fm_ratings(ratings: DataFrame, factors: int = 8, steps: int = 100, seed: int = 42) -> DataFrame:
    """Ratings predicted by a factorisation machine fitted on the train part.

    Features are the rater's age and indicators of user, movie, gender,
    occupation and genres.  Each indicator has a slot of its own; only beyond
    ``MOST_FEATURES`` of them do some share one.
    Predictions stay within the range of the train ratings.  Without train
    ratings the result is empty."""
    latest = F.max_by(F.struct("rating", "ts", "gender", "age", "occupation", "genres"), F.struct("ts", "rating"))
    clean = ratings.filter("title IS NOT NULL AND gender IS NOT NULL").groupBy("user_id", "movie_id").agg(
        latest.alias("r")).select("user_id", "movie_id", "r.*")
    marks = F.concat(F.array(*[F.concat(F.lit(f"{c}="), F.col(c).cast("string"))
                               for c in ("user_id", "movie_id", "gender", "occupation")]),
                     F.transform(_genres(), lambda g: F.concat(F.lit("genre="), g)))
    ready = clean.select("user_id", "movie_id", "rating", marks.alias("marks"),
                         (F.col("age") / 100).alias("age"),
                         F.when(F.pmod("ts", F.lit(10)) >= 8, "test").otherwise("train").alias("part"))
    ensure_checkpoint_dir(ratings.sparkSession)
    ready = indicator_vectors(ready.checkpoint(), ["user_id", "movie_id"])[0].checkpoint()
    train = ready.filter("part = 'train'")
    known = train.agg(F.avg("rating").alias("mean"), F.min("rating").alias("least"), F.max("rating").alias("most")).first()
    if known["mean"] is None:
        return ready.limit(0).select("user_id", "movie_id", "part", "rating", F.col("rating").alias("prediction"))
    model = FMRegressor(labelCol="above_mean", factorSize=factors, stepSize=0.02, maxIter=steps, seed=seed).fit(
        train.withColumn("above_mean", F.col("rating") - known["mean"]))
    score = F.col("prediction") + known["mean"]
    return model.transform(ready).select(
        "user_id", "movie_id", "part", "rating",
        F.least(F.greatest(score, F.lit(known["least"])), F.lit(known["most"])).alias("prediction"))


def fm_errors(predictions: DataFrame) -> DataFrame:
    """Root mean squared error of the predictions and of the train mean, per part."""
    mean = predictions.filter("part = 'train'").agg(F.avg("rating").alias("mean"))  # one row
    error = lambda guess: F.sqrt(F.avg((F.col("rating") - F.col(guess)) ** 2))
    return predictions.join(F.broadcast(mean)).groupBy("part").agg(
        error("prediction").alias("model_rmse"), error("mean").alias("mean_rmse"))


def rating_fm_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Movie ratings predicted by a factorisation machine from rater and movie details."""
    return fm_ratings(rating_set_load(spark, folder))
