"""Jobs over the raw play log: ingest and partition checks, samples and
calendar features, leaderboards, ratings derived from watch time, negative
samples, stable device buckets and dense device ids, and entry-screen bandits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinoflow.functions.columns import full_timestamp, java_abs_mod, java_string_hash, non_empty
from kinoflow.functions.draws import beta_draw
from kinoflow.operators.quantiles import exact_quantiles
from kinoflow.operators.topk import dense_index, rank_by_count, row_number_per_group, top_k_per_group
from kinoflow.plans.catalog import title_tags
from kinoflow.session import ensure_checkpoint_dir
from kinoflow.sources import playlog as P
from kinoflow.sources.files import overwrite_partitions
from kinoflow.sources.tables import read_table


def _plays(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "play_log")


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return P.valid_plays(_plays(spark, folder))


# ---------------------------------------------------------------- ingest and partitions


def play_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid play once, typed; invalid rows are left to the quarantine."""
    return P.typed_plays(_plays(spark, folder))


def play_log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Play-log rows that fail a validity rule, each with the first column at fault."""
    return P.quarantined_plays(_plays(spark, folder))


def ingest_play_log(spark: SparkSession, raw_path: str, output_path: str,
                    quarantine_path: str) -> None:
    """Read the raw log with its declared all-string schema, write typed plays
    partitioned by day, replacing only the days present in this input, and
    write invalid rows with their reason to the quarantine."""
    from kinoflow.sources.tables import SCHEMAS

    raw = spark.read.schema(SCHEMAS["play_log"]).parquet(raw_path)
    overwrite_partitions(P.typed_plays(raw), output_path)
    overwrite_partitions(P.quarantined_plays(raw).withColumn("day", F.col("partition_day")), quarantine_path)


def play_partition_days(spark: SparkSession, folder: str) -> DataFrame:
    """Load days with their row counts; the greatest day is marked latest."""
    days = _plays(spark, folder).groupBy(F.col("partition_day").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"))
    # one row per load day: a calendar-sized table
    latest = F.max("day").over(Window.partitionBy())
    return days.select("day", "rows", (F.col("day") == latest).alias("is_latest"))


def quality_gate(plays: DataFrame, max_drop: float = -0.6, max_bad: float = 0.3) -> DataFrame:
    """Per calendar day between the first and last load day: rows, bad rows,
    the previous day's rows, the change and the bad share, and whether the
    day passes (non-empty, change not below ``max_drop``, bad share not above
    ``max_bad``)."""
    counts = plays.groupBy(F.to_date("partition_day").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~P.play_is_valid()).alias("bad"))
    spine = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day"))
    daily = spine.join(counts, "day", "left").fillna(0, ["n", "bad"])
    prev = daily.select(F.date_add("day", 1).alias("day"), F.col("n").alias("n_prev"))
    g = daily.join(prev, "day", "left").fillna(0, ["n_prev"])
    change = F.when(F.col("n_prev") != 0, (F.col("n") - F.col("n_prev")) / F.col("n_prev"))
    ratio = F.when(F.col("n") != 0, F.col("bad") / F.col("n"))
    passed = ~((F.col("n") == 0) | F.coalesce(change < max_drop, F.lit(False))
               | F.coalesce(ratio > max_bad, F.lit(False)))
    return g.select("day", "n", "bad", "n_prev", change.alias("change"),
                    ratio.alias("bad_ratio"), passed.alias("passed"))


def play_day_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per load day: rows, bad rows, change on the previous day and whether the day passes."""
    return quality_gate(_plays(spark, folder))


def play_day_lookback(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """For each load day, the ``days`` calendar days before it."""
    d = _plays(spark, folder).select(F.col("partition_day").alias("day")).distinct()
    back = d.select("day", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("days_back"))
    return back.select("day", F.col("days_back").cast("int"),
                       F.date_format(F.date_sub(F.to_date("day"), F.col("days_back")),
                                     "yyyy-MM-dd").alias("lookback_day"))


def content_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample decided by a hash of (seed, row content): identical rows
    share the decision, and runs and partitionings agree."""
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]),
               F.lit(1 << 53)) / float(1 << 53)
    return df.filter(u < fraction)


def play_log_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible Bernoulli sample of a tenth of the play-log rows."""
    return content_sample(_plays(spark, folder), 0.1, 7)


def _week_start(d: Column) -> Column:
    return F.date_sub(d, F.dayofweek(d) - 1)


def play_span_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar and span features of each valid play."""
    v = _valid(spark, folder).withColumn("_start", full_timestamp("start_time")).filter(
        F.col("_start").isNotNull())
    sd, pd = F.to_date("_start"), F.to_date("partition_day")
    first = F.trunc(sd, "month")
    return v.select("did", "video_id", "start_time", "partition_day",
                    F.hour("_start").alias("hour"), F.dayofweek("_start").alias("weekday"),
                    F.datediff(pd, sd).alias("days_late"),
                    (_week_start(sd) == _week_start(pd)).alias("same_week"),
                    first.alias("month_first"), F.last_day(sd).alias("month_last"),
                    F.add_months(first, 1).alias("next_month_first"))


# ---------------------------------------------------------------- leaderboards


def play_top_global_rank(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Top titles per category by plays, each with its rank among all titles."""
    counts = _valid(spark, folder).groupBy("category", "video_id").agg(
        F.count(F.lit(1)).alias("plays"))
    ranked = rank_by_count(counts, "plays", "global_rank")
    top = top_k_per_group(ranked, ["category"], [F.col("plays").desc(), "video_id"], k,
                          rank_col="group_rank")
    return top.select("category", "video_id", "plays", "group_rank", "global_rank")


def _hours(c: str) -> Column:
    return F.ceil(F.sum(c) / 3600).cast("long")


def content_leaderboard(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Per load day and category, titles by hours watched then plays; top ``k``."""
    plays = P.engaged_plays(_plays(spark, folder))
    g = plays.groupBy(F.col("partition_day").alias("day"), "category", "video_id", "name").agg(
        _hours("dur_sec").alias("sum_dur_hours"), F.count(F.lit(1)).alias("count_numbers"))
    top = top_k_per_group(g, ["day", "category"],
                          [F.col("sum_dur_hours").desc(), F.col("count_numbers").desc(),
                           "video_id", "name"], k)
    return top.select("day", "category", "video_id", "name", "sum_dur_hours", "count_numbers",
                      "rank")


def tag_leaderboard_of(plays: DataFrame, catalog: DataFrame,
                       allowed: dict[str, list[str]] | None = None) -> DataFrame:
    """Hours and plays per load day, play category and catalog tag; ``allowed``
    optionally limits the tags per category."""
    tags = title_tags(catalog).withColumnRenamed("tag", "single_tag")
    joined = plays.join(tags, plays.video_id == tags.media_id)
    if allowed:
        pairs = [F.struct(F.lit(c).alias("c"), F.lit(t).alias("t"))
                 for c, ts in allowed.items() for t in ts]
        joined = joined.filter(F.array_contains(
            F.array(*pairs), F.struct(F.col("category").alias("c"), F.col("single_tag").alias("t"))))
    return joined.groupBy(F.col("partition_day").alias("day"), "category", "single_tag").agg(
        _hours("dur_sec").alias("sum_dur_hours"), F.count(F.lit(1)).alias("count_numbers"))


def tag_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Hours watched and play counts per load day, category and catalog tag."""
    return tag_leaderboard_of(P.engaged_plays(_plays(spark, folder)),
                              read_table(spark, folder, "media_catalog"))


# ---------------------------------------------------------------- ratings from watch time


def minmax_ratings(valid: DataFrame, min_items: int = 20) -> DataFrame:
    """Per device, total watch time per title scaled to 1..5 between the
    device's own least and greatest total; devices with fewer than
    ``min_items`` titles are left out."""
    totals = valid.groupBy("did", "video_id").agg(F.sum("dur_sec").alias("total"))
    per_device = totals.groupBy("did").agg(F.count(F.lit(1)).alias("_titles"),
                                           F.min("total").alias("_lo"), F.max("total").alias("_hi"))
    kept = totals.join(per_device.filter(F.col("_titles") >= min_items), "did")
    rating = F.when(F.col("_hi") == F.col("_lo"), F.lit(1.0)).otherwise(
        1 + 4 * (F.col("total") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    return kept.select("did", "video_id", F.col("total").cast("long"), rating.alias("rating"))


def rating_minmax(spark: SparkSession, folder: str) -> DataFrame:
    """Each active device's total watch time per title scaled to a 1-5 rating between its own extremes."""
    return minmax_ratings(_valid(spark, folder))


def watch_scores(plays: DataFrame) -> DataFrame:
    """Per (did, video_id): x = round(total seconds / 5600, 10) over plays
    longer than 300 s (each play once), and the latest load day."""
    once = (plays.filter(non_empty("video_id"))
            .groupBy("did", "video_id", "start_time", "stop_time")
            .agg(F.max("partition_day").alias("partition_day")))
    d = (F.unix_timestamp(full_timestamp("stop_time")) - F.unix_timestamp(full_timestamp("start_time")))
    timed = once.withColumn("_d", d).filter(F.col("_d").isNotNull() & (F.col("_d") > 300))
    return timed.groupBy("did", "video_id").agg(
        F.round(F.sum("_d") / 5600, 10).alias("x"), F.max("partition_day").alias("day"))


def quartile_ratings(scores: DataFrame) -> DataFrame:
    """1..5 ratings linear inside the global quartile bands of ``x``.

    The scores are read by several passes (count, range histogram, exact
    ranks, the rating itself), so they are materialised once in the
    session's checkpoint folder first."""
    ensure_checkpoint_dir(scores.sparkSession)
    scores = scores.checkpoint(eager=True)
    q = exact_quantiles(scores, "x", [0.25, 0.5, 0.75, 1.0])
    bounds = [0.0, q[0.25], q[0.5], q[0.75], q[1.0]]
    if any(b is None for b in bounds):
        return scores.select("did", "video_id", "x", "day", F.lit(None).cast("double").alias("rating"))
    x = F.col("x")
    expr = None
    for band in range(1, 5):
        lo, hi = bounds[band - 1], bounds[band]
        inside = (x <= F.lit(hi)) & ((x > F.lit(lo)) | F.lit(band == 1))
        value = F.lit(float(band)) if hi == lo else band + (x - F.lit(lo)) / F.lit(hi - lo)
        expr = F.when(inside, value) if expr is None else expr.when(inside, value)
    return scores.select("did", "video_id", "x", "day", expr.alias("rating"))


def rating_quartile(spark: SparkSession, folder: str) -> DataFrame:
    """Watch time turned into a 1-5 rating, linear inside the global quartile bands."""
    return quartile_ratings(watch_scores(_plays(spark, folder)))


def time_decay(ratings: DataFrame, base: float = 0.98) -> DataFrame:
    """max(1, rating * base ^ age in days from the latest day), ranked per device."""
    latest = ratings.agg(F.max("day")).collect()[0][0]
    age = F.datediff(F.to_date(F.lit(latest)), F.to_date("day"))
    decayed = ratings.withColumn("decayed", F.greatest(F.lit(1.0), F.col("rating") * F.pow(F.lit(base), age)))
    ranked = row_number_per_group(decayed, ["did"], [F.col("decayed").desc(), "video_id"])
    return ranked.select("did", "video_id", "rating", "decayed", "rank")


def rating_time_decay(spark: SparkSession, folder: str) -> DataFrame:
    """Quartile ratings decayed by age in days, ranked per device."""
    return time_decay(rating_quartile(spark, folder))


def watch_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles and maximum of the duration of valid plays."""
    probs = [0.25, 0.5, 0.75, 1.0]
    q = exact_quantiles(_valid(spark, folder), "dur_sec", probs)
    rows = [(p, None if q[p] is None else int(q[p])) for p in probs]
    return spark.createDataFrame(rows, "p double, value bigint")


def watch_time_quantiles_approx(spark: SparkSession, folder: str,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (relative rank error 1/accuracy) and the exact
    maximum of play duration, in one aggregation pass."""
    probs = [0.25, 0.5, 0.75]
    v = _valid(spark, folder)
    agg = v.agg(F.percentile_approx("dur_sec", probs, accuracy).alias("_q"),
                F.max("dur_sec").alias("_max"))
    values = F.array(*[F.struct(F.lit(p).alias("p"), F.col("_q")[i].alias("value"))
                       for i, p in enumerate(probs)],
                     F.struct(F.lit(1.0).alias("p"), F.col("_max").alias("value")))
    return agg.select(F.inline(values)).select(F.col("p").cast("double"),
                                               F.col("value").cast("long"))


def taste_profile(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Decayed ratings summed over the tags of the rated titles, with each tag's
    share of the device's total and its rank."""
    scored = (ratings.join(tags, ratings.video_id == tags.media_id).groupBy("did", "tag")
              .agg(F.count(F.lit(1)).alias("titles"), F.round(F.sum("decayed"), 6).alias("score")))
    total = F.sum("score").over(Window.partitionBy("did"))
    ranked = row_number_per_group(scored.withColumn("share", F.col("score") / total), ["did"],
                                  [F.col("score").desc(), "tag"])
    return ranked.select("did", "tag", "titles", "score", "share", "rank")


def rating_time_decay_users(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's taste for catalog tags, favouring recent viewing."""
    return taste_profile(rating_time_decay(spark, folder), title_tags(read_table(spark, folder, "media_catalog")))


# ---------------------------------------------------------------- training examples


def negative_samples(valid: DataFrame, ratio: int = 2, seed: int = 2019,
                     min_dur: int = 60) -> DataFrame:
    """Positives (label 1): distinct (did, video_id) with dur > ``min_dur``.
    Negatives (label 0): per device ``ratio`` x positives uniform draws with
    replacement from all titles, keyed by (seed, did, draw number), minus
    positives and repeats."""
    positives = valid.filter(F.col("dur_sec") > min_dur).select("did", "video_id").distinct()
    items = dense_index(valid, "video_id", "idx")
    n_items = items.count()
    per_device = positives.groupBy("did").agg(F.count(F.lit(1)).alias("_p"))
    draws = per_device.select("did", F.explode(F.sequence(F.lit(0), F.col("_p") * ratio - 1)).alias("_k"))
    drawn = draws.select("did", F.pmod(F.xxhash64(F.lit(seed), "did", "_k"), F.lit(n_items)).alias("idx"))
    negatives = (drawn.join(items, "idx").select("did", "video_id").distinct()
                 .join(positives, ["did", "video_id"], "left_anti"))
    return (positives.withColumn("label", F.lit(1))
            .unionByName(negatives.withColumn("label", F.lit(0))))


def negative_sampling(spark: SparkSession, folder: str) -> DataFrame:
    """Watched titles (label 1) paired with randomly drawn unwatched titles (label 0) per device."""
    return negative_samples(_valid(spark, folder))


# ---------------------------------------------------------------- device keys


def device_hash_bucket(spark: SparkSession, folder: str, buckets: int = 100) -> DataFrame:
    """Stable device buckets: abs(32-bit string hash of did) % buckets."""
    dids = _plays(spark, folder).select("did").filter(F.col("did").isNotNull()).distinct()
    return dids.select("did", java_abs_mod(java_string_hash("did"), buckets).alias("bucket"))


def index_device_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense ids 0..n-1 for the distinct devices."""
    return dense_index(_plays(spark, folder), "did", "idx")


# ---------------------------------------------------------------- entry-screen bandits


def arm_counts(valid: DataFrame, min_dur: int = 300) -> DataFrame:
    """Per (category, video_source): engaged plays (dur > ``min_dur``) and the rest."""
    return valid.groupBy("category", "video_source").agg(
        F.count_if(F.col("dur_sec") > min_dur).alias("clicks"),
        F.count_if(~(F.col("dur_sec") > min_dur)).alias("non_clicks"))


def ucb_rank(counts: DataFrame) -> DataFrame:
    s, f = F.col("clicks") + 1, F.col("non_clicks") + 1
    n = F.col("clicks") + F.col("non_clicks")
    group_n = F.sum(n).over(Window.partitionBy("category"))
    ucb = s / (s + f) + F.sqrt(2 * F.log(group_n) / n)
    scored = counts.withColumn("ucb", ucb)
    ranked = row_number_per_group(scored, ["category"], [F.col("ucb").desc(), "video_source"])
    return ranked.select("category", "video_source", "clicks", "non_clicks", "ucb", "rank")


def bandit_ucb(spark: SparkSession, folder: str) -> DataFrame:
    """Entry screens ranked per category by an upper confidence bound on the engaged-play rate."""
    return ucb_rank(arm_counts(_valid(spark, folder)))


def arm_draw(seed, prior=(1.0, 1.0)) -> Column:
    """Beta(clicks + a, non_clicks + b) draw of an arm from a generator seeded
    by (seed, category, arm); ``seed`` is a number or a column."""
    a0, b0 = prior
    seed_col = seed if isinstance(seed, Column) else F.lit(seed)
    key = F.xxhash64(seed_col, F.coalesce(F.col("category"), F.lit("\u0000null")),
                     F.coalesce(F.col("video_source"), F.lit("\u0000null")))
    return beta_draw(key, F.col("clicks") + a0, F.col("non_clicks") + b0)


def thompson_rank(counts: DataFrame, seed: int = 0, prior=(1.0, 1.0)) -> DataFrame:
    """One Beta draw per arm (see ``arm_draw``), then arms ranked per group by
    draw, ties to the smaller arm.

    The draw runs in an Arrow-batched pandas UDF (NumPy has the Beta sampler);
    the counting and ranking stay native.
    """
    drawn = counts.withColumn("draw", arm_draw(seed, prior))
    ranked = row_number_per_group(drawn, ["category"], [F.col("draw").desc(), "video_source"])
    return ranked.select("category", "video_source", "clicks", "non_clicks", "draw", "rank")


def bandit_thompson(spark: SparkSession, folder: str) -> DataFrame:
    """Entry screens ranked per category by a Thompson draw on engaged versus short plays."""
    return thompson_rank(arm_counts(_valid(spark, folder)), seed=0)

