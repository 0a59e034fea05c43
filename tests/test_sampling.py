"""Laws of the randomised and open-ended jobs: samples, splits, negative
draws, Thompson draws, dense ids, approximate quantiles and JSON export."""

import json
import math
import os

from pyspark.sql import functions as F

from kinoflow.plans import movies as MV
from kinoflow.plans import plays as PL
from kinoflow.sources import playlog as P
from kinoflow.sources.tables import read_table


def test_play_log_sample_share_and_repeatability(spark):
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    total = read_table(spark, sf01, "play_log").count()
    a = PL.play_log_sample(spark, sf01)
    kept = a.count()
    assert total >= 100_000 and abs(kept / total - 0.1) <= 0.005
    b = PL.content_sample(read_table(spark, sf01, "play_log").repartition(7), 0.1, 7)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_random_split_share_and_repeatability(spark):
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    split = MV.ratings_random_split(spark, sf01).cache()
    n = split.count()
    train = split.filter(F.col("part") == "train").count()
    assert n >= 10_000 and abs(train / n - 0.8) <= 0.01
    again = {(r.user_id, r.movie_id): r.part for r in MV.ratings_random_split(spark, sf01).collect()}
    assert again == {(r.user_id, r.movie_id): r.part for r in split.collect()}
    other = MV.random_split(split.drop("part"), ["user_id", "movie_id"], seed=43)
    assert other.join(split.select("user_id", "movie_id", F.col("part").alias("p0")),
                      ["user_id", "movie_id"]).filter(F.col("part") != F.col("p0")).count() > 0


def test_negative_sampling_laws(spark, sf001):
    valid = P.valid_plays(read_table(spark, sf001, "play_log"))
    out = PL.negative_sampling(spark, sf001).toPandas()
    pos = valid.filter(F.col("dur_sec") > 60).select("did", "video_id").distinct().toPandas()
    items = {r[0] for r in valid.select("video_id").distinct().collect()}
    got_pos = out[out.label == 1][["did", "video_id"]]
    assert set(map(tuple, got_pos.values)) == set(map(tuple, pos.values))
    neg = out[out.label == 0]
    assert not neg.duplicated(["did", "video_id"]).any()
    assert set(neg.video_id) <= items
    assert not (set(map(tuple, neg[["did", "video_id"]].values)) & set(map(tuple, pos.values)))
    n_items = len(items)
    expected = 0.0
    for _, p in pos.groupby("did").size().items():
        expected += (n_items - p) * (1 - (1 - 1 / n_items) ** (2 * p))
        assert (neg.did == _).sum() <= 2 * p
    assert abs(len(neg) - expected) <= 0.05 * expected


def test_thompson_draws_follow_beta_means(spark, sf001):
    counts = PL.arm_counts(P.valid_plays(read_table(spark, sf001, "play_log"))).cache()
    seeds = spark.range(200).select(F.col("id").alias("seed"))
    draws = counts.join(seeds.hint("broadcast"), how="inner").withColumn("draw", PL.arm_draw(F.col("seed")))
    means = draws.groupBy("category", "video_source", "clicks", "non_clicks").agg(
        F.avg("draw").alias("m"), F.min("draw").alias("lo"), F.max("draw").alias("hi")).collect()
    for r in means:
        assert 0 < r.lo and r.hi < 1
        assert abs(r.m - (r.clicks + 1) / (r.clicks + r.non_clicks + 2)) <= 0.05
    first = sorted(map(repr, PL.bandit_thompson(spark, sf001).collect()))
    assert first == sorted(map(repr, PL.bandit_thompson(spark, sf001).collect()))


def test_dense_device_ids(spark, sf001):
    rows = PL.index_device_ids(spark, sf001).collect()
    dids = {r[0] for r in read_table(spark, sf001, "play_log").select("did").distinct().collect() if r[0]}
    assert sorted(r.idx for r in rows) == list(range(len(dids)))
    assert {r.did for r in rows} == dids


def test_approximate_quantiles_within_rank_error(spark, sf001):
    valid = P.valid_plays(read_table(spark, sf001, "play_log"))
    durs = sorted(r[0] for r in valid.select("dur_sec").collect())
    n = len(durs)
    for r in PL.watch_time_quantiles_approx(spark, sf001).collect():
        target = max(1, math.ceil(n * r.p))
        positions = [i + 1 for i, d in enumerate(durs) if d == r.value]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
        if r.p == 1.0:
            assert r.value == durs[-1]


def test_recs_json_lines_parse(spark, sf001):
    recs = MV.item_cf_recommend(spark, sf001).toPandas()
    lines = MV.recs_json_export(spark, sf001).collect()
    assert len(lines) == recs.user_id.nunique()
    for row in lines:
        obj = json.loads(row.line)
        assert obj["mytype"] == "u2a" and obj["uid"] == str(row.user_id)
        mine = recs[recs.user_id == row.user_id].sort_values("rank")
        assert [a[0] for a in obj["aids"]] == [str(m) for m in mine.movie_id]
        assert all(abs(a[1] - round(s, 4)) < 1e-9 for a, s in zip(obj["aids"], mine.score))
