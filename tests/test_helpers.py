"""Column helpers, list operators, date features, readers and UDF helpers on
small rows made here, checked against plain Python."""

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinoflow.functions import dates as D
from kinoflow.functions.columns import geomean, java_abs_mod, java_string_hash, recode, shrink_gap, zero_pad
from kinoflow.functions.udfs import flat_map, register_aggregate, register_scalar
from kinoflow.operators import lists as L
from kinoflow.operators.topk import dedup
from kinoflow.operators.vectors import pair_metrics, to_dense, to_sparse
from kinoflow.streaming.messages import decode_values


def _java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def test_string_hash_and_bucket(spark):
    words = ["", "a", "device-0001", "汉字", "Zz9", "x" * 50]
    rows = spark.createDataFrame([(w,) for w in words], "s string").select(
        "s", java_string_hash("s").alias("h"), java_abs_mod(java_string_hash("s"), 100).alias("b")).collect()
    for r in rows:
        h = _java_hash(r.s)
        assert r.h == h and r.b == int(math.fmod(abs(h) if h != -2 ** 31 else h, 100))


def test_recode_shrink_geomean_pad(spark):
    df = spark.createDataFrame([(1, 16.0), (2, 4.0), (3, 0.0), (None, 1.0)], "c int, x double")
    got = df.select(recode("c", {1: "one", 2: "two"}, "other").alias("r"),
                    shrink_gap("x", 2).alias("s"), zero_pad("c", 3).alias("p")).collect()
    assert [r.r for r in got] == ["one", "two", "other", "other"]
    x = 16.0
    for _ in range(2):
        x = 10 * math.sqrt(x)
    assert math.isclose(got[0].s, x) and got[0].p == "001" and got[3].p is None
    g = df.filter("x > 0").agg(geomean("x")).first()[0]
    assert math.isclose(g, (16 * 4 * 1) ** (1 / 3))
    assert df.agg(geomean("x")).first()[0] == 0.0
    assert spark.createDataFrame([(-1.0,), (2.0,)], "x double").agg(geomean("x")).first()[0] is None


def test_list_operators(spark):
    a = spark.createDataFrame([(1, "m1", 0.5), (1, "m2", 9.0), (2, "m1", 1.0)], "u int, i string, s double")
    b = spark.createDataFrame([(1, "m1", 11.5), (1, "m3", 0.1)], "u int, i string, s double")
    merged = {r.u: (r.items, r.text) for r in L.merge_lists([a, b], "u", "i", "s").collect()}
    assert merged[1][0] == ["m1", "m2", "m3"]  # 11.5 ranks above 9.0 numerically
    lists = spark.createDataFrame([(1, [3, 1, 3, 2]), (2, [5])], "u int, l array<int>")
    drops = spark.createDataFrame([(1, [3, 2])], "u int, d array<int>")
    got = {r.u: r.l for r in L.subtract_lists(lists, drops, "u", "l", "d").collect()}
    assert got == {1: [1, 3], 2: [5]}
    scored = spark.createDataFrame([([3, 9, 1], [(1, 0.5), (3, 0.7), (4, 0.1)])],
                                   "ids array<int>, sc array<struct<id:int,score:double>>")
    hit = scored.select(L.intersect_lists("ids", "sc", 15).alias("x")).first().x
    assert [e.id for e in hit] == [3, 1]
    resc = scored.select(L.rescale("sc", 0.5).alias("x")).first().x
    assert [e.score for e in resc] == [0.25, 0.35, 0.05]
    ids = spark.createDataFrame([("[1,_ab_2, 3]",)], "c string")
    assert [r.id for r in L.explode_ids(ids, "c").collect()] == ["1", "2", "3"]
    toks = L.explode_tokens(spark.createDataFrame([("a|b||c",)], "c string"), "c", "|", keep=["a", "c"])
    assert [r.token for r in toks.collect()] == ["a", "c"]


def test_dedup_keeps_first_by_order(spark):
    df = spark.createDataFrame([(1, 5, "x"), (1, 7, "y"), (1, 7, "a"), (2, 1, "z")], "k int, t int, v string")
    got = sorted(tuple(r) for r in dedup(df, ["k"], [F.col("t").desc()]).collect())
    assert got == [(1, 7, "a"), (2, 1, "z")]


def test_vector_helpers(spark):
    df = spark.createDataFrame([([1.0, 0.0, 2.0], [0.0, 0.0, 4.0]), ([0.0, 0.0, 0.0], [1.0, 1.0, 1.0])],
                               "x array<double>, y array<double>")
    rows = df.select(pair_metrics("x", "y").alias("m"), to_sparse("x").alias("s")).collect()
    m = rows[0].m
    assert m.dot == 8.0 and math.isclose(m.norm_x, math.sqrt(5)) and m.sq_distance == 5.0
    assert math.isclose(m.cosine, 8 / (math.sqrt(5) * 4)) and rows[1].m.cosine == 0.0
    assert rows[0].s == {0: 1.0, 2: 2.0}
    back = df.select(to_sparse("x").alias("s")).select(to_dense("s", 3).alias("d")).collect()
    assert [r.d for r in back] == [[1.0, 0.0, 2.0], [0.0, 0.0, 0.0]]


def test_date_features(spark):
    texts = ["2024-03-05", "20240305", "202403", "2024-03-05 07:08:09", "2024-03-05T07:08:09",
             "2024年03月05日", "1709622489000", "Tue, 05 Mar 2024 07:08:09 +0000",
             "2024-02-30", "junk", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in D.normalize_dates(df, "t", "d").collect()]
    assert got[:8] == ["2024-03-05", "2024-03-05", "2024-03-01", "2024-03-05", "2024-03-05",
                       "2024-03-05", "2024-03-05", "2024-03-05"]
    assert got[8:] == [None, None, None]
    ts = spark.createDataFrame([(dt.datetime(2024, 3, 31, 0, 30),)], "ts timestamp")
    cal = D.with_calendar(D.with_offsets(ts, "ts"), "ts").first()
    assert cal.previous_hour == 23 and cal.days_in_month == 31
    assert cal.ts_minus_1m == dt.datetime(2024, 2, 29, 0, 30)
    assert cal.previous_month_last == dt.date(2024, 2, 29) and cal.next_month_first == dt.date(2024, 4, 1)
    sp = spark.createDataFrame([("2024-03-02", "2024-03-09"), ("2024-03-03", "2024-03-09")], "a string, b string")
    spans = D.with_spans(sp, "a", "b", valid_days=6).collect()
    assert [r.days for r in spans] == [7, 6] and [r.same_week for r in spans] == [False, True]
    assert [r.still_valid for r in spans] == [False, True] and spans[0].days_inclusive == 8
    back = D.lookback_days(spark.createDataFrame([("2024-03-01",)], "day string"), "day", 2).collect()
    assert [r.lookback_day for r in back] == ["2024-02-29", "2024-02-28"]


def test_udf_helpers_and_decoding(spark):
    plus = register_scalar(spark, "kf_plus_one", lambda s: s + 1, "long")
    gm = register_aggregate(spark, "kf_mean", lambda s: float(s.mean()), "double")
    df = spark.range(4)
    assert [r[0] for r in df.select(plus("id")).collect()] == [1, 2, 3, 4]
    assert spark.sql("SELECT kf_plus_one(id) FROM range(2)").collect()[1][0] == 2
    assert df.agg(gm("id")).first()[0] == 1.5

    def repeat(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.loc[pdf.index.repeat(pdf["id"])]

    assert flat_map(df, repeat, "id long").count() == 0 + 1 + 2 + 3
    msgs = spark.createDataFrame([(bytearray("héllo".encode()),)], "value binary")
    assert decode_values(msgs).first().line == "héllo"
