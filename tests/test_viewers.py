"""Visitor sketches against exact counts, managed daily tables, versions of tables, and
searches and ranks over several blocks."""

import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinoflow.functions.columns import is_whole_number
from kinoflow.operators.changes import changed_ranges, changes, save_version
from kinoflow.operators.topk import global_positions
from kinoflow.operators.vectors import nearest_unseen
from kinoflow.plans import viewers
from kinoflow.sources.playlog import valid_plays
from kinoflow.sources.tables import read_table


def rows(df):
    return sorted(map(str, df.collect()))


def files_read(df):
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head().inputRDD()
    return len({f.filePath().toString() for part in scan.getPartitions() for f in part.files()})


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_visitors_of_every_range_are_close_to_exact(spark, tables, request):
    folder = request.getfixturevalue(tables)
    log = [(r.video_source, r.day, r.mac) for r in read_table(spark, folder, "play_log").select(
        "video_source", F.expr("try_cast(partition_day as date)").alias("day"), "mac").collect() if r.mac and r.day]
    days = {d for _, d, _ in log}
    found = {(r.video_source, r.day, r.days): (r.views, r.visitors) for r in viewers.unique_visitors(spark, folder).collect()}
    expected = {}
    for end in days:
        for length in (1, 7, 30):
            for screen, day, mac in log:
                if 0 <= (end - day).days < length:
                    expected.setdefault((screen, end, length), []).append(mac)
    assert found.keys() == expected.keys()
    for key, macs in expected.items():
        views, visitors = found[key]
        assert views == len(macs) and abs(visitors - len(set(macs))) <= max(1, 0.05 * len(set(macs)))


def test_a_reloaded_day_replaces_only_its_own_summaries(spark, sf0001, scratch):
    log = read_table(spark, sf0001, "play_log")
    viewers.write_visitor_summaries(log, f"{scratch}/visitors")
    views = lambda: {(str(r.day), r.video_source): r.views for r in spark.read.parquet(f"{scratch}/visitors").collect()}
    before, day = views(), "2024-03-05"
    viewers.write_visitor_summaries(log.filter(F.col("partition_day") == day).limit(1), f"{scratch}/visitors")
    after = views()
    assert {k: v for k, v in after.items() if k[0] != day} == {k: v for k, v in before.items() if k[0] != day}
    assert [v for k, v in after.items() if k[0] == day] == [1]


def test_managed_table_is_loaded_by_day_and_read_in_part(spark, sf0001):
    plays = valid_plays(read_table(spark, sf0001, "play_log"))
    name, other = (f"device_days_{uuid.uuid4().hex}" for _ in range(2))
    viewers.load_device_days(plays, name)
    days = sorted(r[0] for r in plays.select("partition_day").distinct().collect())
    for day in reversed([*days, days[0]]):
        viewers.load_device_days(plays.filter(F.col("partition_day") == day), other)
    assert rows(spark.table(name)) == rows(spark.table(other))
    viewers.load_device_days(plays.filter(F.col("partition_day") == days[0]).limit(1), other)
    changed = spark.table(name).exceptAll(spark.table(other)).select("day").distinct().collect()
    assert [r.day for r in changed] == [days[0]]

    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    device = spark.table(name).first().did
    assert files_read(spark.table(name).filter(F.col("did") == device)) <= len(days)
    assert files_read(spark.table(name).filter(F.col("day") == days[0])) <= 16
    assert files_read(spark.table(name)) > 8 * len(days)
    # a join on the device leaves both tables where they are
    joined = spark.table(name).hint("merge").join(spark.table(other).withColumnRenamed("day", "other_day"), "did")
    assert "Exchange" not in plan(joined) and joined.count() > 0


def test_changes_rebuild_the_new_version_and_skip_equal_ranges(spark, scratch):
    old = [(i, i % 7, None if i % 5 else "x") for i in range(3000)]
    new = [r for r in old if r[0] != 17] + [(5000, 1, None)]
    new[39] = (40, 99, None)
    frames = {n: spark.createDataFrame(v, "id int, value int, note string") for n, v in (("old", old), ("new", new), ("none", []))}
    for name, df in frames.items():
        save_version(df, ["id"], f"{scratch}/{name}")
    assert len(changed_ranges(spark, f"{scratch}/old", f"{scratch}/new")) <= 3
    found = {r.id: r for r in changes(spark, f"{scratch}/old", f"{scratch}/new", ["id"]).collect()}
    assert {i: r.change for i, r in found.items()} == {17: "removed", 5000: "added", 40: "changed"}
    assert (found[40].value, found[40].old_value, found[17].value, found[17].old_value) == (99, 5, None, 3)
    assert changes(spark, f"{scratch}/old", f"{scratch}/old", ["id"]).count() == 0
    assert {r.change for r in changes(spark, f"{scratch}/none", f"{scratch}/old", ["id"]).collect()} == {"added"}
    assert changes(spark, f"{scratch}/old", f"{scratch}/none", ["id"]).filter("change = 'removed'").count() == 3000


def test_search_in_blocks_equals_all_pairs(spark):
    rng = np.random.default_rng(2)
    items = {f"t{i}": rng.integers(-2, 3, 4).astype(float) for i in range(90)} | {"zero": np.zeros(4)}
    queries = {f"q{i}": (rng.integers(-2, 3, 4).astype(float), [f"t{j}" for j in range(i % 90)] + ["gone"]) for i in range(120)}
    queries["q-all"] = (np.ones(4), list(items)[:-3])
    found = nearest_unseen(
        spark.createDataFrame([(q, v.tolist(), seen) for q, (v, seen) in queries.items()], "id string, vector array<double>, seen array<string>"),
        spark.createDataFrame([(t, v.tolist()) for t, v in items.items()], "item string, vector array<double>"),
        5, query_block=50, item_block=20).collect()
    expected = []
    for q, (v, seen) in queries.items():
        sims = []
        for t, w in items.items():
            size = np.linalg.norm(v) * np.linalg.norm(w)
            sims.append((-round(float(v @ w / size), 6) if size else 0.0, t))
        best = sorted(s for s in sims if s[1] not in seen)[:5]
        expected += [(q, t, -s + 0.0, rank + 1) for rank, (s, t) in enumerate(best)]
    assert sorted(tuple(r) for r in found) == sorted(expected)


@pytest.mark.parametrize("values", [[], [5], [3] * 400, [*range(50), *[7] * 300, *[8] * 200, *range(20)]])
def test_positions_over_many_ranges(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, value long")
    placed, total = global_positions(df, "value", "id")
    assert total == len(values)
    order = sorted(enumerate(values), key=lambda p: (-p[1], p[0]))
    assert sorted(tuple(r) for r in placed.collect()) == sorted(
        (i, v, at, sum(w > v for w in values)) for at, (i, v) in enumerate(order))


def test_white_space_makes_a_duration_unreadable(spark):
    texts = ["61", "-5", "61\n", " 61", "61 ", "", None, "6.1"]
    df = spark.createDataFrame([(t,) for t in texts], "dur string").select(is_whole_number("dur"))
    assert [r[0] for r in df.collect()] == [True, True] + [False] * 6


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_play_archive_holds_all_valid_plays(spark, tables, request):
    folder = request.getfixturevalue(tables)
    archive = viewers.play_archive(spark, folder)
    assert rows(archive) == rows(valid_plays(read_table(spark, folder, "play_log")).select(archive.columns))


def test_play_archive_serves_filters_on_day_and_on_device(spark, scratch):
    # made-up plays: every device watches every day, and one device has a third of all rows
    plays = spark.range(60000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.md5((F.col("id") % 997).cast("string"))).alias("did"),
        F.date_add(F.lit("2024-03-01").cast("date"), (F.xxhash64("id") % 15 + 15).cast("int")).cast("string").alias("partition_day"),
        F.col("id").cast("string").alias("start_time"), F.lit("v").alias("video_id"))
    viewers.write_play_archive(plays, f"{scratch}/archive", fewest_files=64)
    files = spark.read.parquet(f"{scratch}/archive").groupBy(F.input_file_name()).agg(
        F.count(F.lit(1)).alias("n"), *(f(c).alias(f"{f.__name__}_{c}") for c in ("did", "partition_day") for f in (F.min, F.max))).collect()
    assert sum(r.n for r in files) == 60000 and len(files) >= 50 and max(r.n for r in files) < 4 * 60000 / len(files)
    device = plays.filter("did > '8' and did < 'a'").first().did
    day = plays.first().partition_day
    on_device = [r for r in files if r.min_did <= device <= r.max_did]
    on_day = [r for r in files if r.min_partition_day <= day <= r.max_partition_day]
    assert len(on_device) <= len(files) / 3 and len(on_day) <= len(files) / 3
    assert sum(r in on_day for r in on_device) <= len(files) / 10


def test_curve_takes_nulls_and_empty_tables(spark, scratch):
    plays = spark.createDataFrame([(None, "d", "s", "v"), ("a", None, "s", "v"), (None, None, None, None)],
                                  "did string, partition_day string, start_time string, video_id string")
    for name, df in (("few", plays), ("none", plays.limit(0))):
        viewers.write_play_archive(df, f"{scratch}/{name}")
        assert rows(spark.read.schema(df.schema).parquet(f"{scratch}/{name}")) == rows(df)
