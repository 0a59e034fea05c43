"""Fingerprints against exact similarities, centroid search against all distances, and
repairs against a shortest-path search over all edits."""

import heapq
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinoflow.llm import centroids, turn_repair
from kinoflow.llm.fingerprints import BINS, BITS, fingerprint_texts, likeness


def runs(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_likeness_estimates_the_share_of_common_runs(spark):
    rng = random.Random(4)
    pairs = [(None, ""), (" \n", None), ("", "a"), ("one two", "one two"), ("one two", "one three"),
             ("x " * 30000, "x " * 29000), ("a b c d e f", "a b c d e f a b c d e f"), (None, None)]
    for size in (6, 40, 300, 4000):
        for share in (0.0, 0.02, 0.1, 0.5, 1.0):
            one = [f"w{rng.randrange(9000)}" for _ in range(size)]
            new = [f"n{rng.randrange(9000)}" for _ in range(int(size * share))]
            pairs += [(" ".join(one), " ".join(new + one[len(new):]))] * 2
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id int, one string, other string")
    df = fingerprint_texts(fingerprint_texts(df, "one", "first"), "other", "second")
    errors = []
    for r in df.withColumn("near", likeness("first", "second")).collect():
        one, other = runs(r.one), runs(r.other)
        exact = len(one & other) / len(one | other) if one | other else 1.0
        errors.append(abs(r.near - exact))
        assert one != other or r.first == r.second
        assert len(r.first) == (BINS * BITS // 4 if one else 0)
    assert max(errors) < 0.12 and np.mean(errors) < 0.02


@pytest.mark.parametrize("count", [1, 2, 7, 200])
def test_orchard_search_finds_the_first_nearest_centroid(count):
    rng = np.random.default_rng(count)
    points, middles = rng.integers(-6, 6, (2000, 3)), rng.integers(-6, 6, (count, 3))
    every = ((points[:, None] - middles[None]) ** 2).sum(axis=2)
    at, distance = centroids.nearest_centroids(points, middles)
    assert (at == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_clusters_equal_those_of_comparing_all_distances(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, (rng.standard_normal(64) + 3 * (i % 5)).tolist()) for i in range(300)]
    odd = [(900, None), (901, []), (902, [1.0] * 63), (903, [float("nan")] * 64), (904, [None] + [1.0] * 63),
           (905, [1e300] * 64), (None, vectors[0][1]), (5, vectors[5][1])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("clashing"))
    points = centroids.integer_vectors(df, "vec_id", "embedding")
    table = np.floor(np.array([v for _, v in vectors] + [vectors[0][1], vectors[5][1]]) * 1024).astype(np.int64)
    start = centroids.first_centroids(points)
    found, middles = centroids.cluster_vectors(points, start, rounds=4)
    expected = start.copy()
    for _ in range(4):
        at = ((table[:, None] - expected[None]) ** 2).sum(axis=2).argmin(axis=1)
        expected = np.array([table[at == c].sum(axis=0) // (at == c).sum() if (at == c).any() else expected[c]
                             for c in range(len(start))])
    assert (middles == expected).all()
    every = ((table[:, None] - expected[None]) ** 2).sum(axis=2)
    keys = [i for i, _ in vectors] + [None, 5]
    assert sorted((str(r.key), r.cluster, r.distance) for r in found.collect()) == sorted(
        (str(k), int(row.argmin()), int(row.min())) for k, row in zip(keys, every))


def test_clustering_needs_no_vectors_and_no_more_than_one(spark, tmp_path):
    for folder, rows in (("none", []), ("one", [(4, [0.5] * 64)])):
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/{folder}/embeddings.parquet")
        found = centroids.cluster_embeddings(spark, f"{tmp_path}/{folder}").collect()
        assert [(r.vec_id, r.cluster, r.distance, r.inertia) for r in found] == [(4, 0, 0, 0)] * len(rows)


def cheapest(codes):
    """The least (cost, audit) of all ways to a well-formed conversation, by shortest path."""
    steps = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, audit, place, state = heapq.heappop(heap)
        if place == len(codes) and state in (0, 3):
            return audit
        if (place, state) in done:
            continue
        done.add((place, state))
        ways = [("I", role, 5, 0) for role in "ua"]
        if place < len(codes):
            code = codes[place]
            heapq.heappush(heap, (cost + 2, audit + "D", place + 1, state))
            if code != "x":
                fault = 5 if code.isupper() else 0
                ways += [("K", code.lower(), fault, 1), *(("R", role, fault + 1, 1) for role in "ua")]
        for edit, role, more, rows in ways:
            if (state, role) in steps:
                heapq.heappush(heap, (cost + more, audit + edit, place + rows, steps[state, role]))


def test_audits_are_the_cheapest_of_all(monkeypatch):
    rng = random.Random(6)
    for span in (256, 3):  # a short span makes letters leave while others are read
        monkeypatch.setattr(turn_repair, "SPAN", span)
        for _ in range(400):
            codes = "".join(rng.choice("suauauaUAxoO") for _ in range(rng.randrange(12)))
            assert "".join(turn_repair.edits(codes)) == cheapest(codes)
    long = "ua" * 20000 + "u"
    assert "".join(turn_repair.edits(long)) == "K" * 40000 + "D"


def test_turns_are_repaired_in_order(spark):
    # conversations made up for this test
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hello."), (1, 2, "assistant", "What? "), (1, 2, "assistant", "What? "),
            (1, 5, None, None), (None, None, "system", "Be kind."), (2, None, "", "Yes!"), (2, 3, "assistant", "no end")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("fault", F.lit(1))
    repaired = turn_repair.repair_turns(df)
    lines = {}
    for r in repaired.collect():
        lines.setdefault(r.conv_id, []).append((r.edit, r.fault, r.role, r.text))
    assert lines == {
        1: [("D", None, None, None), ("K", None, "user", "Hello."), ("K", None, "assistant", "What? "),
            ("D", "duplicate", None, None), ("D", "blank", None, None)],
        None: [("D", None, None, None)],
        2: [("D", None, None, None), ("D", "truncated", None, None)]}
    summary = {r.conv_id: r for r in turn_repair.summarise_repairs(repaired).collect()}
    assert summary[1][1:8] == (2, 1, 1, 0, 3, 6, "DKKDD") and summary[2][1:8] == (0, 0, 0, 1, 1, 4, "DD")
    assert turn_repair.summarise_repairs(turn_repair.repair_turns(df.limit(0))).collect() == []
