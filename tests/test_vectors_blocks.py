"""Blocked exact cosine search and block matrices against brute force on small
frames built here, including zero vectors, tied vectors and several blocks."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from kinoflow.operators.pairs import co_pairs
from kinoflow.operators.vectors import cosine_all_pairs, cosine_top_k, mean_vectors


def _vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(f"v{i:02d}", [float(x) for x in rng.normal(size=4)]) for i in range(23)]
    rows += [("z0", [0.0, 0.0, 0.0, 0.0]), ("z1", [0.0, 0.0, 0.0, 0.0])]  # zero vectors
    rows += [("t0", [1.0, 1.0, 0.0, 0.0]), ("t1", [2.0, 2.0, 0.0, 0.0])]  # identical directions
    return rows, spark.createDataFrame(rows, "vid string, vec array<double>")


def _brute(rows):
    ids = [r[0] for r in rows]
    m = np.array([r[1] for r in rows])
    norms = np.linalg.norm(m, axis=1)
    sims = {}
    for a in range(len(ids)):
        for b in range(len(ids)):
            if a == b:
                continue
            s = 0.0 if norms[a] == 0 or norms[b] == 0 else float(m[a] @ m[b] / (norms[a] * norms[b]))
            sims[(ids[a], ids[b])] = max(-1.0, min(1.0, s))
    return ids, sims


@pytest.mark.parametrize("block_size", [4, 100])
def test_cosine_top_k_matches_brute_force(spark, block_size):
    rows, df = _vectors(spark)
    ids, sims = _brute(rows)
    got = cosine_top_k(df, "vid", "vec", 5, block_size=block_size).collect()
    expected = []
    for a in ids:
        cand = sorted(((-sims[(a, b)], b) for b in ids if b != a))[:5]
        expected += [(a, b, -s, r + 1) for r, (s, b) in enumerate(cand)]
    got_t = sorted((r.vid, r.neighbour, round(r.sim, 9), r.rank) for r in got)
    exp_t = sorted((a, b, round(s, 9), r) for a, b, s, r in expected)
    assert got_t == exp_t


@pytest.mark.parametrize("block_size", [5, 100])
def test_cosine_all_pairs_once_each(spark, block_size):
    rows, df = _vectors(spark)
    ids, sims = _brute(rows)
    got = cosine_all_pairs(df, "vid", "vec", block_size=block_size).collect()
    pairs = {(r.vid_i, r.vid_j): r.sim for r in got}
    assert len(pairs) == len(got) == len(ids) * (len(ids) - 1) // 2
    for (a, b), s in pairs.items():
        assert a < b and math.isclose(s, sims[(a, b)], abs_tol=1e-12)


def test_mean_vectors(spark):
    df = spark.createDataFrame([("a", [1.0, 2.0]), ("a", [3.0, 6.0]), ("b", [0.5, 0.5])],
                               "k string, v array<double>")
    got = {r.k: (r.n, list(r.vector)) for r in mean_vectors(df, "k", "v").collect()}
    assert got == {"a": (2, [2.0, 4.0]), "b": (1, [0.5, 0.5])}


def test_hot_group_split_gives_the_same_pairs(spark):
    # one group holds most members, as a hot key would
    rows = [("hot", i) for i in range(40)] + [("g1", 1), ("g1", 2), ("g2", 3)]
    df = spark.createDataFrame(rows, "g string, m int")
    plain = sorted(tuple(r) for r in co_pairs(df, "g", "m", hot_threshold=0)
                   .select("_g", "a", "b").collect())
    split = sorted(tuple(r) for r in co_pairs(df, "g", "m", hot_threshold=10)
                   .select("_g", "a", "b").collect())
    assert plain == split and len(plain) == 40 * 39 // 2 + 1
