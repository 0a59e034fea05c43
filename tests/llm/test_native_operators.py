"""Sharding, mixing and quality rules against brute-force versions on small rows."""

import collections
import math
import re

import pytest
from pyspark.sql import functions as F

from kinoflow.llm import mixing, quality, sharding

ODD_TEXTS = [None, "", " ", "\n\n", "a", "a b c a b c a b c", "x\ny\nx\n\nx\r\n", "# | <b> $5 100%", "é ü\x1cß a",
             "the same line\nthe same line\n" * 40, "w " * 20000, "\x0b\x0c a\tb"]


def rows(spark, values, schema):
    return spark.createDataFrame(values, schema)


def test_shards_move_rows_only_into_the_new_shard(spark):
    keys = spark.range(20000).withColumnRenamed("id", "doc_id")
    before = sharding.assign_shards(keys, 7)
    after = sharding.assign_shards(keys, 8).select("doc_id", F.col("shard").alias("next_shard"))
    both = before.join(after, "doc_id").collect()
    assert all(r.next_shard == r.grown_shard for r in both)
    assert all(r.shard == r.next_shard or r.next_shard == 7 for r in both)
    moved = sum(r.shard != r.next_shard for r in both)
    assert abs(moved - 20000 / 8) < 250
    sizes = collections.Counter(r.shard for r in both)
    assert set(sizes) == set(range(7)) and max(sizes.values()) < 1.1 * min(sizes.values())


def test_slots_have_no_gaps_for_null_and_repeated_keys(spark):
    df = rows(spark, [(None, "a"), (None, "b"), (1, "c"), (1, "c"), *[(i, "d") for i in range(50)]],
              "doc_id long, slot string")
    placed = sharding.number_slots(sharding.assign_shards(df, 3), parts=4).collect()
    assert len(placed) == 54
    for shard in {r.shard for r in placed}:
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_written_shards_read_back(spark, scratch):
    df = sharding.assign_shards(spark.range(100).withColumnRenamed("id", "doc_id"), 5)
    sharding.write_shards(df, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted((r.doc_id, r.shard) for r in back.collect()) == sorted((r.doc_id, r.shard) for r in df.collect())


def targets_by_resharing(sizes, weights, share, most):
    """Share out by weight, cap, and share the excess out again until nothing is above its cap."""
    left, target = share * sum(sizes), [0.0] * len(sizes)
    free = list(range(len(sizes)))
    while free:
        given = {i: left * weights[i % len(weights)] / sum(weights[j % len(weights)] for j in free) for i in free}
        over = [i for i in free if given[i] > most * sizes[i]]
        if not over:
            for i in free:
                target[i] = given[i]
            break
        for i in over:
            target[i] = most * sizes[i]
            left -= target[i]
            free.remove(i)
    return target


@pytest.mark.parametrize("sizes", [[1000, 10, 500, 30, 0], [5], [7, 7, 7, 7], [0, 0], [100, 1, 1, 1, 1, 1, 900]])
def test_source_targets_match_repeated_resharing(spark, sizes):
    df = rows(spark, [(chr(97 + i) if i < len(sizes) - 1 else None, s) for i, s in enumerate(sizes)],
              "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(df).collect()}
    expected = targets_by_resharing(sizes, mixing.WEIGHTS, mixing.SHARE, mixing.MOST)
    for i, want in enumerate(expected):
        assert math.isclose(got[chr(97 + i) if i < len(sizes) - 1 else None], want, abs_tol=1e-6)


def test_mix_takes_its_targets_and_reruns_agree(spark):
    docs = rows(spark, [(i, ["a", "b", "c", None][i % 7 % 4], 1 + i * 37 % 400, "kept") for i in range(4000)],
                "doc_id long, source string, size long, target string")
    mixed = mixing.mix(docs)
    first = {r.doc_id: r for r in mixed.collect()}
    assert {k: v.copies for k, v in first.items()} == {r.doc_id: r.copies for r in mixing.mix(docs.repartition(5)).collect()}
    taken, target = collections.Counter(), {}
    for r in first.values():
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) < 0.02 * target[s] + 400 for s in target)
    assert mixing.emit(mixed).count() == sum(r.copies for r in first.values())


def test_mix_of_nothing_is_empty(spark):
    assert mixing.mix(rows(spark, [], "doc_id long, source string, size long")).count() == 0


def statistics(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    counts = collections.Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_text_statistics_match_brute_force(spark):
    df = rows(spark, list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    for r in quality.with_statistics(df).collect():
        assert tuple(r[c] for c in quality.STATISTICS) == statistics(r.text), r.doc_id


@pytest.mark.parametrize("n,k,p", [(1000, 3, 0.01), (300, 0, 0.01), (5, 0, 0.5), (90000, 150, 0.0025), (10, 9, 0.01)])
def test_binomial_tail_is_exact(spark, n, k, p):
    exact = sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                         + i * math.log(p) + (n - i) * math.log(1 - p)) for i in range(k + 1))
    got = spark.range(1).select(quality.binomial_tail(F.lit(k), F.lit(n), F.lit(p))).head()[0]
    assert got == 1.0 if k >= n * p else math.isclose(got, exact, rel_tol=1e-6)


def test_rules_reject_bad_rows_and_few_good_ones(spark):
    # made-up statistics: bad rows carry many symbols, and one good row in 2000 does too
    values = [(i, "en", 100, 450, 60 if i % 2 or i % 4000 == 0 else i % 5, 0, 0, False, None) for i in range(20000)]
    values += [(20000 + i, "de", 100, 450, 60, 0, 0, False, "x") for i in range(10)]
    df = rows(spark, values, "doc_id long, lang string, n_words long, word_chars long, n_symbols long, "
                             "n_dup_lines long, n_repeat_words long, base_failed boolean, stratum string")
    labels = rows(spark, [(i, 0 if i % 2 else 1) for i in range(20010)] + [(5, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.judge(df, labels).collect()}
    assert len(kept) == 20010
    assert not any(kept[i] for i in range(1, 20000, 2))
    assert sum(not kept[i] for i in range(0, 20000, 2)) == 5
    # ten labels certify nothing, so the second language keeps all
    assert all(kept[20000 + i] for i in range(10))
