"""Near-duplicate joins against comparing all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from kinoflow.llm import embedding_dedup, links, ngram_join


def reachable(ids, linked):
    groups = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(groups[a], groups[b])
            changed |= groups[a] != low or groups[b] != low
            groups[a] = groups[b] = low
    return groups


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in links.components(chain).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_ngram_join_matches_all_pairs(spark):
    rng = random.Random(1)
    docs = {0: None, 1: "", 2: "one two", 3: "one two", 4: " \n"}
    for base in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(120)]
        for copy in range(5):
            edited = list(words)
            for _ in range(copy):
                edited[rng.randrange(120)] = "new"
            docs[10 + 5 * base + copy] = " ".join(edited)
    split = {i: (t or "").split() for i, t in docs.items()}
    sets = {i: {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} for i, w in split.items() if w}
    linked = [(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    groups = reachable(docs, linked)
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = ngram_join.join_near_duplicates(df).collect()
    assert len(found) == len(docs)
    for r in found:
        assert r.n_links == sum(r.doc_id in pair for pair in linked)
        assert (r.group_id, r.kept) == (groups[r.doc_id], groups[r.doc_id] == r.doc_id)


def test_rounds_go_on_while_groups_merge_and_use_all_links(spark, monkeypatch):
    large = [(0, i) for i in range(1, 1000)]
    rounds = [large, [*large, (2000, 2001)], [*large, (3000, 3001)], large]
    monkeypatch.setattr(ngram_join, "sampled_links", lambda sketches, contents, groups, first_run: spark.createDataFrame(
        rounds[first_run // ngram_join.RUNS], "a long, b long"))
    found = {r.id: r.component for r in ngram_join.similar_groups(None, None).collect()}
    assert found == {**dict.fromkeys(range(1000), 0), 2000: 2000, 2001: 2000, 3000: 3000, 3001: 3000}


def test_links_that_no_sampled_run_finds_are_not_missed(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "sampled_links", lambda sketches, contents, groups, first_run: spark.createDataFrame(
        [], "a long, b long"))
    rng = random.Random(3)
    docs = []
    for _ in range(150):  # the ends differ: two of 12 words leave a similarity of just 0.8, one of 13 words less
        common = [f"w{rng.randrange(3000)}" for _ in range(100)]
        docs += [" ".join([*common, *(f"n{rng.random()}" for _ in range(more))]) for more in (4, 12, 12, 13)]
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in docs]
    linked = [(a, b) for a in range(600) for b in range(a - a % 4, a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    found = ngram_join.join_near_duplicates(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()
    assert 300 < len(linked) < 900
    assert {r.doc_id: r.n_links for r in found} == {i: sum(i in pair for pair in linked) for i in range(600)}


def test_parity_maps_rule_out_no_similar_set():
    rng = np.random.default_rng(4)
    for size in (1, 7, 60, 64, 66, 500):
        whole = rng.integers(0, 2 ** 63, size, dtype=np.uint64)
        sets = [np.unique(s) for s in (whole, whole[:int(np.ceil(0.8 * size))], rng.integers(0, 2 ** 63, size, dtype=np.uint64))]
        possible = ngram_join.possible_links([ngram_join.parity_map(s).tobytes() for s in sets], np.array([len(s) for s in sets]))
        assert possible[0, 1] and possible[1, 0] and (size < 60 or not possible[0, 2])


def test_texts_of_one_template_form_no_group(spark):
    rng = random.Random(5)
    template = [f"t{i}" for i in range(160)]
    pages = [" ".join([*template, *(f"w{rng.randrange(10 ** 9)}" for _ in range(45))]) for _ in range(3000)]
    pages += [f"{pages[7]} more", f"{pages[8]} more"]
    docs = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")
    texts = ngram_join.sketch_texts(docs).select(F.col("doc_id").alias("id"), "sketch", "content").checkpoint()
    found = ngram_join.similar_groups(texts.select("id", "sketch"), texts.select("id", "content")).collect()
    assert {(r.id, r.component) for r in found} == {(7, 7), (3000, 7), (8, 8), (3001, 8)}


def test_one_row_of_each_group_stays_when_ids_are_repeated_or_null(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(30)) for c in "abc")
    rows = [(1, one), (1, one), (1, two), (2, two), (3, three), (None, three), (None, three), (None, None), (None, None), (2, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = ngram_join.join_near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert sorted((r.doc_id or 0, r.group_id or 0, r.n_links) for r in found if r.kept) == [
        (0, 0, 0), (0, 0, 0), (1, 1, 1), (1, 1, 2), (3, 3, 2)]
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == [(0, ""), (0, ""), (1, one), (1, two), (3, three)]


def test_sketches_of_short_texts_estimate_as_well_as_those_of_long_ones():
    rng = np.random.default_rng(3)
    for common in (8, 16, 80):  # Jaccard similarity 0.8
        missed = 0
        for _ in range(2000):
            codes = rng.integers(0, 2 ** 63, common * 5 // 4, dtype=np.uint64)
            one, other = (np.sort(np.delete(codes, i)) for i in (slice(0, common // 8), slice(common // 8, common // 4)))
            missed += (ngram_join.sketch(one) == ngram_join.sketch(other)).mean() < ngram_join.CANDIDATE
        assert missed <= 4


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 16))
    vectors = {i: (centres[i % 60] + 0.12 * rng.standard_normal(16)).tolist() for i in range(600)}
    vectors |= {600: None, 601: [0.0] * 16, 602: [float("nan")] * 16, 603: [None] * 16, 604: vectors[5], 605: [1.0]}
    good = [i for i, v in vectors.items() if i < 600 or i == 604]
    table = np.array([vectors[i] for i in good])
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    linked = [(good[a], good[b]) for a, b in zip(*np.nonzero(np.triu(table @ table.T >= 0.95, 1)))]
    groups = reachable(vectors, linked)
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = embedding_dedup.link_embeddings(df, target_recall=1.0).collect()
    assert len(found) == len(vectors)
    right = sum(r.n_links == sum(r.vec_id in p for p in linked) and r.component_id == groups[r.vec_id] for r in found)
    assert right >= 0.99 * len(vectors)


def test_isolated_pairs_among_many_vectors_are_linked(spark):
    rng = np.random.default_rng(7)
    table = rng.standard_normal((30000, 32))
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    other = rng.standard_normal((300, 32))
    other -= (other * table[:300]).sum(axis=1, keepdims=True) * table[:300]
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    table = np.vstack([table, 0.952 * table[:300] + (1 - 0.952 ** 2) ** 0.5 * other])
    df = spark.createDataFrame(list(enumerate(table.tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id: r.component_id for r in embedding_dedup.link_embeddings(df).filter("n_links > 0").collect()}
    assert len(found) >= 0.99 * 600 and all(found[i] == i % 30000 for i in found)


def test_vectors_of_null_and_repeated_keys_have_their_own_links(spark):
    one, two, three = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]
    rows = [(None, one), (5, one), (5, two), (None, None), (7, [0.01, 1.0, 0.0]), (None, three), (None, three), (8, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(map(str, (tuple(r) for r in embedding_dedup.link_embeddings(df).collect())))
    assert found == sorted(map(str, [
        (None, 1, 5, False), (5, 1, 5, True), (5, 1, 5, True), (None, 0, None, True), (7, 1, 5, False),
        (None, 1, None, True), (None, 1, None, True), (8, 0, 8, True)]))
    assert embedding_dedup.link_embeddings(df.limit(0)).collect() == []
