"""Every corpus job and every stage of the pipeline on small tables with nulls and repeats,
against plain Python where that is short."""

import base64
import hashlib
import zlib

import pytest

import corpus_pipeline
from kinoflow.llm import centroids, embedding_dedup, extraction, mixing, ngram_join, packing, quality, sharding, toxicity, warc


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}


def test_archived_pages_keep_their_payload(spark, odd):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    last = {payload: page for page, payload in sorted(pages.items())}
    found = {r.page_id: r for r in warc.archive_pages(spark, odd).collect()}
    assert found.keys() == pages.keys()
    for page, payload in pages.items():
        r = found[page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r.refers_to in (None, last[payload]) and (r.record_type == "revisit") == (r.refers_to is not None)


def test_shards_and_slots_of_all_documents(spark, odd, texts):
    rows = sharding.shard_documents(spark, odd).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in texts.items()}
    for shard in range(24):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 24) for r in rows)


def test_mix_takes_each_source_near_its_target(spark, odd, texts):
    rows = mixing.mix_documents(spark, odd).collect()
    assert len(rows) == len(texts) and all(0 <= r.taken <= 2 * r.size for r in rows)
    sources = {r.doc_id: r.source for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for source in set(sources.values()):
        part = [r for r in rows if sources[r.doc_id] == source]
        assert abs(sum(r.taken for r in part) - part[0].target) <= max(r.size for r in part)


def test_pieces_fill_few_sequences(spark, odd, texts):
    rows = packing.pack_documents(spark, odd).collect()
    assert {r.doc_id for r in rows} == texts.keys()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert all(at + length == following for (at, length), (following, _) in zip(places, places[1:]))
        assert places[0][0] == 0 and sum(places[-1]) <= packing.CAPACITY
    assert len(sequences) <= sum(r.length for r in rows) / packing.CAPACITY * 1.02 + 1


def test_quality_and_toxicity_judge_every_document(spark, odd, texts):
    judged = quality.judge_documents(spark, odd).collect()
    assert {r.doc_id for r in judged} == texts.keys() and not any(r.kept and r.base_failed for r in judged)
    assert {r.doc_id for r in toxicity.score_documents(spark, odd).collect()} == texts.keys()


def test_searches_and_extraction_return_every_row(spark, odd, texts):
    joined = ngram_join.join_documents(spark, odd).collect()
    assert {r.doc_id for r in joined} == texts.keys() and len(joined) == len(texts)
    vectors = spark.read.parquet(f"{odd}/embeddings.parquet").count()
    assert embedding_dedup.link_table(spark, odd).count() == vectors
    assert 0 < centroids.cluster_embeddings(spark, odd).count() <= vectors
    assert extraction.extract_pages(spark, odd).count() == spark.read.parquet(f"{odd}/pages.parquet").count()


def test_stages_keep_documents_as_they_are(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialise(stage(spark, docs, odd), "stage")
        assert kept.columns == docs.columns and kept.subtract(docs).count() == 0, name
        if name != "source mixing":  # which repeats documents
            assert 0.4 * docs.count() < kept.count() < docs.count(), name
        docs = kept
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_certified_cutoffs_keep_their_guarantee_and_list_every_stratum(spark, odd):
    # made-up values: good rows spread up to 0.5 symbols a word, bad ones lie above
    rows = [("en", i % 4 != 0, (i % 997) / 1994 + (0.5 if i % 4 == 0 else 0), 5.0, 0.0, 0.0) for i in range(8000)]
    rows += [("de", True, 0.0, 5.0, 0.0, 0.0)] * 20 + [("fr", None, 0.0, 5.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "stratum string, good boolean, symbols_per_word double, mean_word_chars double, "
                                     "duplicate_lines_per_word double, repeated_word_share double")
    found = {r.stratum: r for r in quality.certified_cutoffs(df).collect()}
    assert found.keys() == {"en", "de"} and found["de"].symbols_per_word is None and found["de"].n_good == 20
    cutoff = found["en"].symbols_per_word
    good = [r[2] for r in rows if r[0] == "en" and r[1]]
    assert 0.45 < cutoff < 0.56 and sum(v > cutoff for v in good) < 0.01 * len(good)
